"""Hashtag extraction from captions.

Three readings of a caption are offered: ``split`` ends a tag at whitespace
or the next '#', ``greedy`` ends it only at whitespace, and ``merged`` is the
distinct, sorted union of greedy tags and whole-word tags without tags that
still contain two or more '#'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidsnap.schemas import WS

TAG_SPLIT = f"#([^#{WS}]+)"
TAG_GREEDY = f"#([^{WS}]+)"
TAG_WORD = "#([\\p{L}\\p{N}_]+)"


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1)


def hashtags_split(text: Column) -> Column:
    """``#a#b`` gives [a, b]; order and repeats kept; null gives []."""
    return _all(text, TAG_SPLIT)


def hashtags_greedy(text: Column) -> Column:
    """``#a#b`` gives [a#b]; ``##x`` gives [#x]; null gives []."""
    return _all(text, TAG_GREEDY)


def hashtags_word(text: Column) -> Column:
    """Maximal letter, number and '_' runs right after a '#'."""
    return _all(text, TAG_WORD)


def hashtags_merged(text: Column) -> Column:
    """Distinct tags from greedy and word tags, minus tags with two or more
    '#', sorted by code point; ``#a#b`` gives [a, a#b, b]."""
    union = F.array_union(hashtags_greedy(text), hashtags_word(text))
    kept = F.filter(union, lambda t: F.regexp_count(t, F.lit("#")) < 2)
    return F.array_sort(kept)
