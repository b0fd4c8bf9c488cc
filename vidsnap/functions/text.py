"""Whitespace handling and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidsnap.schemas import WS

_OUTER_WS = f"^[{WS}]+|[{WS}]+$"
# Any character that is not a letter, a number, '_' or whitespace.
_NON_WORD = f"[^\\p{{L}}\\p{{N}}_{WS}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, newlines and
    ideographic spaces too; ``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, _OUTER_WS, "")


def strip_ws_or_null(c: Column) -> Column:
    """``strip_ws``, with an empty result turned into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_category(name: Column) -> Column:
    """Identifier-like category text: every character that is neither a
    letter, number, '_' nor whitespace becomes '_', then ASCII spaces go.
    ``Men's Bags / Shoes`` gives ``Men_sBags_Shoes``."""
    return F.replace(F.regexp_replace(name, _NON_WORD, "_"), F.lit(" "), F.lit(""))
