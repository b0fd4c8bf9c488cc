"""Language identification: known words first, character n-grams for the rest.

A word seen in training scores by its log frequency in each language.  An
unseen word falls back to its character n-grams, the longest first: the first
length of which any n-gram is known decides.  A text's language is the one with
the greatest sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytescan import NO_LETTER, Block, blocks, find, mixed, ranges, span_hash
from .memory import gives_back
from .workspace import Workspace

UNDETERMINED = "und"
LONGEST = 5
WORDS = LONGEST + 1  # the order under which whole words are counted


@dataclass
class Model:
    """Per order (n-gram length, or WORDS): sorted keys and, for each key, its
    log frequency in every language."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]


def _grams(starts: np.ndarray, first: np.ndarray, lengths: np.ndarray, sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of the given words and the index of each one's
    word.  ``starts`` holds where characters begin; a word is ``lengths``
    characters from ``first`` on."""
    counts = np.maximum(lengths - n + 1, 0)
    at = ranges(first, counts)
    return span_hash(sums, starts[at], starts[at + n]), np.repeat(np.arange(len(first)), counts)


def _spelled(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    begin, end, first_word = block.words(NO_LETTER)
    sums = block.running_hash()
    characters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    first = np.searchsorted(characters, begin)
    return span_hash(sums, begin, end), first_word, sums, characters, first, np.searchsorted(characters, end) - first


@gives_back
def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each batch by language, with their counts."""
    for batch in batches:
        names, language_of = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
        parts = []
        for block in blocks(pc.utf8_lower(batch.column("text"))):
            begin, end, first_word = block.words(NO_LETTER)
            language = np.repeat(language_of[block.first:block.last], np.diff(first_word))
            keys = span_hash(block.running_hash(), begin, end) + mixed(language.astype(np.uint64))
            found, at, counts = np.unique(keys, return_index=True, return_counts=True)
            starts, lengths = begin[at], (end - begin)[at]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(block.data[ranges(starts, lengths)])])
            parts.append((found, language[at], counts, words))
        if parts:
            keys, language, counts = (np.concatenate([part[i] for part in parts]) for i in range(3))
            _, at, which = np.unique(keys, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(names[language[at]], pa.string()), pa.concat_arrays([part[3] for part in parts]).take(pa.array(at)),
                                              pa.array(np.bincount(which, counts, len(at)).astype(np.int64))], names=["lang", "word", "n"])


@gives_back
def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and n-grams by language within each batch of words
    (``lang``, ``word``, ``n``)."""
    for batch in batches:
        languages, times = batch.column("lang").to_numpy(zero_copy_only=False), batch.column("n").to_numpy()
        for block in blocks(batch.column("word")):
            hashes, _, sums, characters, first, lengths = _spelled(block)
            language_of, n = languages[block.first:block.last], times[block.first:block.last]
            for language in set(language_of):
                mine = np.flatnonzero(language_of == language)
                for order in range(1, WORDS + 1):
                    keys, word = (hashes[mine], np.arange(len(mine))) if order == WORDS else _grams(characters, first[mine], lengths[mine], sums, order)
                    found, which = np.unique(keys, return_inverse=True)
                    counts = np.bincount(which, n[mine][word], len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(np.full(len(found), order, np.int32)),
                                                      pa.array(found.view(np.int64)), pa.array(counts)], names=["lang", "order", "key", "n"])


def train(docs: DataFrame, least: int = 3, per_documents: int = 8_000) -> Model:
    """Learn from ``text`` and ``lang`` of all documents that have both.

    Words and n-grams are kept that occur ``least`` times or more, in a larger
    corpus that often in every ``per_documents`` documents on average.  So the
    model's size depends on the languages, not on the number of documents."""
    rows = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    least = least * max(1.0, rows.count() / per_documents)
    words = rows.mapInArrow(count_words, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = words.mapInArrow(count_features, "lang string, order int, key bigint, n bigint").groupBy("order", "key", "lang").agg(F.sum("n").alias("n"))
    keys = counts.groupBy("order", "key").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("by_lang")).filter(F.col("total") >= least)
    keys = Workspace(docs.sparkSession, "language").save(keys, "counts")
    found = [keys.filter(F.col("order") == order).toArrow() for order in range(1, WORDS + 1)]
    languages = sorted({entry["lang"] for table in found for entries in table["by_lang"].to_pylist() for entry in entries})
    model = Model(languages, [], [])
    for table in found:
        hashes = table["key"].to_numpy().view(np.uint64)
        n = np.zeros((len(hashes), len(languages)))
        for i, entries in enumerate(table["by_lang"].to_pylist()):
            for entry in entries:
                n[i, languages.index(entry["lang"])] = entry["n"]
        order = np.argsort(hashes)
        model.keys.append(hashes[order])
        model.logs.append(np.log((n + 0.1) / (n.sum(axis=0) + 0.1 * max(1, len(n))))[order].astype(np.float32))
    return model


def _score_block(block: Block, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The best language (its index) and its probability for each row."""
    hashes, first_word, sums, characters, first, lengths = _spelled(block)
    scores = np.zeros((len(hashes), len(model.languages)), np.float32)
    at = find(model.keys[-1], hashes)
    scores[at >= 0] = model.logs[-1][at[at >= 0]]
    left = np.flatnonzero(at < 0)
    for n in range(LONGEST, 0, -1):
        grams, word = _grams(characters, first[left], lengths[left], sums, n)
        at = find(model.keys[n - 1], grams)
        word, at = word[at >= 0], at[at >= 0]
        hits = np.bincount(word, minlength=len(left))
        known = hits > 0
        for k in range(len(model.languages)):
            scores[left[known], k] = np.bincount(word, model.logs[n - 1][at, k], len(left))[known] / hits[known]
        left = left[~known]
    total = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores, axis=0, out=total[1:], dtype=float)
    total = total[first_word[1:]] - total[first_word[:-1]]
    total /= np.sqrt(np.maximum(np.diff(first_word), 1))[:, None]  # words of a text are not independent
    best = total.argmax(axis=1)
    return best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def identifier(docs: DataFrame, model: Model):
    """A column function from a text to ``struct<lang, score>``.

    A null text and one without any letter get ``und`` and score 0, as does
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        model = shared.value
        languages, scores = [], []
        lowered = pc.utf8_lower(texts)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for block in blocks(lowered) if model.languages else ():
            best, score = _score_block(block, model)
            languages.append(best)
            scores.append(score)
        if not languages:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], names=["lang", "score"])
        names = np.array([*model.languages, UNDETERMINED], object)[np.where(lettered, np.concatenate(languages), len(model.languages))]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(lettered, np.concatenate(scores), 0.0))], names=["lang", "score"])

    return F.arrow_udf(identify, "struct<lang: string, score: double>")
