"""Fingerprints from the phrases that a Lempel-Ziv compressor finds in a text.

A text is read once from left to right.  A phrase ends with the first character
that makes it one not met before, and joins the dictionary.  Texts that would help
to compress each other have many phrases in common; the share is estimated from
minimum-hash signatures of the phrase sets, so texts are never compared themselves.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bytescan import find, hash_words
from .sampling import bounded

BIN_BITS = 7  # a signature has one value for each of 128 parts of the hash space
NOTHING = np.uint64(2**64 - 1)
#: A dictionary of so many phrases is added to the signature and begun anew.
DICTIONARY = 1 << 20
#: Characters of text in a partition, and ids that show where to cut.
TOGETHER, SAMPLE = 48_000_000, 100_000
ROWS = 500
LIKENESS = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


class Phrases:
    """The phrases of the text read so far."""

    def __init__(self) -> None:
        self.least, self.known, self.unfinished = np.full(1 << BIN_BITS, NOTHING), set(), ""

    def copy(self) -> Phrases:
        other = Phrases()
        other.least, other.known, other.unfinished = self.least, self.known.copy(), self.unfinished
        return other

    def read(self, text: str) -> Phrases:
        known, phrase = self.known, self.unfinished
        for character in text:
            phrase += character
            if phrase not in known:
                known.add(phrase)
                phrase = ""
                if len(known) == DICTIONARY:
                    self.least = self._least()
                    known.clear()
        self.unfinished = phrase
        return self

    def _least(self) -> np.ndarray:
        hashes = np.sort(hash_words(list(self.known)))
        bins, first = np.unique(hashes >> np.uint64(64 - BIN_BITS), return_index=True)
        least = self.least.copy()
        least[bins] = np.minimum(least[bins], hashes[first])
        return least

    def signature(self) -> np.ndarray:
        """16 bits of the least hash in each part of the hash space; 0: none."""
        least = self._least()
        return np.where(least == NOTHING, 0, least % np.uint64(65535) + np.uint64(1)).astype("<u2")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    filled = np.count_nonzero(one | other)
    return np.count_nonzero((one == other) & (one > 0)) / filled if filled else 1.0


def written(signature: np.ndarray) -> str:
    return base64.b64encode(signature.tobytes()).decode()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text (null: as an empty one)."""
    read = lambda texts: pa.array([written(Phrases().read(text or "").signature()) for text in texts.to_pylist()], pa.string())
    return F.arrow_udf(read, "string")(text)


def alike(one: Column, other: Column) -> Column:
    """The likeness of two texts given by their fingerprints (a null gives null)."""
    signature = lambda value: np.frombuffer(base64.b64decode(value), "<u2")
    compare = lambda a, b: pa.array([None if x is None or y is None else likeness(signature(x), signature(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
    return F.arrow_udf(compare, "double")(one, other)


def beside_next(docs: DataFrame) -> DataFrame:
    """The documents by descending ``doc_id``, each partition followed by the
    first document of the next one (``extra``), the last by the very first.

    Texts are shuffled once.  Where to cut is taken from a sample of ids; only
    ids, one for each partition, are read back to find the documents to repeat.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("key"))
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    sample = np.sort(bounded(docs.select("key"), SAMPLE, "key").toArrow()["key"].to_numpy())
    parts = min(1 + size // TOGETHER, 1 + len(sample) // 8)
    cuts = np.unique(sample[len(sample) * np.arange(1, parts) // parts])
    of = lambda keys: len(cuts) - np.searchsorted(cuts, keys, side="right")
    heads = docs.select("key", F.arrow_udf(lambda keys: pa.array(of(keys.to_numpy())), "bigint")("key").alias("part")).groupBy("part").agg(F.max("key").alias("key")).orderBy("key").toArrow()
    head, before = heads["key"].to_numpy(), np.roll(heads["part"].to_numpy(), -1)

    def places(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        at = find(head, keys)
        own = of(keys).tolist()
        return pa.array([[part] if i < 0 else [part, -1 - int(before[i])] for part, i in zip(own, at.tolist())], pa.list_(pa.int64()))

    placed = docs.withColumn("place", F.explode(F.arrow_udf(places, "array<bigint>")("key")))
    placed = placed.select("doc_id", "text", "key", (F.col("place") < 0).alias("extra"), F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).cast("int").alias("part"))
    return placed.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("extra", F.desc("key"), F.xxhash64("text"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose last third is overwritten.

    The last floor(n / 3) characters give way to the first as many of the next
    document by descending ``doc_id`` (after the last comes the first).  Returns the
    columns LIKENESS: how much the document is like its copy and like the next one.
    A null text counts as empty, rows without a ``doc_id`` come last, and rows of
    one ``doc_id`` follow each other.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in (batch.slice(first, ROWS) for batch in batches for first in range(0, len(batch), ROWS)):
            rows = []
            for doc_id, text, extra in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "extra"))):
                text = text or ""
                cut = len(text) - len(text) // 3
                start = Phrases().read(text[:cut])
                own = start.copy().read(text[cut:]).signature()
                if waiting:
                    last_id, last_text, last_start, last = waiting
                    third = len(last_text) // 3
                    edited = last_text[:len(last_text) - third] + text[:third]
                    changed = last_start.read(text[:third]).signature()
                    rows.append((last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), written(last), written(changed), likeness(last, changed), likeness(last, own)))
                waiting = doc_id, text, start, own
                if extra:  # only the first row of the next partition is needed
                    waiting = None
                    break
            if rows:
                doc_ids, *others = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *map(pa.array, others)], names=[column.split()[0] for column in LIKENESS.split(", ")])

    return beside_next(docs).select("doc_id", "text", "extra").mapInArrow(compare, LIKENESS)
