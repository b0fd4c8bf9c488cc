"""Bloom filters built by Spark tasks and shared with all of them."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytescan import mixed


@dataclass
class Bloom:
    words: np.ndarray
    hashes: int
    salt: int = 0

    def admits(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for bit in bits(keys, len(self.words) * 64, self.hashes, self.salt):
            out &= (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return out


def bits(keys: np.ndarray, size: int, hashes: int, salt: int) -> list[np.ndarray]:
    """The positions of each key: two hashes, combined ``hashes`` times.
    Filters of different ``salt`` err on different keys."""
    first = mixed(keys.view(np.uint64) + np.uint64(salt))
    second = mixed(first) | np.uint64(1)
    return [mixed(first + np.uint64(i) * second) % np.uint64(size) for i in range(hashes)]


def build_bloom(keys: DataFrame, count: int, bits_per_key: int, salt: int = 0) -> Bloom:
    """A filter of the column ``hash``.  Tasks send the filter words they set,
    so at most the whole filter reaches the driver."""
    n_words, hashes = max(1, math.ceil(count * bits_per_key / 64)), max(1, round(bits_per_key * math.log(2)))

    def words(batches):
        for batch in batches:
            position = np.concatenate(bits(batch.column("hash").to_numpy(), n_words * 64, hashes, salt))
            word, value = position >> np.uint64(6), np.uint64(1) << (position & np.uint64(63))
            order = np.argsort(word)
            each, first = np.unique(word[order], return_index=True)
            if len(each):
                yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64)), pa.array(np.bitwise_or.reduceat(value[order], first).view(np.int64))], names=["word", "value"])

    out = np.zeros(n_words, np.uint64)
    found = keys.select("hash").mapInArrow(words, "word bigint, value bigint").groupBy("word").agg(F.bit_or("value").alias("value")).toArrow()
    out[found["word"].to_numpy()] = found["value"].to_numpy().view(np.uint64)
    return Bloom(out, hashes, salt)


def without(rows: DataFrame, ids: DataFrame, key: str = "doc_id", sharp: int = 12_000_000) -> DataFrame:
    """``rows`` whose ``key`` is not among ``ids`` (a column of that name).

    A filter of bounded size lets most rows pass at once; only those that may be
    among ``ids`` take part in the join that decides.
    """
    found = build_bloom(ids.select(F.col(key).alias("hash")), min(ids.count(), sharp), 10)
    shared = rows.sparkSession.sparkContext.broadcast(found)
    maybe = F.arrow_udf(lambda keys: pa.array(shared.value.admits(keys.fill_null(0).to_numpy(zero_copy_only=False))), "boolean")
    marked = rows.withColumn("_maybe", maybe(F.col(key)))
    return marked.filter("NOT _maybe").unionByName(marked.filter("_maybe").join(ids.select(key), key, "left_anti")).select(rows.columns)
