"""Token sequences written to binary shards in training order.

Documents are tokenized and joined into sequences of one length.  A keyed
Feistel permutation over all sequence numbers gives each its slot in the
training order; numbers that fall outside the range walk on along their cycle.
No random numbers are stored or sorted, and any slot can be computed again.
Shards hold consecutive slots at a fixed stride, so a reader can start at any
step of training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytescan import mixed
from .tokens import encoded
from .workspace import Workspace


def feistel(numbers: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, chosen by ``key``."""
    half = np.uint64(max(1, ((max(size, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mixed(right ^ round_key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


#: Sequences as tasks cut them: input split, number in it, ids before padding.
CUT = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("n_ids", pa.int64()), ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])


def record_type(length: int) -> np.dtype:
    """The layout of one record in a shard; ``numpy.memmap`` reads it."""
    return np.dtype([("ids", "<u2", length), ("end", "u1")])


def materialise(docs: DataFrame, vocabulary: str, path: str, length: int = 2048, per_shard: int = 4096, key: int = 1, end_id: int = 2) -> DataFrame:
    """Write all of ``docs`` (``doc_id``, ``text``) as shards under ``path``.

    Each folder ``shard=<n>`` gets one file of up to ``per_shard`` records of
    ``length`` 16-bit ids and a line feed.  Returns one row per sequence:
    ``slot``, ``shard``, ``position`` in the shard, ``n_ids`` before padding
    (with ``end_id``; only the last sequence of an input split has any) and the
    ``doc_ids`` it holds parts of, in order.  A null or empty text is the closing
    id alone; without rows nothing is written.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "training-order")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, owners, size, rows = TaskContext.get().partitionId(), 0, [], [], 0, []

        def sequence(ids: np.ndarray, doc_ids: list) -> None:
            filled = np.full(length, end_id, "<u2")
            filled[:len(ids)] = ids
            rows.append((part, number, len(ids), filled.tobytes(), doc_ids))

        def take() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), CUT.types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=CUT)

        for doc_id, ids in encoded(batches, vocabulary, end_id):
            held.append(ids)
            owners.append(doc_id)
            size += len(ids)
            while size >= length:
                joined = np.concatenate(held)
                sequence(joined[:length], owners)
                number, size = number + 1, size - length
                held, owners = ([joined[length:]], [doc_id]) if size else ([], [])
                if len(rows) == 500:
                    yield take()
        if size:
            sequence(np.concatenate(held), owners)
        if rows:
            yield take()

    cuts = work.save(docs.select("doc_id", "text").mapInArrow(cut, "part bigint, number bigint, n_ids bigint, ids binary, doc_ids array<bigint>"), "sequences", "zstd")
    counts = sorted((row["part"], row["n"]) for row in cuts.groupBy("part").agg(F.count("*").alias("n")).collect())
    total, firsts = 0, []
    for part, n in counts:
        firsts.append((part, total))
        total += n
    slot_of = F.arrow_udf(lambda numbers: pa.array(feistel(numbers.to_numpy(zero_copy_only=False), total, key)), "bigint")
    starts = F.broadcast(spark.createDataFrame(firsts, "part bigint, first bigint"))  # one row for each input split
    placed = (cuts.join(starts, "part").withColumn("slot", slot_of(F.col("first") + F.col("number")))
              .withColumn("shard", F.expr(f"slot div {per_shard}")).withColumn("position", F.col("slot") % per_shard))
    if total:
        (placed.select("shard", "slot", F.col("ids").cast("string").alias("value"))
         .repartitionById(-(-total // per_shard), F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")
         .select("shard", "value").write.partitionBy("shard").option("lineSep", "\n").text(path))
    return placed.select("slot", "shard", "position", "n_ids", "doc_ids")
