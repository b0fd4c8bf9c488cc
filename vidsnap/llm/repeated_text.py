"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes chooses one anchor inside it by content alone,
so equal windows choose the same place.  The text from an anchor on is a sampled
suffix.  Batches of documents get sorted arrays of their suffixes' first bytes;
a new batch is merge-scanned against the arrays already there, and arrays of
equal size merge, so a batch only meets a logarithmic number of them.

Suffixes that agree on their first half mark text that may repeat.  Neighbouring
windows with one anchor form a segment there.  Segments that occur twice are
repeated as a whole; single ones are decided window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bloom import build_bloom
from .bytescan import Block, blocks, ranges, span_hash
from .workspace import Workspace

#: Keys up to which the pre-filters are sharp (16 MB); beyond, they let more through.
SHARP_FILTER = 12_000_000


class Segments(NamedTuple):
    """Runs of windows with one anchor: row in the block, first window's start,
    number of windows, hash of the suffix's beginning, hash of all their bytes."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    suffix: np.ndarray
    content: np.ndarray


def find_segments(block: Block, sums: np.ndarray, length: int) -> Segments:
    """The segments of a block's texts; a text shorter than ``length`` has none."""
    head = length // 2
    n = len(block.data) - length + 1
    if n <= 0:
        return Segments(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    at = np.arange(len(block.data) - head + 1)
    hashes = span_hash(sums, at, at + head)
    low = np.uint64(0xFFFFFFFF)
    least, width, wanted = (hashes & ~low) | at.astype(np.uint64), 1, length - head + 1
    while 2 * width <= wanted:  # minimum over ever wider runs of suffixes
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    anchor = (least & low).astype(np.int64)
    row = np.repeat(np.arange(block.last - block.first), np.diff(block.bounds))
    inside = np.concatenate([[0], np.cumsum(row[:n] == row[length - 1:])])
    new = np.ones(n, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:n] != row[:n - 1])
    start = np.flatnonzero(new)
    windows = inside[np.append(start[1:], n)] - inside[start]
    start, windows = start[windows > 0], windows[windows > 0]
    return Segments(row[start], start, windows, hashes[anchor[start]], span_hash(sums, start, start + windows + length - 1))


class SuffixIndex:
    """A family of sorted suffix arrays whose sizes double."""

    def __init__(self, work: Workspace):
        self.work, self.levels, self.added = work, [], 0

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch (column ``suffix``); returns the suffixes that occur
        twice in it or were there before."""
        self.added += 1
        counted = self.work.save(suffixes.groupBy("suffix").agg(F.count("*").alias("n")), f"batch-{self.added}")
        found = counted.filter("n > 1").select("suffix")
        for _, _, level in self.levels:
            found = found.unionByName(level.join(counted, "suffix").select("suffix"))
        found = self.work.save(found.distinct(), f"found-{self.added}")
        rank, name, merged = 0, f"batch-{self.added}", counted.select("suffix")
        used = []
        while self.levels and self.levels[-1][0] == rank:
            _, old_name, old = self.levels.pop()
            merged, rank = merged.unionByName(old), rank + 1
            used.append(old_name)
        if used:
            merged = self.work.save(merged.distinct().sortWithinPartitions("suffix"), f"level-{self.added}")
            self.work.drop(name, *used)
            name = f"level-{self.added}"
        self.levels.append((rank, name, merged))
        return found

    @property
    def names(self) -> list[str]:
        return [name for _, name, _ in self.levels]


def repeated_spans(docs: DataFrame, length: int, batches: int, work: Workspace) -> DataFrame:
    """``row`` and ``spans`` (start, end) of repeated bytes, for every text of
    ``docs`` (``row``, ``text``) that has any."""
    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = part.column("row").to_numpy()
            for block in blocks(part.column("text")):
                found = find_segments(block, block.running_hash(), length)
                yield pa.RecordBatch.from_arrays([pa.array(rows[block.first + found.row]), pa.array(found.start - block.bounds[found.row]), pa.array(found.windows),
                                                  pa.array(found.suffix.view(np.int64)), pa.array(found.content.view(np.int64))], names=["row", "start", "windows", "suffix", "content"])

    segments = work.save(docs.mapInArrow(cut, "row bigint, start bigint, windows bigint, suffix bigint, content bigint"), "segments")
    index = SuffixIndex(work)
    found = [index.add(segments.filter(F.pmod(F.xxhash64("row"), F.lit(batches)) == batch).select("suffix")) for batch in range(batches)]
    repeated = found[0]
    for more in found[1:]:
        repeated = repeated.unionByName(more)
    maybe = _admitted(repeated.select(F.col("suffix").alias("hash")))
    work.drop(*index.names, *(f"found-{i + 1}" for i in range(batches)))
    classes = segments.filter(maybe("suffix")).groupBy("suffix", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("one"))
    classes = work.save(classes, "classes")
    whole = classes.filter("n > 1").select("content")
    undecided = classes.groupBy("suffix").agg(F.min("content").alias("least"), F.max("content").alias("most")).filter("least <> most").select("suffix")
    chosen = work.save(classes.join(undecided, "suffix").select("content", "one.row", "one.start", "n"), "undecided")

    # window by window, for one segment of each undecided content
    of_row = _admitted(chosen.select(F.col("row").alias("hash")))
    exact = _admitted(chosen.select(F.xxhash64("content", "row", "start").alias("hash")))
    wanted = _shared_filter(chosen.select(F.col("content").alias("hash")))

    def hash_windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = part.column("row").to_numpy()
            for block in blocks(part.column("text")):
                sums = block.running_hash()
                found = find_segments(block, sums, length)
                keep = wanted.value.admits(found.content)
                at = ranges(found.start[keep], found.windows[keep])
                ends = np.concatenate([[0], np.cumsum(found.windows[keep])]).astype(np.int32)
                hashes = span_hash(sums, at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(rows[block.first + found.row[keep]]), pa.array((found.start - block.bounds[found.row])[keep]),
                                                  pa.array(found.content[keep].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))],
                                                 names=["row", "start", "content", "hashes"])

    hashed = (docs.filter(of_row("row")).mapInArrow(hash_windows, "row bigint, start bigint, content bigint, hashes array<bigint>")
              .filter(exact(F.xxhash64("content", "row", "start"))))
    hashed = work.save(hashed.join(chosen, ["content", "row", "start"], "left_semi").dropDuplicates(["content"]).select("content", "hashes"), "windows")
    each = hashed.select("content", F.posexplode("hashes").alias("i", "window"))
    twice = work.save(each.groupBy("window").agg(F.min("content").alias("least"), F.max("content").alias("most")).filter("least <> most").select("window"), "twice")
    some = each.join(twice, "window").groupBy("content").agg(F.sort_array(F.collect_list("i")).alias("at"))

    single = classes.filter("n = 1").join(some, "content").select(
        F.col("one.row").alias("row"), F.transform("at", lambda i: F.struct((F.col("one.start") + i).alias("start"), (F.col("one.start") + i + length).alias("end"))).alias("spans"))
    full = segments.filter(maybe("suffix")).join(whole, "content", "left_semi").select(
        "row", F.array(F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("end"))).alias("spans"))
    return single.unionByName(full).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _shared_filter(keys: DataFrame) -> Broadcast:
    return keys.sparkSession.sparkContext.broadcast(build_bloom(keys, min(keys.count(), SHARP_FILTER), 10))


def _admitted(keys: DataFrame):
    """A column function that is true for all of ``keys`` (column ``hash``) and
    for few others; its size is bounded."""
    shared = _shared_filter(keys)
    return F.arrow_udf(lambda hashes: pa.array(shared.value.admits(hashes.to_numpy(zero_copy_only=False))), "boolean")


def strip(text: bytes, spans: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text without the spans, and the spans joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    edges = [0, *(edge for span in joined for edge in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2])), joined


def remove_repeats(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Remove from each text the bytes of every ``length``-byte string that
    also starts anywhere else in the corpus.

    Returns for each row of ``docs`` (``doc_id``, ``text``) ``kept``, the bytes
    left, and ``spans``, the maximal removed runs.  A null text counts as
    empty; a text shorter than ``length`` stays whole.  Rows with the same id
    and text are copies of each other, like any others.
    """
    work = Workspace(docs.sparkSession, "repeated-text")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    spans = work.save(repeated_spans(texts.select("row", "text"), length, batches, work), "spans")
    touched = _admitted(spans.select(F.col("row").alias("hash")))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = [strip(text or b"", found or []) for text, found in zip(texts.to_pylist(), spans.to_pylist())]
        return pa.array([{"kept": kept, "spans": [{"start": s, "end": e} for s, e in joined]} for kept, joined in out],
                        pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    kept = F.arrow_udf(cut, "struct<kept: binary, spans: array<struct<start: bigint, end: bigint>>>")
    flagged = texts.withColumn("touched", touched("row"))
    changed = flagged.filter("touched").join(spans, "row", "left").select("doc_id", F.octet_length("text").alias("n_bytes"), kept("text", "spans").alias("out"))
    changed = changed.select("doc_id", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"), "out.kept", "out.spans")
    whole = flagged.filter("NOT touched").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.coalesce("text", F.lit(b"")).alias("kept"),
                                                 F.expr("cast(array() AS array<struct<start: bigint, end: bigint>>)").alias("spans"))
    return changed.unionByName(whole)
