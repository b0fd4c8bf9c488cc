"""Packing documents into training sequences next to related documents.

Documents are tokenized, sorted by content (see ``routing``) and cut into shards
of a few million tokens, so related documents share a shard however large the
corpus is.  Each shard has an index with BM25 weights.  A seed document opens a window
and retrieves its best unused neighbours from the index, which fill the window
one by one; the document that reaches the window's end is cut there and its
rest is the next seed.  Every window is therefore full.  The last one of a shard
is cut into lengths that are powers of two, which need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import routing
from .bytescan import mixed
from .memory import gives_back
from .tokens import encoded
from .workspace import Workspace

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
K1, B = 1.2, 0.75
SHARDS_PER_TASK = CHUNKS_PER_TASK = 1 << 20
SEQUENCES_PER_SHARD = 1 << 22
IDS = 1 << 16  # ids have 16 bits
DENSE = 8  # an id is common if one in so many documents has it
CHUNK = "chunk bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary, holders binary"
CHUNK_TOKENS = 3_000_000
#: A document's sorting key: its path in the tree, its two strongest ids, and a
#: mark that only tells equal documents apart.
MARK_BITS = 19
LOW_BITS = MARK_BITS + 32
#: So many documents shape the tree; at least as many, and so many for each shard,
#: show where to cut.
SAMPLE, SAMPLE_PER_SHARD = 20_000, 100
ROUTED_TOGETHER = 500
#: Rows of a few megabytes: row groups and pages are closed after any row.
LARGE_ROWS = {"parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def weighted_ids(documents: list[np.ndarray], idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of all documents one after the other, their BM25
    weights, and where each document's begin (one entry more than documents)."""
    lengths = np.array([len(document) for document in documents])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    ids = np.concatenate([np.sort(document) for document in documents])
    new = np.ones(len(ids), bool)
    np.not_equal(ids[1:], ids[:-1], out=new[1:])
    new[bounds[:-1]] = True
    first = np.flatnonzero(new)
    count, ids = np.diff(first, append=len(new)), ids[first]
    begin = np.searchsorted(first, bounds)
    norm = np.repeat(K1 * (1 - B + B * lengths / mean_length), np.diff(begin))
    return ids, (idf[ids] * count * (K1 + 1) / (count + norm)).astype(np.float32), begin


class Bm25Index:
    """BM25 over token ids.  Each document is indexed by all its ids and asks
    with all of them.  Ids that many documents have are rows of a matrix, the
    others have lists of postings."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        ids, weights, begin = weighted_ids(documents, idf, mean_length)
        owners = np.repeat(np.arange(len(documents)), np.diff(begin))
        postings = np.bincount(ids, minlength=IDS)
        common = postings * DENSE >= len(documents)
        self.row = np.where(common & (postings > 0), np.cumsum(common & (postings > 0)) - 1, -1)
        self.queries = np.split(ids, begin[1:-1])
        dense = self.row[ids] >= 0
        self.matrix = np.zeros((self.row.max() + 1, len(documents)), np.float32)
        self.matrix[self.row[ids[dense]], owners[dense]] = weights[dense]
        ids, owners, weights = ids[~dense], owners[~dense], weights[~dense]
        order = np.argsort(ids, kind="stable")
        self.weights, self.owners = weights[order], owners[order]
        self.first = np.searchsorted(ids[order], np.arange(IDS + 1)).tolist()

    def scores(self, document: int) -> np.ndarray:
        """BM25 scores of all documents for this one's ids."""
        ids = self.queries[document]
        rows = self.row[ids]
        asked = np.zeros(len(self.matrix), np.float32)
        asked[rows[rows >= 0]] = 1
        scores = asked @ self.matrix
        if lists := [slice(self.first[id_], self.first[id_ + 1]) for id_ in ids[rows < 0].tolist()]:
            scores = scores + np.bincount(np.concatenate([self.owners[part] for part in lists]), np.concatenate([self.weights[part] for part in lists]), len(scores))
        return scores

    def neighbours(self, document: int, unused: np.ndarray, at_first: int = 32) -> Iterator[int]:
        """Unused documents that share an id with this one, best first.  Those
        after the best ``at_first`` are sorted only when asked for."""
        scores = self.scores(document)
        found = np.flatnonzero((scores > 0) & unused)
        below = -scores[found]
        parts = [np.arange(len(found))]
        if len(found) > at_first:
            parts = np.split(np.argpartition(below, at_first), [at_first])
        for part in parts:
            yield from found[part[np.argsort(below[part], kind="stable")]].tolist()


def windows(documents: list[np.ndarray], idf: np.ndarray, mean_length: float, capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of pieces (document, start, length)."""
    index, unused = Bm25Index(documents, idf, mean_length), np.ones(len(documents), bool)
    window: list[tuple[int, int, int]] = []
    room, next_unused, queue = capacity, 0, iter(())
    for _ in range(len(documents)):
        document = next((d for d in queue if unused[d]), None)
        if document is None:
            while not unused[next_unused]:
                next_unused += 1
            document = next_unused
        if not window:
            queue = index.neighbours(document, unused)
        unused[document] = False
        start = 0
        while start < len(documents[document]):
            length = min(room, len(documents[document]) - start)
            window.append((document, start, length))
            start, room = start + length, room - length
            if room == 0:
                yield window
                window, room = [], capacity
                queue = index.neighbours(document, unused) if start < len(documents[document]) else iter(())
    left = capacity - room
    while left:  # the largest power of two that is left, again and again
        size = 1 << (left.bit_length() - 1)
        part, room = [], size
        while room:
            document, start, length = window.pop(0)
            taken = min(room, length)
            part.append((document, start, taken))
            if taken < length:
                window.insert(0, (document, start + taken, length - taken))
            room -= taken
        yield part
        left -= size


def holders(documents: list[np.ndarray]) -> np.ndarray:
    """For each id, how many of the documents have it."""
    total, last = np.zeros(IDS, np.uint32), np.zeros(IDS, np.int64)
    for document in documents:
        position = np.arange(len(document))
        last[document] = position
        total[document[last[document] == position]] += 1
    return total


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[np.ndarray]]]:
    """Number, ``doc_id`` values and token ids of the documents of each chunk."""
    for batch in batches:
        for chunk, doc_ids, lengths, ids in zip(*(batch.column(name) for name in ("chunk", "doc_ids", "lengths", "ids"))):
            yield chunk.as_py(), doc_ids.values, np.split(np.frombuffer(ids.as_buffer(), "<u2"), np.cumsum(lengths.values.to_numpy())[:-1])


def _marks(chunk: int, n: int) -> np.ndarray:
    """A pseudo-random number of MARK_BITS bits for each document of a chunk."""
    return (mixed(np.arange(n, dtype=np.uint64) + np.uint64(chunk << 24)) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2, shard_tokens: int = 3_000_000) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into sequences of at
    most ``capacity`` tokens, a power of two.

    ``vocabulary`` is the folder of tokenizer files.  Returns one row per piece
    of a document, in the columns PIECES.  A null or empty text is the closing
    token alone.  Document frequencies cover all documents; they are one number
    for each id of the vocabulary.
    """
    work = Workspace(docs.sparkSession, "packing")

    @gives_back
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, filled, doc_ids, documents = TaskContext.get().partitionId() * CHUNKS_PER_TASK, 0, [], []

        def take() -> pa.RecordBatch:
            columns = {"chunk": [chunk], "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "lengths": [[len(ids) for ids in documents]],
                       "ids": [np.concatenate(documents).tobytes()], "holders": [holders(documents).tobytes()]}
            return pa.RecordBatch.from_pydict(columns)

        for doc_id, ids in encoded(batches, vocabulary, end_id):
            doc_ids.append(doc_id)
            documents.append(ids)
            filled += len(ids)
            if filled >= CHUNK_TOKENS:
                yield take()
                chunk, filled, doc_ids, documents = chunk + 1, 0, [], []
        if documents:
            yield take()

    chunks = work.save(docs.select("doc_id", "text").mapInArrow(tokenize, CHUNK), "chunks", **LARGE_ROWS)

    @gives_back
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = np.zeros(IDS, np.int64), 0
        for batch in batches:
            tokens += sum(len(ids.as_buffer()) // 2 for ids in batch.column("ids"))
            for counts in batch.column("holders"):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *np.flatnonzero(total)]), pa.array([tokens, *total[total > 0]])], names=["id", "n"])

    found = chunks.select("ids", "holders").mapInArrow(frequencies, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    df = np.zeros(IDS + 1)
    df[found["id"].to_numpy()] = found["n"].to_numpy()  # the number of tokens, id -1, comes last
    df, tokens = df[:-1], int(df[-1])
    n_docs = df[end_id]  # every document ends in it
    idf = np.log1p((n_docs - df + 0.5) / (df + 0.5))
    mean_length = tokens / max(n_docs, 1)
    n_shards = max(1, round(tokens / shard_tokens))

    def sampled(rows: int, take: Callable[[np.ndarray, np.ndarray], pa.Array], schema: str) -> DataFrame:
        """What ``take`` makes of the vectors and sorting keys of about ``rows``
        documents, besides their number of ``tokens``."""
        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, _, documents in _unpacked(batches):
                mark = _marks(chunk, len(documents))
                if picked := np.flatnonzero(mark * max(n_docs, 1) < rows * (1 << MARK_BITS)).tolist():
                    some = [documents[i] for i in picked]
                    vectors, strongest = routing.described(*weighted_ids(some, idf, mean_length))
                    yield pa.RecordBatch.from_arrays([take(vectors, strongest << MARK_BITS | mark[picked]), pa.array([len(ids) for ids in some])], names=["taken", "tokens"])
        return chunks.select("chunk", "doc_ids", "lengths", "ids").mapInArrow(describe, f"taken {schema}, tokens bigint")

    tree, bounds = routing.Tree([]), np.zeros(0, np.int64)
    if n_shards > 1:
        vectors = sampled(SAMPLE, lambda vectors, low: pa.array([row.tobytes() for row in vectors], pa.binary()), "binary").orderBy("taken").toArrow()["taken"]
        tree = routing.fit(np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(-1, routing.DIMENSIONS))
        keys = sampled(max(SAMPLE, SAMPLE_PER_SHARD * n_shards), lambda vectors, low: pa.array(tree.path(vectors) << LOW_BITS | low), "bigint")
        bounds = routing.cuts(work.save(keys.orderBy("taken").withColumn("part", F.spark_partition_id()), "keys"), n_shards)

    @gives_back
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, doc_ids, documents in _unpacked(batches):
            for first in range(0, len(documents), ROUTED_TOGETHER):
                some = documents[first:first + ROUTED_TOGETHER]
                mark = _marks(chunk, len(documents))[first:first + ROUTED_TOGETHER]
                key = mark
                if n_shards > 1:
                    vectors, strongest = routing.described(*weighted_ids(some, idf, mean_length))
                    key = tree.path(vectors) << LOW_BITS | strongest << MARK_BITS | mark
                yield pa.RecordBatch.from_arrays([pa.array(np.searchsorted(bounds, key, side="right").astype(np.int32)), pa.array(key), doc_ids[first:first + ROUTED_TOGETHER], pa.array([ids.tobytes() for ids in some], pa.binary())], names=["shard", "key", "doc_id", "ids"])

    @gives_back
    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, filled, doc_ids, documents = TaskContext.get().partitionId() * SHARDS_PER_TASK, 0, [], []

        def take() -> pa.RecordBatch:
            rows = []
            for number, window in enumerate(windows(documents, idf, mean_length, capacity), shard * SEQUENCES_PER_SHARD):
                offset = 0
                for document, start, length in window:
                    piece = documents[document][start:start + length]
                    rows.append((doc_ids[document], start, length, zlib.crc32(piece.astype("<u4").tobytes()), len(documents[document]), number, offset))
                    offset += length
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names=[column.split()[0] for column in PIECES.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                documents.append(np.frombuffer(ids, "<u2"))
                filled += len(documents[-1])
                if filled >= 2 * shard_tokens:  # shards are cut by a sample, so their sizes differ
                    yield take()
                    shard, filled, doc_ids, documents = shard + 1, 0, [], []
        if documents:
            yield take()

    routed = chunks.select("chunk", "doc_ids", "lengths", "ids").mapInArrow(route, "shard int, key bigint, doc_id bigint, ids binary")
    return routed.repartitionById(n_shards, "shard").sortWithinPartitions("key", "doc_id").select("doc_id", "ids").mapInArrow(pack_shards, PIECES)
