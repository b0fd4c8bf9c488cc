"""Finds benchmark passages in a corpus, also where they were reworded.

Passages are vectors of word weights (TF-IDF, with document frequencies over the
whole corpus).  A distributed randomised SVD of the benchmark items and all
documents gives a latent space; every passage of every document is projected into
it and compared with the items: how much of the item's weight, or of its own, is
common to both.  Words around a copied item therefore don't hide it.  For the
candidates, the longest common subsequence of words and the item's answer decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytescan import Block, blocks, find, ranges, span_hash

STRIDE = 16
PASSAGE = 2 * STRIDE
ROWS_PER_PART = 32
DOCUMENTS_AT_ONCE = 64
MATCH = "array<struct<item_id: bigint, cosine: double, common: double, answer: boolean>>"


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first_word = block.words()
    return span_hash(block.running_hash(lower=True), starts, ends), first_word


@dataclass
class Item:
    """A benchmark passage: its words, for each word the bits of the places
    where it stands, and the last words as its answer."""

    item_id: int
    words: np.ndarray

    def __post_init__(self):
        self.places: dict[int, int] = {}
        for i, word in enumerate(self.words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << i
        self.answer = self.words[-max(3, min(8, len(self.words) // 4)):]

    def common_at_most(self, words: list[int]) -> float:
        """The share of the item's words that occur at all."""
        return sum(self.places[word].bit_count() for word in self.places.keys() & set(words)) / len(self.words)

    def common(self, words: list[int]) -> float:
        """Length of the longest common subsequence, as a share of the item."""
        full = (1 << len(self.words)) - 1
        row = full
        for word in words:
            if place := self.places.get(word):
                both = row & place
                row = ((row + both) | (row - both)) & full
        return 1 - row.bit_count() / len(self.words)

    def answered(self, words: np.ndarray) -> bool:
        n = len(self.answer)
        same = np.ones(max(0, len(words) - n + 1), bool)
        for i in range(n):
            same &= words[i:i + len(same)] == self.answer[i]
        return bool(same.any())


@dataclass
class Model:
    """Sorted words with their weights and latent vectors, and the items.

    ``most`` is what each word can add to the product with any item at most.
    """

    words: np.ndarray
    weights: np.ndarray
    latent: np.ndarray
    rare: float
    items: list[Item]
    item_latent: np.ndarray
    most: np.ndarray

    @cached_property
    def scaled(self) -> np.ndarray:
        """Latent vectors times weights; the last row is for other words."""
        return np.concatenate([self.latent * self.weights[:, None], np.zeros((1, self.latent.shape[1]), np.float32)])


def document_frequencies(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each of the (sorted) words occurs, and how many
    documents there are."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total, rows = np.zeros(len(known), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for block in blocks(batch.column("text")):
                hashes, first_word = _words(block)
                at = find(known, hashes)
                row = np.repeat(np.arange(block.last - block.first), np.diff(first_word))
                seen = np.zeros((block.last - block.first, len(known)), bool) if len(known) * (block.last - block.first) < 1 << 26 else None
                if seen is None:
                    total += np.bincount(np.unique(row[at >= 0] * len(known) + at[at >= 0]) % len(known), minlength=len(known))
                else:
                    seen[row[at >= 0], at[at >= 0]] = True
                    total += seen.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *np.flatnonzero(total)]), pa.array([rows, *total[total > 0]])], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(words) + 1)
    counts[found["word"].to_numpy()] = found["n"].to_numpy()  # the number of documents, word -1, comes last
    return counts[:-1], int(counts[-1])


def latent_space(passages: DataFrame, words: np.ndarray, weights: np.ndarray, rank: int, rounds: int = 2, seed: int = 7) -> np.ndarray:
    """The leading right singular vectors of the passages' weight matrix, by
    randomised subspace iteration.

    ``passages`` has ``text`` and ``weight``.  Tasks multiply their passages
    with the current basis; sums are formed part by part in Spark, and a matrix
    of one row per word comes back.
    """
    spark = passages.sparkSession
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(words), rank)))[0].astype(np.float32)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((words, weights, basis))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, weights, basis = shared.value
            out = np.zeros_like(basis)
            column = np.zeros(len(words), np.int64)
            for batch in batches:
                scale = batch.column("weight").to_numpy()
                for block in blocks(batch.column("text")):
                    hashes, first_word = _words(block)
                    at, rows = find(words, hashes), block.last - block.first
                    row = np.repeat(np.arange(rows), np.diff(first_word))[at >= 0]
                    at = at[at >= 0]
                    length = np.sqrt(np.bincount(row, weights[at] ** 2, rows))
                    value = weights[at] / length[row] * scale[block.first + row]
                    for first in range(0, rows, DOCUMENTS_AT_ONCE):
                        part = slice(*np.searchsorted(row, [first, first + DOCUMENTS_AT_ONCE]))
                        column[:] = 0
                        column[at[part]] = 1
                        used = np.flatnonzero(column)
                        column[used] = np.arange(len(used))
                        cells = (row[part] - first) * len(used) + column[at[part]]
                        matrix = np.bincount(cells, value[part], DOCUMENTS_AT_ONCE * len(used)).reshape(DOCUMENTS_AT_ONCE, len(used)).astype(np.float32)
                        out[used] += matrix.T @ (matrix @ basis[used])
            for part in range(0, len(out), ROWS_PER_PART):
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([out[part:part + ROWS_PER_PART].astype(np.float32).tobytes()], pa.binary())], names=["part", "rows"])

        def add(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(rows.as_buffer(), np.float32) for rows in group["rows"])
            return pa.table({"part": group["part"][:1], "rows": pa.array([total.tobytes()], pa.binary())})

        found = passages.mapInArrow(multiply, "part bigint, rows binary").groupBy("part").applyInArrow(add, "part bigint, rows binary").toArrow().sort_by("part")
        product = np.concatenate([np.frombuffer(rows.as_buffer(), np.float32) for rows in found["rows"]]).reshape(len(words), rank)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def fit(docs: DataFrame, benchmark: list[tuple[int, str]], corpus_weight: int = 2000, rank: int = 256) -> Model | None:
    """Build the latent space for a block of benchmark items.

    All of ``docs`` shape it besides the items.  Together they weigh no more than
    ``corpus_weight`` documents, so the items count in a corpus of any size.
    Items without words are left out; with none left there is no model.
    """
    texts = pa.array([text for _, text in benchmark], pa.string())
    items = []
    for block in blocks(texts):
        hashes, first_word = _words(block)
        items += [Item(benchmark[block.first + i][0], hashes[first_word[i]:first_word[i + 1]]) for i in range(block.last - block.first) if first_word[i] < first_word[i + 1]]
    if not items:
        return None
    words = np.unique(np.concatenate([item.words for item in items]))
    n, total = document_frequencies(docs, words)
    weights = np.log((total + 1) / (n + 0.5)).clip(0.01)
    spark = docs.sparkSession
    corpus = docs.filter("text IS NOT NULL").select("text", F.lit(float(np.sqrt(min(1, corpus_weight / max(total, 1))))).alias("weight"))
    known = spark.createDataFrame([(text, 10.0) for _, text in benchmark if text], "text string, weight double")
    latent = latent_space(corpus.unionByName(known.coalesce(1)), words, weights, min(rank, len(words)))
    vectors, times = [], np.zeros(len(words))
    for item in items:
        at = find(words, item.words)
        vectors.append(weights[at] @ latent[at])
        times = np.maximum(times, np.bincount(at, minlength=len(words)))
    return Model(words, weights.astype(np.float32), latent, float(np.log(total + 1)), items, np.array(vectors, np.float32), times * weights ** 2)


def _matches(block: Block, model: Model, overlap: float) -> list[list[dict]]:
    hashes, first_word = _words(block)
    out: list[list[dict]] = [[] for _ in range(block.last - block.first)]
    at = find(model.words, hashes)
    weight = np.where(at >= 0, model.weights[at], model.rare)
    energy = np.concatenate([[0.0], np.cumsum(np.square(weight, dtype=float))])
    most = np.concatenate([[0.0], np.cumsum(np.where(at >= 0, model.most[at], 0))])
    item_energy = np.maximum(np.square(model.item_latent).sum(axis=1), 1e-9)
    n_words = np.diff(first_word)
    counts = np.where(n_words > 0, 1 + -(-np.maximum(n_words - PASSAGE, 0) // STRIDE), 0)
    row = np.repeat(np.arange(len(n_words)), counts)
    start = first_word[row] + STRIDE * ranges(np.zeros(len(counts), np.int64), counts)
    end = np.minimum(start + PASSAGE, first_word[row + 1])
    own_energy = energy[end] - energy[start]
    common_at_most = most[end] - most[start]
    keep = np.flatnonzero((common_at_most > 0) & (common_at_most >= overlap * np.minimum(own_energy, item_energy.min())))
    scaled = model.scaled
    for first in range(0, len(keep), 1024):
        part = keep[first:first + 1024]
        halves, which_half = np.unique(np.concatenate([start[part], np.minimum(start[part] + STRIDE, end[part])]), return_inverse=True)
        stop = first_word[np.searchsorted(first_word, halves, side="right").clip(max=len(first_word) - 1)]
        sums = np.zeros((len(halves), scaled.shape[1]), np.float32)
        for place in range(STRIDE):
            inside = halves + place < stop
            sums += scaled[np.where(inside, at[np.where(inside, halves + place, 0)], -1)]
        vectors = sums[which_half[:len(part)]]
        longer = start[part] + STRIDE < end[part]
        vectors[longer] += sums[which_half[len(part):][longer]]
        product = vectors @ model.item_latent.T
        for passage, item in zip(*np.nonzero(product >= overlap * np.minimum(own_energy[part][:, None], item_energy))):
            found, which = out[row[part[passage]]], model.items[item]
            if any(match["item_id"] == which.item_id for match in found):
                continue
            doc, length = row[part[passage]], len(which.words)
            around = hashes[max(first_word[doc], start[part[passage]] - length):min(first_word[doc + 1], end[part[passage]] + length)]
            words = around.tolist()
            if which.common_at_most(words) < 0.6 or (common := which.common(words)) < 0.6:
                continue
            answer = which.answered(around)
            if common >= 0.8 or answer:
                cosine = product[passage, item] / max(np.linalg.norm(vectors[passage]) * np.sqrt(item_energy[item]), 1e-9)
                found.append({"item_id": which.item_id, "cosine": float(cosine), "common": common, "answer": answer})
    return out


def matcher(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.35, block_items: int = 256):
    """A column function from a text to its benchmark matches: item, cosine of
    its words with the passage's benchmark words, share of the item's words found
    in order, and whether its answer was.

    ``benchmark`` (``item_id``, ``text``) is handled in blocks of about
    ``block_items`` items, each with a latent space of its own.  Null and empty
    texts, and items without words, match nothing.
    """
    n = max(1, -(-benchmark.count() // block_items))
    models = []
    for block in range(n):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).select("item_id", "text").collect()
        models.append(fit(docs, [(row["item_id"], row["text"]) for row in rows]))
    shared = docs.sparkSession.sparkContext.broadcast([model for model in models if model])

    def match(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for block in blocks(texts):
            for model in shared.value:
                for row, found in enumerate(_matches(block, model, overlap), block.first):
                    out[row] += found
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64()), ("answer", pa.bool_())])))

    return F.arrow_udf(match, MATCH)


def search(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    found = docs.select("doc_id", F.explode(matcher(docs, benchmark)("text")).alias("found"))
    return found.select("doc_id", "found.*")
