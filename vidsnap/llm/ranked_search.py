"""Ranked lexical search that stops reading as soon as no better document is left.

The index is cut into parts of about a million postings.  Within a part, each
term of a query has an impact list: its documents, those first in which it counts
most.  The Best Position Algorithm reads all lists from the top.  Direct accesses score
every document it meets and mark its positions in the other lists; a list's best
position is the end of the run from the top in which all positions are marked.
A document not met yet can't score more than the impacts behind the best positions
add up to, and once that is below the k-th best score, the part is done.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bytescan import NO_LETTER, blocks, find, ranges, span_hash
from .workspace import Workspace

#: Terms are runs of ASCII letters, digits and characters beyond ASCII.
NO_TERM = NO_LETTER.copy()
NO_TERM[ord("0"):ord("9") + 1] = False
PART = "doc_ids binary, lengths binary, terms binary, sizes binary, owners binary, counts binary"
PART_POSTINGS = 1_000_000
#: Queries are searched in blocks of about so many terms.
BLOCK_TERMS = 1_000_000
FIRST_STEP = 8


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row of a block of texts, the hashes of all its terms, and
    where each row's begin (one entry more than rows)."""
    for block in blocks(texts):
        starts, ends, first = block.words(NO_TERM)
        yield block.first, block.last, span_hash(block.running_hash(lower=True), starts, ends), first


def _counted(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each row: row, hash and number of occurrences."""
    owners = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return owners[at], hashes[at], np.diff(at, append=len(order))


def index(docs: DataFrame, work: Workspace) -> DataFrame:
    """Every document with its terms, in rows of about PART_POSTINGS postings
    (columns PART).  Postings are sorted by term; ``sizes`` tells how many each has."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, postings = [], 0, 0

        def take() -> pa.RecordBatch:
            doc_ids, lengths, owners, hashes, counts = (np.concatenate(column) for column in zip(*held))
            order = np.argsort(hashes, kind="stable")
            terms, sizes = np.unique(hashes[order], return_counts=True)
            columns = doc_ids, lengths, terms, sizes.astype(np.int32), owners[order].astype(np.int32), counts[order].astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array([column.tobytes()], pa.binary()) for column in columns], names=[column.split()[0] for column in PART.split(", ")])

        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for start, end, hashes, first in _terms(batch.column("text")):
                owners, terms, counts = _counted(hashes, first)
                held.append((doc_ids[start:end], np.diff(first), owners + rows, terms, counts))
                rows, postings = rows + end - start, postings + len(terms)
                if postings >= PART_POSTINGS:
                    yield take()
                    held, rows, postings = [], 0, 0
        if held:
            yield take()

    return work.save(docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(build, PART), "index", compression="zstd", **{"parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1, "parquet.block.size": 32 << 20})


@dataclass
class Queries:
    """A block of queries: their distinct terms, and for each query which of
    them it has and what they weigh."""

    terms: np.ndarray
    numbers: list[int]
    places: list[np.ndarray]
    weights: list[np.ndarray]


class Postings:
    """The part of an index that a block of queries can meet."""

    def __init__(self, part: dict[str, bytes], terms: np.ndarray, documents: int, tokens: int):
        read = lambda name, kind: np.frombuffer(part[name], kind)
        self.doc_ids, lengths = read("doc_ids", np.int64), read("lengths", np.int64)
        sizes = read("sizes", np.int32).astype(np.int64)
        place = find(terms, read("terms", np.uint64))
        kept = place >= 0
        chosen = ranges((np.cumsum(sizes) - sizes)[kept], sizes[kept])
        term, owner, count = np.repeat(place[kept], sizes[kept]), read("owners", np.int32)[chosen], read("counts", np.int32)[chosen].astype(np.int64)
        norm = 25 + 75 * lengths * documents // max(tokens, 1)
        impact = 1_000_000_000 * count // (1000 * count + 8 * norm[owner])
        order = np.lexsort((owner, -impact, term))
        self.owner, self.impact = owner[order], np.append(impact[order], 0)
        self.begin = np.searchsorted(term[order], np.arange(len(terms) + 1))
        # The same postings by document, for direct accesses.
        self.places = np.argsort(self.owner, kind="stable")
        self.terms = term[order][self.places]
        self.first = np.searchsorted(self.owner[self.places], np.arange(len(self.doc_ids) + 1))
        self.weight = np.zeros(len(terms), np.int64)

    def best(self, places: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by their number) and scores above 0 among which are all of
        the best ``k`` that score at least ``floor``."""
        self.weight[places] = weights
        begin, end = self.begin[places], self.begin[places + 1]
        position, weights, unmarked = begin[begin < end], weights[begin < end], np.ones(len(self.impact), bool)
        end, met = end[begin < end], np.zeros(len(self.doc_ids), bool)
        found, scores, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], FIRST_STEP
        while len(position):
            reached = np.where(position < end, self.impact[position], 0)
            if weights @ reached < floor:
                break
            read = self.owner[ranges(position, np.minimum(step, end - position))]
            new = np.unique(read[~met[read]])
            if len(new):
                met[new] = True
                sizes = self.first[new + 1] - self.first[new]
                accessed = ranges(self.first[new], sizes)
                gained = self.weight[self.terms[accessed]]
                unmarked[self.places[accessed[gained > 0]]] = False
                total = np.append(0, np.cumsum(gained * self.impact[self.places[accessed]]))
                last = np.cumsum(sizes)
                found.append(new)
                scores.append(total[last] - total[last - sizes])
                best = np.concatenate(scores)
                if len(best) >= k:
                    floor = max(floor, int(np.partition(best, -k)[-k]))
            for i, (at, stop) in enumerate(zip(position.tolist(), end.tolist())):
                ahead = unmarked[at:stop]
                position[i] = at + int(ahead.argmax()) if ahead.any() else stop
            left = position < end
            position, end, weights, step = position[left], end[left], weights[left], 2 * step
        self.weight[places] = 0
        found, scores = np.concatenate(found), np.concatenate(scores)
        good = scores >= max(floor, 1)
        return found[good], scores[good]


def _blocks_of_queries(queries: DataFrame, work: Workspace) -> Iterator[DataFrame]:
    """The queries (``number``, ``text``) in parts of bounded size."""
    numbered = work.save(queries.withColumn("number", F.monotonically_increasing_id()), "queries")
    parts = 1 + (numbered.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * BLOCK_TERMS)
    for part in range(parts):
        yield numbered.filter(F.pmod(F.xxhash64("number"), F.lit(parts)) == part)


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for each of ``queries``
    (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document scores weight * impact summed over the query's terms, repeats
    included, in whole numbers.  Weights grow with a term's rarity; impacts with its
    occurrences in the document, less in long ones.  Only documents above 0 are
    listed, equal scores by ascending ``doc_id``.  Null texts have no terms.  Rows
    without a ``doc_id`` are left out; repeated rows rank one by one, and repeated
    queries are answered one by one.
    """
    work = Workspace(docs.sparkSession, "search")
    parts = index(docs, work)
    blocks_of_queries = enumerate(_blocks_of_queries(queries.select("item_id", "text"), work))
    return reduce(DataFrame.unionByName, [_search_block(parts, block, k, work, f"answers-{number}") for number, block in blocks_of_queries])


def _search_block(parts: DataFrame, block: DataFrame, k: int, work: Workspace, name: str) -> DataFrame:
    """Answers to one block, written before the next block is sent to the tasks."""
    asked = block.select("number", "text").toArrow().combine_chunks()
    numbers, occurrences = asked["number"].to_pylist(), []
    text = asked["text"].combine_chunks() if len(asked) else pa.array([], pa.string())
    for _, _, hashes, first in _terms(text):
        occurrences += np.split(hashes, first[1:-1])
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *occurrences]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, tokens = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for lengths, own, sizes in zip(*(batch.column(name) for name in ("lengths", "terms", "sizes"))):
                lengths, place = np.frombuffer(lengths.as_buffer(), np.int64), find(terms, np.frombuffer(own.as_buffer(), np.uint64))
                documents, tokens = documents + np.count_nonzero(lengths), tokens + int(lengths.sum())
                held[place[place >= 0]] += np.frombuffer(sizes.as_buffer(), np.int32)[place >= 0]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(terms))), pa.array([documents, tokens, *held])], names=["term", "n"])

    counts = parts.select("lengths", "terms", "sizes").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(terms) + 2, np.int64)
    totals[counts["term"].to_numpy() + 2] = counts["n"].to_numpy()
    documents, tokens, held = int(totals[0]), int(totals[1]), totals[2:].tolist()
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held], np.int64)
    places, weights = [], []
    for hashes in occurrences:
        place, times = np.unique(np.searchsorted(terms, hashes), return_counts=True)
        counted = rarity[place] > 0
        places.append(place[counted])
        weights.append((rarity[place] * times)[counted])
    shared = parts.sparkSession.sparkContext.broadcast(Queries(terms, numbers, places, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.numbers)
        for part in (row for batch in batches for row in batch.to_pylist()):
            postings = Postings(part, asked.terms, documents, tokens)
            for i, (place, weight) in enumerate(zip(asked.places, asked.weights)):
                doc_ids, scores = best[i]
                new, score = postings.best(place, weight, k, int(scores[k - 1]) if len(scores) >= k else 1)
                doc_ids, scores = np.append(doc_ids, postings.doc_ids[new]), np.append(scores, score)
                order = np.lexsort((doc_ids, -scores))[:k]
                best[i] = doc_ids[order], scores[order]
        numbers = np.repeat(asked.numbers, [len(scores) for _, scores in best])
        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(column, np.int64)) for column in (numbers, *map(np.concatenate, zip(*best)))] if best else [pa.array([], pa.int64())] * 3, names=["number", "doc_id", "score"])

    ranked = parts.mapInArrow(rank, "number bigint, doc_id bigint, score bigint")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))).filter(F.col("rank") <= k)
    answers = work.save(ranked.join(block.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score"), name)
    shared.destroy()
    return answers
