"""An order of documents in which related ones are near each other.

A tree of cluster centres, fitted on a sample, gives each document a path;
inside a leaf, documents are ordered by their strongest ids.  Cutting this order
into equal parts splits large groups at the next level and joins small ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 64
BRANCHES, LEVELS = 8, 4  # paths have 12 bits
ID_BITS = 16


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """A random vector for each id; sums of them keep the angles between documents."""
    return np.random.default_rng(3).standard_normal((1 << ID_BITS, DIMENSIONS), np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def described(ids: np.ndarray, weights: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For documents given by their weighted ids: unit vectors, and the two
    strongest ids as one number."""
    directions, n = _directions(), len(begin) - 1
    vectors, strongest = np.zeros((n, DIMENSIONS), np.float32), np.zeros(n, np.int64)
    for i, (start, end) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
        own, weight = ids[start:end], weights[start:end]
        vectors[i] = weight @ directions[own]
        first = int(weight.argmax())
        second = int(np.where(np.arange(len(own)) == first, -1, weight).argmax())
        strongest[i] = int(own[first]) << ID_BITS | int(own[second])
    return _unit(vectors), strongest


@dataclass
class Tree:
    """For each level the centres below every node: nodes, branches, dimensions."""

    levels: list[np.ndarray]

    def path(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for centres in self.levels:
            node = node * BRANCHES + np.einsum("nbd,nd->nb", centres[node], vectors).argmax(axis=1)
        return node


def _centres(vectors: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; neighbouring centres are similar."""
    if len(vectors) < 2 * BRANCHES:
        return np.zeros((BRANCHES, DIMENSIONS), np.float32)
    centres = vectors[np.random.default_rng(0).choice(len(vectors), BRANCHES, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(BRANCHES)]))
    spread = centres - centres.mean(axis=0)
    return centres[np.argsort(spread @ np.linalg.svd(spread, full_matrices=False)[2][0])]


def fit(vectors: np.ndarray) -> Tree:
    tree = Tree([])
    for level in range(LEVELS):
        node = tree.path(vectors)
        tree.levels.append(np.array([_centres(vectors[node == i]) for i in range(BRANCHES ** level)]))
    return tree


def cuts(keys: DataFrame, parts: int) -> np.ndarray:
    """The keys at which the ``parts`` parts after the first begin, so that all
    have about the same number of tokens.

    ``keys`` has the sorting key of sampled documents as ``taken``, their ``tokens``,
    and ``part``, the place of the row's partition in the order of keys.  Spark adds up
    the tokens; one number for each part reaches the driver.
    """
    sizes = keys.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row for each partition
    placed = keys.join(F.broadcast(sizes.select("part", before.alias("before"), F.sum("size").over(Window.partitionBy()).alias("all"))), "part")
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("part").orderBy("taken"))
    number = F.floor(reached / (F.col("all") + 1) * parts).alias("number")
    found = placed.select("taken", number).groupBy("number").agg(F.min("taken").alias("taken")).filter("number > 0").toArrow()
    return np.sort(found["taken"].to_numpy())
