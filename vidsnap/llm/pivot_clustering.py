"""k-means over integer vectors with a table of distances to fixed pivots.

The first centroids serve as pivots: the distance of every vector to each of them
is computed once and stored beside it.  By the triangle inequality, the difference
between a vector's and a centroid's distance to a pivot is never more than the
distance between the two.  This rules out centroids that are too far away; only the
others get an exact distance.  It rules out the more, the less centroids move and the
better the vectors fall into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace

TABLE = "vec_id bigint, vector binary, to_pivots binary"
CLUSTERS = "vec_id bigint, cluster int, distance bigint"
ROWS = 4096
#: Rounding error of a distance, which must not rule out a centroid.
SLACK = 1e-6


def whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * component), for embeddings of
    ``size`` components of which none is null, infinite or not a number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False)))
    return vectors.filter(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer matrices."""
    return np.stack([np.square(one - row).sum(axis=1) for row in other], axis=1) if len(other) else np.zeros((len(one), 0), np.int64)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first) and its squared
    distance."""
    of_centroids = np.sqrt(distances(centroids, pivots))
    least = np.zeros((len(vectors), len(centroids)))
    for own, others in zip(to_pivots.T, of_centroids.T):
        np.maximum(least, np.abs(own[:, None] - others), out=least)
    guess = least.argmin(axis=1)
    bound = np.sqrt(np.square(vectors - centroids[guess]).sum(axis=1))
    rows, columns = np.nonzero(least <= bound[:, None] * (1 + SLACK) + SLACK)
    exact = np.full(least.shape, np.iinfo(np.int64).max)
    exact[rows, columns] = np.square(vectors[rows] - centroids[columns]).sum(axis=1)
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(vectors)), found]


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> DataFrame:
    """Group the embeddings (``vec_id``, ``embedding``) around ``k`` centroids.

    Vectors become integers (see ``whole_numbers``), so sums and distances are
    exact and don't depend on how Spark splits the work.  Components have to stay
    below 2**27 for that.  The first centroids are the vectors with the smallest
    SHA-256 of ``1:<vec_id>``.  Each round assigns all vectors and moves every
    centroid to the floor of its vectors' mean; centroids without vectors stay.
    Unusable vectors are left out, repeated rows count each, and with fewer than
    ``k`` vectors each is a centroid.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (their sums) and ``centroid_sha256``.
    """
    work = Workspace(vectors.sparkSession, "clusters")
    kept = whole_numbers(vectors, size, scale)
    by_hash = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(by_hash, "vector").limit(k).select("vector").toArrow()["vector"].to_pylist()
    centroids = pivots = np.array(first, np.int64).reshape(-1, size)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            table = np.sqrt(distances(rows, pivots))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *(pa.array([row.tobytes() for row in matrix], pa.binary()) for matrix in (rows.astype("<i4"), table))], names=["vec_id", "vector", "to_pivots"])

    table = work.save(kept.mapInArrow(measure, TABLE), "table")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in (batch.slice(start, ROWS) for batch in batches for start in range(0, len(batch), ROWS)):
            rows, to_pivots = (np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(len(batch), -1) for name, kind in (("vector", "<i4"), ("to_pivots", float)))
            rows = rows.astype(np.int64)
            yield batch.column("vec_id"), rows, *nearest(rows, to_pivots, centroids, pivots)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), size + 1), np.int64)  # the last column counts vectors
            for _, rows, found, _ in assigned(batches, centroids):
                np.add.at(sums, found, np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

        found = table.mapInArrow(total, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros(len(centroids) * (size + 1), np.int64)
        sums[found["place"].to_numpy()] = found["total"].to_numpy()
        sums = sums.reshape(len(centroids), size + 1)
        return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_id, _, found, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([vec_id, pa.array(found.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    labels = work.save(table.mapInArrow(label, CLUSTERS), "labels")
    inertia = {row["cluster"]: row["total"] for row in labels.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = labels.sparkSession.createDataFrame([(i, total, sum(inertia.values()), digest[i]) for i, total in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labels.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
