"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace


def components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of
    ``links`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the smallest it knows.  Paths shorten
    by half or more each time.  The links of a round are written out, and only
    their number and a checksum reach the driver.
    """
    known, previous, turn = work.save(links.select("a", "b").filter("a <> b").distinct(), f"{name}-0"), None, 0
    while True:
        state = known.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("x")).first()
        if state == previous:
            return known.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                known.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        previous, turn = state, turn + 1
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.withColumnRenamed("m", "b"))
        known = work.save(smaller.filter("a <> b").distinct(), f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}")
