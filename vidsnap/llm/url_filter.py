"""Exact URL filtering with cascades of Bloom filters.

A Bloom filter of listed keys also admits some others.  The second filter of a
cascade holds exactly those of the corpus, the third the listed keys that the
second admits, and so on until a filter admits nothing wrong.  For every key of
the corpus the cascade then answers exactly, at a few bits per listed key and
without a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bloom import Bloom, build_bloom
from .workspace import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Cascade:
    """Membership in a listed set, exact for every key of the universe it was
    built over."""

    def __init__(self, levels: list[Bloom]):
        self.levels = levels

    @classmethod
    def build(cls, universe: DataFrame, bits_per_key: int = 10) -> Cascade:
        """``universe`` has a row for each distinct key: ``hash`` and
        ``listed``.  Size follows the listed keys, not the universe."""
        levels: list[Bloom] = []
        inside, outside = universe.filter("listed"), universe.filter("NOT listed")
        while count := inside.count():
            level = build_bloom(inside, count, bits_per_key, salt=len(levels))
            levels.append(level)
            admitted = F.arrow_udf(lambda keys, level=level: pa.array(level.admits(keys.to_numpy(zero_copy_only=False))), "boolean")
            inside, outside = outside.filter(admitted("hash")), inside
        return cls(levels)

    def listed(self, keys: np.ndarray) -> np.ndarray:
        """A key leaves at the first level that does not admit it: listed if
        that level held false positives, else not."""
        out, left = np.zeros(len(keys), bool), np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            admitted = level.admits(keys[left])
            out[left[~admitted]] = depth % 2 == 1
            left = left[admitted]
        out[left] = len(self.levels) % 2 == 1
        return out


def judge(urls: DataFrame, rules: dict[str, str], listed_hosts: Column | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the rows of ``urls``
    (column ``url``; other columns stay, but must not have these names).

    ``rules`` maps a host and the beginning of a path, as in ``net/``, to
    ``allow`` or ``block``; it holds for subdomains and the longest one wins.
    Where none fits, a URL is blocked if its host is on the host list, and else
    allowed.  ``listed_hosts`` is a condition on the column ``host`` that makes
    up this list from the corpus's hosts.  A null URL, or one without ``://``,
    has neither host nor path and is allowed.
    """
    spark = urls.sparkSession
    work = Workspace(spark, "url-filter")
    split = urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    suffixes = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    starts = F.filter(F.transform(F.array(*(F.lit(n) for n in lengths)), lambda n: F.when(F.length("path") >= n, F.substring(F.col("path"), F.lit(1), n))), lambda p: p.isNotNull())
    rule_keys = F.flatten(F.transform(suffixes, lambda suffix: F.transform(starts, lambda start: F.concat(suffix, start))))
    blocked, allowed = ([rule for rule, verdict in rules.items() if verdict == name] for name in ("block", "allow"))
    on_list = F.lit(False) if listed_hosts is None else listed_hosts

    hosts = split.select("host").distinct().select(F.col("host").alias("key"), F.coalesce(on_list, F.lit(False)).alias("on_list"))
    keys = split.select(F.explode(rule_keys).alias("key")).distinct().withColumn("on_list", F.lit(False))
    universe = work.save(hosts.unionByName(keys).select(F.xxhash64("key").alias("hash"), (F.col("on_list") | F.col("key").isin(blocked)).alias("blocked"),
                                                        F.col("key").isin(allowed).alias("allowed")), "universe")
    cascades = {name: Cascade.build(universe.select("hash", F.col(column).alias("listed"))) for name, column in (("block", "blocked"), ("allow", "allowed"))}
    shared = spark.sparkContext.broadcast(cascades)

    def member(name: str):
        def test(hashes: pa.Array) -> pa.Array:
            flat = hashes.flatten().to_numpy(zero_copy_only=False)
            sizes = np.diff(hashes.offsets.to_numpy())
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(shared.value[name].listed(flat)))
        return F.arrow_udf(test, "array<boolean>")

    hashed = split.withColumn("_keys", F.concat(F.array("host"), rule_keys)).withColumn("_hashes", F.transform("_keys", lambda key: F.xxhash64(key)))
    tested = hashed.withColumns({"_block": member("block")("_hashes"), "_allow": member("allow")("_hashes")})
    hits = F.filter(F.transform(F.arrays_zip("_keys", "_block", "_allow"), lambda x: F.struct(
        F.length(x["_keys"]).alias("n"), x["_keys"].alias("rule"), F.when(x["_block"], "block").when(x["_allow"], "allow").alias("verdict"))),
        lambda x: x["verdict"].isNotNull() & x["rule"].contains("/"))
    best = tested.withColumn("_best", F.array_max(hits))
    return (best.withColumn("rule", F.col("_best.rule"))
            .withColumn("verdict", F.coalesce("_best.verdict", F.when(F.col("_block")[0], "block").otherwise("allow")))
            .drop("_keys", "_hashes", "_block", "_allow", "_best"))
