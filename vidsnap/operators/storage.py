"""Jobs over the capture store's object listing ``(path, length,
modified_at)``: dated folders, retention, backfills, usage and batches."""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidsnap.functions import dates
from vidsnap.operators.ordering import with_positions


def _under(storage: DataFrame, prefix: str) -> DataFrame:
    return storage.where(F.col("path").startswith(prefix))


def _after_prefix(prefix: str):
    return F.substring(F.col("path"), len(prefix) + 1, 1 << 30)


def latest_partition(storage: DataFrame, prefix: str) -> DataFrame:
    """One row: the greatest parent folder under ``prefix`` that is a real
    ``yyyy-MM-dd`` date, null when there is none."""
    parent = F.regexp_extract(F.col("path"), "([^/]*)/[^/]*\\z", 1)
    return _under(storage, prefix).agg(F.max(dates.strict_date(parent)).alias("latest"))


def date_range_partitions(storage: DataFrame, prefix: str, start: str, end: str) -> DataFrame:
    """Distinct child folders of ``prefix`` whose first date-shaped text lies
    in ``[start, end]`` (compared as text)."""
    rest = _after_prefix(prefix)
    rows = _under(storage, prefix).select(rest.alias("rest")).where(F.col("rest").contains("/"))
    folders = rows.select(F.concat(F.substring_index("rest", "/", 1), F.lit("/")).alias("folder")).distinct()
    folders = folders.withColumn("folder_date", dates.date_from_name(F.col("folder")))
    return folders.where(F.col("folder_date").isNotNull() & F.col("folder_date").between(start, end))


def retention_candidates(storage: DataFrame, prefix: str, as_of: _dt.datetime, days: int) -> DataFrame:
    """Objects under ``prefix`` modified strictly before ``as_of - days``."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    cutoff = as_of - _dt.timedelta(days=days)
    cutoff_us = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    return _under(storage, prefix).where(F.unix_micros(F.col("modified_at")) < F.lit(cutoff_us)).select(
        "path", "length", "modified_at")


def retention_summary(candidates: DataFrame) -> DataFrame:
    return candidates.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))


def _day_folders(storage: DataFrame, prefix: str) -> DataFrame:
    rest = _after_prefix(prefix)
    folder = F.regexp_extract(rest, "^([^/]*/[^/]*/)", 1)
    return _under(storage, prefix).select(folder.alias("folder")).where(F.col("folder") != "").distinct()


def missing_partitions(storage: DataFrame, source: str, destination: str, start_date: str) -> DataFrame:
    """Two-level day folders present under ``source`` but not under
    ``destination``, from ``start_date`` on (first 10 characters as text)."""
    src = _day_folders(storage, source).where(F.substring("folder", 1, 10) >= F.lit(start_date))
    return src.join(_day_folders(storage, destination), "folder", "left_anti")


def prefix_objects(storage: DataFrame, prefix: str, extension: str) -> DataFrame:
    """Non-empty objects under ``prefix`` ending in ``extension`` whose file
    name does not start with '_'."""
    name = F.substring_index(F.col("path"), "/", -1)
    return _under(storage, prefix).where(
        F.col("path").endswith(extension) & (F.col("length") > 0) & ~name.startswith("_")
    ).select("path", "length", "modified_at").orderBy("path")


def latest_object(storage: DataFrame, prefix: str) -> DataFrame:
    """The object with the greatest path under ``prefix`` (top-1, no sort of
    the whole listing)."""
    return _under(storage, prefix).orderBy(F.col("path").desc()).limit(1).select("path", "length", "modified_at")


def usage_by_day(storage: DataFrame) -> DataFrame:
    """Objects, bytes and empty objects per stage and dated folder."""
    parts = F.split(F.col("path"), "/")
    folders = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    dated = F.filter(folders, lambda s: dates.strict_date(s).isNotNull())
    day = dates.strict_date(F.element_at(dated, -1))
    rows = storage.select(F.substring_index("path", "/", 1).alias("stage"),
                          F.when(F.size(dated) > 0, day).alias("day"), "length")
    return rows.groupBy("stage", "day").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("length").alias("bytes"),
        F.count_if(F.col("length") == 0).alias("empty_objects"),
    )


def keyword_backlog(keywords: DataFrame, storage: DataFrame, region: str, day: str,
                    pages: int, limit: int) -> DataFrame:
    """The first ``limit`` (keyword, page) pairs, by list position then page,
    with no stored search result for the region and day."""
    pairs = keywords.select("pos", "keyword", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page"))
    pairs = pairs.withColumn(
        "path", F.concat(F.lit(f"search/{region}/{day}/"), F.col("pos").cast("string"), F.lit("_"),
                         F.col("page").cast("string"), F.lit(".json")))
    stored = _under(storage, f"search/{region}/{day}/").select("path")
    todo = pairs.join(stored, "path", "left_anti").orderBy("pos", "page").limit(limit)
    # At most ``limit`` rows remain, so one small window numbers them.
    rank = F.row_number().over(Window.orderBy("pos", "page")).cast("int")
    return todo.select(rank.alias("rank"), "pos", "keyword", F.col("page").cast("int").alias("page"))


def _fold_batches(limit: int):
    def fold(batches):
        batch, acc = 0, 0
        for pdf in batches:
            out = []
            for size in pdf["chunk_bytes"].tolist():
                out.append(batch)
                acc += int(size)
                if acc >= limit:
                    batch, acc = batch + 1, 0
            yield pd.DataFrame({"chunk": pdf["chunk"].to_numpy(), "batch": out}, dtype="int64")
    return fold


def size_batches(captures: DataFrame, step: int, limit: int) -> DataFrame:
    """Chunks of ``step`` rows in capture id order, grouped into batches
    that close once their byte sum reaches ``limit`` (a batch may overshoot).

    Rows are numbered without a single-task window; only the chunk table
    (one row per ``step`` captures) is folded in order in one task, since
    each batch boundary depends on the previous one.
    """
    rows = with_positions(captures.select("capture_id", F.octet_length("data").alias("bytes")),
                          [F.col("capture_id")], "position")
    rows = rows.withColumn("chunk", F.floor(F.col("position") / F.lit(step)).cast("bigint"))
    chunks = rows.groupBy("chunk").agg(F.sum("bytes").alias("chunk_bytes"))
    batches = (chunks.repartition(1).sortWithinPartitions("chunk")
               .mapInPandas(_fold_batches(limit), "chunk bigint, batch bigint"))
    return rows.join(batches, "chunk").select("capture_id", "chunk", "batch")


def _first_of_each_batch(step_bytes: pd.DataFrame, limit: int) -> list[int]:
    starts, filled = [], limit
    for first, size in step_bytes.sort_values("chunk")[["first_id", "chunk_bytes"]].itertuples(index=False):
        if filled >= limit:
            starts.append(int(first))
            filled = 0
        filled += int(size)
    return starts


def day_batches(captures: DataFrame, step: int, limit: int) -> DataFrame:
    """For each ``day``, the smallest capture id of every export batch
    (``starts``): the rule of ``size_batches`` over that day's captures alone.

    ``captures`` has ``day``, ``capture_id`` and ``data``.  A day's chunks, one row
    per ``step`` captures, are folded in order; days are folded side by side.
    """
    rows = captures.select("day", "capture_id", F.coalesce(F.octet_length("data"), F.lit(0)).alias("bytes"))
    rows = with_positions(rows, [F.col("day"), F.col("capture_id")])
    first = rows.groupBy("day").agg(F.min("position").alias("first"))
    chunk = F.floor((F.col("position") - F.col("first")) / F.lit(step)).alias("chunk")
    chunks = rows.join(first, "day").groupBy("day", chunk).agg(F.sum("bytes").alias("chunk_bytes"), F.min("capture_id").alias("first_id"))

    def fold(key: tuple, day: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"day": [key[0]], "starts": [_first_of_each_batch(day, limit)]})

    return chunks.groupBy("day").applyInPandas(fold, "day date, starts array<bigint>")
