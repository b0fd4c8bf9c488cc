"""Tables on storage: the weekly snapshot table, the capture store and
dated exports.

The weekly table is Parquet partitioned by ``period_web``.  Appends never
touch existing partitions.  Jobs that replace data first write the new rows
to a staging folder and then overwrite only the partitions concerned from
there, so a failed replacement can be rerun from the staged copy and no job
reads and overwrites the same files at once.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from vidsnap.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA


class TargetNotEmpty(RuntimeError):
    """Raised by a write-if-empty load when the target already holds rows."""


def read_weekly(spark: SparkSession, path: str, extra: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """The weekly table with ``period_web`` as text and the 36 columns in
    table order (partition discovery alone would type it as a date and move
    it last)."""
    fields = list(SNAPSHOT_SCHEMA.fields)
    for name, dtype in extra or []:
        fields.append(T.StructField(name, dtype))
    schema = T.StructType(fields)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*SNAPSHOT_COLUMNS, *[n for n, _ in extra or []])


def extra_columns(spark: SparkSession, path: str) -> list[tuple[str, T.DataType]]:
    """Columns stored in a weekly table beside the 36, as ``read_weekly`` takes
    them.  Jobs that rewrite weeks of any table keep them."""
    return [(f.name, f.dataType) for f in spark.read.parquet(path).schema if f.name not in SNAPSHOT_COLUMNS]


def append_weekly(rows: DataFrame, path: str) -> None:
    """Append snapshot rows; existing partitions are left as they are."""
    rows.select(*SNAPSHOT_COLUMNS).write.mode("append").partitionBy("period_web").parquet(path)


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def among(column: str, values: list) -> Column:
    """True where ``column`` is one of ``values``, null included."""
    found = F.col(column).isin([value for value in values if value is not None])
    return found | F.col(column).isNull() if None in values else found


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one Parquet data file."""
    try:
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .option("recursiveFileLookup", "true").load(path).select("path"))
        return not files.isEmpty()
    except AnalysisException:
        return False


def new_rows_only(spark: SparkSession, rows: DataFrame, path: str, columns: list[str],
                  extra: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Rows with no equal row (all ``columns``, nulls equal) already stored
    in the table's partitions for their weeks.  Only those partitions are
    read: the batch's weeks are a handful of values."""
    batch = rows.dropDuplicates(columns)
    if not table_exists(spark, path):
        return batch
    weeks = [r[0] for r in batch.select("period_web").distinct().collect()]
    stored = read_weekly(spark, path, extra).where(F.col("period_web").isin(weeks)).select(*columns)
    return batch.join(stored, null_safe_match(batch, stored, columns), "left_anti")


def idempotent_append(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append only rows not already stored, so a rerun appends nothing."""
    append_weekly(new_rows_only(spark, rows, path, SNAPSHOT_COLUMNS), path)


def stage(df: DataFrame, staging_path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a staging folder and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging_path)
    reader = df.sparkSession.read.schema(df.schema).option("basePath", staging_path)
    return reader.parquet(staging_path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def dedup_weekly(spark: SparkSession, path: str, staging_path: str) -> int:
    """Keep one copy of each distinct row; returns the number removed.

    Rows are first compared by a hash within their week.  Only weeks in which
    one repeats are read in full and rewritten."""
    table = read_weekly(spark, path)
    repeated = table.select("period_web", F.xxhash64(*SNAPSHOT_COLUMNS).alias("row")).groupBy("period_web", "row").count().where("count > 1")
    weeks = [r[0] for r in repeated.select("period_web").distinct().collect()]
    if not weeks:
        return 0
    hit = table.where(among("period_web", weeks))
    staged = stage(hit.dropDuplicates(), staging_path, ["period_web"])
    removed = hit.count() - staged.count()
    overwrite_partitions(staged.select(*SNAPSHOT_COLUMNS), path, ["period_web"])
    return removed


def replace_week(spark: SparkSession, path: str, week_rows: DataFrame, week: str, staging_path: str) -> None:
    """Replace one week's partition with ``week_rows`` (staged first);
    other weeks are untouched, and an empty result empties the week."""
    staged = stage(week_rows.select(*SNAPSHOT_COLUMNS), staging_path)
    table = f"weekly_{uuid.uuid4().hex[:12]}"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA)
    # An external table over the same files: a static-partition overwrite
    # replaces exactly one week, even with no rows.
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY (period_web) LOCATION '{path}'")
    try:
        view = f"{table}_rows"
        staged.where(F.col("period_web") == F.lit(week)).createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in SNAPSHOT_COLUMNS if c != "period_web")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (period_web = '{week}') SELECT {cols} FROM {view}")
        spark.catalog.dropTempView(view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


LOAD_FORMATS = ("parquet", "csv", "json")


def load_table(spark: SparkSession, rows: DataFrame, path: str, mode: str, fmt: str = "parquet") -> None:
    """Load snapshot rows into a table partitioned by week in ``append``,
    ``overwrite`` or ``empty`` (write only into an empty or absent table)
    mode, as Parquet, CSV (with header) or JSON lines."""
    if fmt not in LOAD_FORMATS:
        raise ValueError(f"unsupported load format {fmt!r}")
    if mode not in ("append", "overwrite", "empty"):
        raise ValueError(f"unknown load mode {mode!r}")
    if mode == "empty" and _has_rows(spark, path, fmt):
        raise TargetNotEmpty(f"table at {path} already holds rows")
    writer = rows.select(*SNAPSHOT_COLUMNS).write.mode("append" if mode == "append" else "overwrite")
    writer = writer.partitionBy("period_web").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def _has_rows(spark: SparkSession, path: str, fmt: str) -> bool:
    if fmt == "parquet":
        return table_exists(spark, path) and not read_weekly(spark, path).isEmpty()
    try:
        reader = spark.read.schema(SNAPSHOT_SCHEMA).format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        return not reader.load(path).isEmpty()
    except AnalysisException:
        return False


def upsert_partitions(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                      partition_col: str, newer: list[Column] | None, staging_path: str) -> None:
    """Merge ``updates`` into a partitioned table keyed by ``keys``.

    Only partitions touched by ``updates`` are read and rewritten.  Per key
    the row with the greatest ``newer`` ordering wins (stored rows included);
    with ``newer=None`` an update always replaces the stored row.  The merged
    partitions are staged before they replace the stored ones.
    """
    cols = updates.columns
    incoming = updates.withColumn("_src", F.lit(1))
    if table_exists(spark, path):
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        stored = spark.read.schema(updates.schema).option("basePath", path).parquet(path)
        stored = stored.where(among(partition_col, touched)).select(*cols).withColumn("_src", F.lit(0))
        candidates = stored.unionByName(incoming)
    else:
        candidates = incoming
    order = F.struct(*(newer or []), F.col("_src")) if newer else F.col("_src")
    merged = candidates.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("r")).select("r.*")
    staged = stage(merged, staging_path, [partition_col])
    overwrite_partitions(staged.select(*cols), path, [partition_col])


def merge_newest(spark: SparkSession, path: str, updates: DataFrame, key: str, partition_col: str,
                 newer: list[str], staging_path: str) -> None:
    """Merge ``updates`` into a partitioned table that keeps one row per
    ``key``, the one with the greatest ``newer`` columns; on a tie an update wins.

    ``partition_col`` must follow from ``key``.  Which rows stay is decided on the key
    and ``newer`` columns alone.  The other columns, whole documents for instance, are
    only picked by a join, and only partitions in which an update wins are rewritten."""
    narrow, columns = [key, partition_col, *newer], updates.columns
    rows = updates.select(*narrow, F.lit(True).alias("_new"))
    stored = None
    if table_exists(spark, path):
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        stored = spark.read.schema(updates.schema).option("basePath", path).parquet(path).where(among(partition_col, touched))
        rows = rows.unionByName(stored.select(*narrow, F.lit(False).alias("_new")))
    last = rows.groupBy(key, partition_col).agg(F.max(F.struct(*newer, "_new")).alias("_last")).where("_last._new")
    last = stage(last.select(key, partition_col, *[f"_last.{name}" for name in newer]), f"{staging_path}/winners")
    chosen = updates.join(last, null_safe_match(updates, last, narrow), "left_semi")
    if not updates.groupBy(*narrow).count().where("count > 1").isEmpty():
        chosen = chosen.dropDuplicates([key])
    if stored is not None:
        changed = [r[0] for r in last.select(partition_col).distinct().collect()]
        others = stored.where(among(partition_col, changed)).join(last, stored[key].eqNullSafe(last[key]), "left_anti")
        chosen = stage(chosen.unionByName(others.select(*columns)), f"{staging_path}/merged")
    # A partition goes to one task, or to several if it is large.
    overwrite_partitions(chosen.hint("rebalance", partition_col), path, [partition_col])


def replace_weeks(spark: SparkSession, path: str, rows: DataFrame, weeks: set[str | None]) -> None:
    """Replace exactly the partitions ``weeks`` of the weekly table with
    ``rows``, which must not be read from it; weeks without rows are emptied."""
    overwrite_partitions(rows, path, ["period_web"])
    filled = {r[0] for r in rows.select("period_web").distinct().collect()}
    nothing = spark.createDataFrame([], T.StructType([f for f in SNAPSHOT_SCHEMA if f.name != "period_web"]))
    for week in weeks - filled:
        folder = "__HIVE_DEFAULT_PARTITION__" if week is None else week
        nothing.write.mode("overwrite").parquet(f"{path}/period_web={folder}")


def read_partitioned(spark: SparkSession, path: str, schema, columns: list[str], fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(path).select(*columns)
