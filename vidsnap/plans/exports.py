"""Jobs that write files for others to read, in folders named by date, and
return what they read back from them.

Names that begin with an underscore hold reports about an export, not its data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidsnap.operators import analytics
from vidsnap.operators import captures as cap
from vidsnap.operators import snapshots as snap
from vidsnap.operators import storage as store
from vidsnap.schemas import CAPTURE_SCHEMA
from vidsnap.session import scratch_dir
from vidsnap.sinks import tables as tbl
from vidsnap.sinks.files import RowFiles
from vidsnap.sources.tables import load

#: JSON would otherwise cut instants to milliseconds.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def media_export(spark: SparkSession, data_dir: str, export_root: str | None = None) -> DataFrame:
    """Write every usable cover image to ``<fetch date>/<media_id>.jpg`` under
    ``export_root`` and read the images back.  Failed downloads (error texts in place
    of an image) are listed with URL and reason in ``_rejected``."""
    root = export_root or scratch_dir(spark, "media-export")
    spark.dataSource.register(RowFiles)
    media = load(spark, data_dir, "media_files").withColumn("reason", cap.media_error(F.col("content")))
    name = F.concat(cap.utc_day_text(F.col("fetched_at")), F.lit("/"), F.col("media_id").cast("string"), F.lit(".jpg"))
    media.where(F.col("reason").isNull()).select(name.alias("path"), "content").write.format("row_files").mode("append").save(root)
    media.where(F.col("reason").isNotNull()).select("media_id", "url", "reason").write.mode("overwrite").parquet(os.path.join(root, "_rejected"))
    exported = spark.read.format("row_files").load(root)
    return exported.select(F.regexp_extract("path", r"([0-9]+)\.jpg\z", 1).cast("bigint").alias("media_id"),
                           F.substring_index("path", "/", 1).cast("date").alias("export_date"), "path", "content")


def reporting_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the weekly table into ``measurements`` (by job date), ``posts``,
    ``authors`` and ``sounds`` under ``output_dir`` and read the measurements back.

    ``_skipped`` tells how many rows have no post id or no job date; they are in none of
    the tables."""
    root = output_dir or scratch_dir(spark, "reporting")
    rows = load(spark, data_dir, "loaded_posts")
    measurements = analytics.daily_measurements(rows)
    tbl.overwrite_partitions(measurements.hint("rebalance", "job_date"), os.path.join(root, "measurements"), ["job_date"])
    described = {
        "posts": ("aweme_id", {"share_url": "share_url", "created": "createTime_web", "caption": "desc", "is_ad": "is_ads",
                               "region": "region", "author_id": "author_id", "music_id": "music_id"}),
        "authors": ("author_id", {"handle": "author_uniqueId", "nickname": "author_nickname", "verified": "author_verified"}),
        "sounds": ("music_id", {"title": "music_title", "author_name": "music_authorName", "play_url": "music_playUrl"}),
    }
    for name, (key, columns) in described.items():
        analytics.latest_known(rows, key, columns).write.mode("overwrite").parquet(os.path.join(root, name))
    rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("aweme_id").isNull()).alias("without_post_id"),
             F.count_if(F.col("job_date").isNull()).alias("without_job_date")).write.mode("overwrite").json(os.path.join(root, "_skipped"))
    return tbl.read_partitioned(spark, os.path.join(root, "measurements"), measurements.schema, measurements.columns)


def capture_archive_export(spark: SparkSession, data_dir: str, export_root: str | None = None,
                           step: int = 2100, limit: int = 104857600) -> DataFrame:
    """Archive all captures as JSON lines under a folder per capture day, one
    file per batch, and read them back.

    A day's captures are taken in id order, ``step`` at a time, until a batch has
    ``limit`` bytes of documents.  Exporting again replaces the folders of the days
    concerned.  ``_summary`` tells how many captures were left out because their path
    names no valid day."""
    root = export_root or scratch_dir(spark, "capture-archive")
    captures = snap.with_day(load(spark, data_dir, "captures")).withColumn("day", F.col("day_date")).drop("day_date")
    captures.agg(F.count("day").alias("exported"), F.count_if(F.col("day").isNull()).alias("without_valid_day")).write.mode(
        "overwrite").json(os.path.join(root, "_summary"))
    dated = captures.where(F.col("day").isNotNull())
    batches = snap.stage_frame(store.day_batches(dated, step, limit), scratch_dir(spark, "archive-batches"))
    # One row per day, numbering the files of all days.
    before = F.sum(F.size("starts")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    files = batches.select("day", "starts", F.coalesce(before, F.lit(0)).alias("before"))
    n_files = batches.agg(F.sum(F.size("starts"))).first()[0] or 1
    # Eight bytes for every batch: the list stays small however much there is to archive.
    placed = dated.join(F.broadcast(files), "day").withColumn(
        "batch", (F.size(F.filter("starts", lambda start: start <= F.col("capture_id"))) - 1).cast("bigint"))
    rows = placed.withColumn("file", (F.col("before") + F.col("batch")).cast("int")).repartitionById(n_files, "file")
    columns = ["batch", *CAPTURE_SCHEMA.names]
    (rows.select(F.col("day").alias("export_date"), *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("timestampFormat", MICROSECONDS).partitionBy("export_date").json(root))
    schema = T.StructType([T.StructField("export_date", T.DateType()), T.StructField("batch", T.LongType()), *CAPTURE_SCHEMA.fields])
    return spark.read.schema(schema).option("basePath", root).option("timestampFormat", MICROSECONDS).json(root).select(*schema.names)
