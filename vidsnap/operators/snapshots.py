"""Captures to typed snapshot rows.

A capture envelope ``(file_path, share_url, data)`` holds one post's JSON as
captured on a day named by its folder ``raw/<monday>/<day>/raw_data/<id>.json``.
Each capture is classified once; accepted ones are flattened to the 36
snapshot columns, enriched with the day's worklist row for the same URL and
de-duplicated within the day.  Rejected ones are kept apart with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidsnap.functions import dates, jsonfuncs as J
from vidsnap.functions.text import strip_ws_or_null
from vidsnap.schemas import ITEM_SUB_OBJECTS, PAYLOAD_COLUMNS, PAYLOAD_FIELDS, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS

# <day> folder of a raw capture path.
_CAPTURE_DAY = "^raw/[^/]*/([^/]*)/raw_data/[^/]*\\z"

REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"
REASON_EMPTY = "empty"
REASON_BAD_SHAPE = "bad_shape"


def capture_day(file_path: Column) -> Column:
    """The ``<day>`` folder text of a raw capture path, or null."""
    return F.nullif(F.regexp_extract(file_path, _CAPTURE_DAY, 1), F.lit(""))


def captures_on(captures: DataFrame, run_date: str) -> DataFrame:
    """Captures whose folder day is ``run_date``.  The substring test is
    pushed into the Parquet scan; the exact folder test follows.  Of a store
    partitioned by ``day``, only that day's folder is read."""
    if "day" in captures.columns:
        captures = captures.where(F.col("day") == F.lit(run_date))
    return captures.where(
        F.col("file_path").contains(f"/{run_date}/raw_data/")
        & (capture_day(F.col("file_path")) == F.lit(run_date))
    )


def with_day(captures: DataFrame) -> DataFrame:
    """Adds ``day`` (folder text) and ``day_date`` (null unless a real date)."""
    day = capture_day(F.col("file_path"))
    return captures.withColumn("day", day).withColumn("day_date", dates.strict_date(day))


def _not_object(v: Column) -> Column:
    """Present, not JSON null, and not an object."""
    return v.isNotNull() & ~J.is_json_null(v) & ~J.is_object(v)


_SUBS_TYPE = "struct<" + ", ".join(f"{name}: variant" for name in ITEM_SUB_OBJECTS) + ">"


def classify(captures: DataFrame) -> DataFrame:
    """Parse each capture once and add ``v`` (VARIANT), ``item`` (the chosen
    post object) and ``reject_reason`` (null when accepted).

    The page-shape object wins when it is an object with at least one key,
    otherwise the API-shape value is used.  Reasons, first that applies:
    not_json, not_object, empty ({}), bad_shape (the chosen value is JSON
    null, a non-object, or one of its known sub-objects is not an object).
    A post missing at both paths is accepted with an empty payload.

    Each intermediate value is its own column, so it is computed once per
    row.  The result is fenced: filter it with ``jsonfuncs.where_fenced``.
    """
    v = F.col("v")
    steps = (
        captures.withColumn("v", J.parse(F.col("data")))
        .withColumn("_page", J.page_item(v))
        .withColumn("_page_keys", J.key_count(F.col("_page")))
    )
    steps = steps.withColumn(
        "item", F.when(F.coalesce(F.col("_page_keys") > 0, F.lit(False)), F.col("_page")).otherwise(J.api_item(v))
    )
    steps = steps.withColumn("_item_obj", J.is_object(F.col("item")))
    steps = steps.withColumn("_subs", F.when(F.col("_item_obj"), F.try_variant_get(F.col("item"), "$", _SUBS_TYPE)))
    sub_bad = F.lit(False)
    for name in ITEM_SUB_OBJECTS:
        sub_bad = sub_bad | F.coalesce(_not_object(F.col("_subs")[name]), F.lit(False))
    item = F.col("item")
    reason = (
        F.when(v.isNull(), F.lit(REASON_NOT_JSON))
        .when(~J.starts_object(F.col("data")), F.lit(REASON_NOT_OBJECT))
        .when(J.is_empty_object_text(F.col("data")), F.lit(REASON_EMPTY))
        .when(J.is_json_null(item) | (item.isNotNull() & ~F.col("_item_obj")) | sub_bad, F.lit(REASON_BAD_SHAPE))
    )
    out = steps.withColumn("reject_reason", reason)
    return J.fence(out.drop("_page", "_page_keys", "_item_obj", "_subs"))


def payload_columns(item: Column) -> list[Column]:
    """The 26 payload columns read from a post object VARIANT."""
    is_ad = J.get(item, "$.isAd")
    cols = [J.get_text(item, path).alias(name) for name, path in PAYLOAD_FIELDS]
    cols.insert(2, F.when(J.kind(is_ad) == "BOOLEAN", F.try_variant_get(is_ad, "$", "boolean")).alias("is_ads"))
    return cols


def manifest_latest(manifest: DataFrame, run_date: str | None = None) -> DataFrame:
    """One worklist row per (job_date text, stripped URL), the greatest
    ``pos`` winning; empty URLs are skipped.  Columns stay raw text plus
    ``share_url_key``.  With ``run_date``, only that job date is read.

    ``max_by`` keeps the aggregation partial on the map side, so a URL that
    is listed on every day never gathers its rows in one task.
    """
    rows = manifest
    if run_date is not None:
        rows = rows.where(F.col("job_date") == F.lit(run_date))
    rows = rows.withColumn("share_url_key", strip_ws_or_null(F.col("share_url"))).where(
        F.col("share_url_key").isNotNull()
    )
    keep = ["pos", "aweme_id", "job_date", "period", "region", "first_seen_date",
            "create_time", "rescrape_3d", "rescrape_7d"]
    latest = rows.groupBy("job_date", "share_url_key").agg(
        F.max_by(F.struct(*keep), F.col("pos")).alias("m")
    )
    return latest.select("share_url_key", *[F.col(f"m.{c}").alias(c) for c in keep])


def typed_manifest_columns(prefix: str = "m_") -> list[Column]:
    """Worklist columns typed for the snapshot table."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        c("aweme_id").alias("aweme_id"),
        dates.strict_date(c("job_date")).alias("job_date"),
        c("period").alias("period"),
        c("region").alias("region"),
        dates.strict_date(c("first_seen_date")).alias("first_seen_date"),
        dates.strict_timestamp_ntz(c("create_time")).alias("create_time"),
        dates.strict_tinyint(c("rescrape_3d")).alias("rescrape_3d"),
        dates.strict_tinyint(c("rescrape_7d")).alias("rescrape_7d"),
    ]


def enrich_and_flatten(accepted: DataFrame, manifest: DataFrame, run_date: str | None) -> DataFrame:
    """Left join accepted captures (with ``day``) to the latest worklist row
    of the same day and URL, then project the 36 snapshot columns plus
    ``day``.  The capture URL is matched as stored; the worklist URL is
    stripped.  AQE turns the join into a broadcast when the day's worklist
    is small at run time and splits skewed URL partitions otherwise."""
    latest = manifest_latest(manifest, run_date)
    m = latest.select(*[F.col(c).alias("m_" + c) for c in latest.columns])
    joined = accepted.join(
        m,
        (accepted["day"] == m["m_job_date"]) & (accepted["share_url"] == m["m_share_url_key"]),
        "left",
    )
    period_web = dates.week_label(dates.strict_date(F.col("day")))
    cols = [period_web.alias("period_web"), F.col("share_url")]
    cols += typed_manifest_columns()
    cols += payload_columns(F.col("item"))
    out = joined.select(F.col("day"), *cols)
    return out.select("day", *[F.col(n).cast(t).alias(n) for n, t in SNAPSHOT_FIELDS])


def snapshot_rows(captures: DataFrame, manifest: DataFrame, run_date: str | None = None,
                  distinct: bool = True) -> DataFrame:
    """Snapshot rows of ``run_date`` (or of every capture day that is a real
    date when ``run_date`` is None), with identical rows collapsed within
    each day.  Keeps ``day`` as the first column."""
    if run_date is not None:
        caps = with_day(captures_on(captures, run_date))
    else:
        caps = with_day(captures).where(F.col("day_date").isNotNull())
    accepted = J.where_fenced(classify(caps), F.col("reject_reason").isNull())
    rows = enrich_and_flatten(accepted, manifest, run_date)
    return rows.dropDuplicates() if distinct else rows


def post_snapshots(captures: DataFrame, manifest: DataFrame, run_date: str) -> DataFrame:
    """The 36-column snapshot rows of one run day."""
    return snapshot_rows(captures, manifest, run_date).select(*SNAPSHOT_COLUMNS)


def quarantine(captures: DataFrame, run_date: str | None = None) -> DataFrame:
    """Captures of ``run_date`` (or of every day) that cannot become snapshot
    rows: ``capture_id, file_path, share_url, reason``."""
    caps = captures_on(captures, run_date) if run_date is not None else captures
    rejected = J.where_fenced(classify(caps), F.col("reject_reason").isNotNull())
    return rejected.select("capture_id", "file_path", "share_url", F.col("reject_reason").alias("reason"))


def envelope_snapshots(envelopes: DataFrame, manifest: DataFrame, run_date: str) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows and rejected envelopes for envelopes of one day that
    come from elsewhere than the file store (fetched pages, API bodies).
    Envelopes need ``share_url`` and ``data``; the same classification,
    worklist matching, typing and de-duplication as file captures apply."""
    caps = envelopes.withColumn("day", F.lit(run_date))
    classified = classify(caps)
    rows = enrich_and_flatten(J.where_fenced(classified, F.col("reject_reason").isNull()), manifest, run_date)
    rejected = J.where_fenced(classified, F.col("reject_reason").isNotNull()).drop("v", "item", "day")
    return rows.dropDuplicates().select(*SNAPSHOT_COLUMNS), rejected


def stage_frame(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and return it read back, cutting its lineage: later
    readers share one computation and a lost executor re-reads files instead
    of recomputing the plan."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_snapshots(captures: DataFrame, manifest: DataFrame, work_dir: str, run_date: str | None = None,
                     keep: tuple[str, ...] = ("capture_id", "file_path")) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows and rejected captures from one parse.

    ``captures`` have ``day`` (text), ``share_url``, ``data`` and the columns
    ``keep``.  They are classified and staged under ``work_dir/classified``; the
    rejects are written to ``work_dir/quarantine`` with their reason.  Returns the (lazy)
    snapshot rows with ``day`` in front, identical ones collapsed within a day, and the
    quarantine as read back."""
    import os

    staged = stage_frame(classify(captures).select(*keep, "share_url", "day", "item", "reject_reason"),
                         os.path.join(work_dir, "classified"))
    quarantine_path = os.path.join(work_dir, "quarantine")
    staged.where(F.col("reject_reason").isNotNull()).select(
        *keep, "share_url", F.col("reject_reason").alias("reason")).write.mode("overwrite").parquet(quarantine_path)
    rows = enrich_and_flatten(staged.where(F.col("reject_reason").isNull()), manifest, run_date).dropDuplicates()
    return rows, captures.sparkSession.read.parquet(quarantine_path)


def snapshots_with_quarantine(spark, captures: DataFrame, manifest: DataFrame, run_date: str,
                              work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows and rejected captures of one day (see ``staged_snapshots``)."""
    rows, rejected = staged_snapshots(with_day(captures_on(captures, run_date)), manifest, work_dir, run_date)
    return rows.select(*SNAPSHOT_COLUMNS), rejected


def source_differences(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Per day and URL, whether its post was captured as a file, as a page or
    both, and in which payload columns the two then differ.

    Both inputs have ``day`` (text), ``share_url`` and ``data``.  A column differs when
    its distinct values, null included, are not the same in both.  Values are compared
    one per row, so repeated captures of a busy URL collapse before the shuffle."""
    columns = ["day", "share_url", "data"]
    both = files.select(*columns, F.lit(True).alias("_file")).unionByName(pages.select(*columns, F.lit(False).alias("_file")))
    accepted = J.where_fenced(classify(both.where(F.col("share_url").isNotNull())), F.col("reject_reason").isNull())
    rows = accepted.select("day", "share_url", "_file", *payload_columns(F.col("item")))
    values = rows.select("day", "share_url", "_file", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value")) for name in PAYLOAD_COLUMNS])).alias("_v"))
    found = values.groupBy("day", "share_url", "_v.name", "_v.value").agg(
        F.bool_or("_file").alias("in_file"), F.bool_or(~F.col("_file")).alias("in_page"))
    posts = found.groupBy("day", "share_url").agg(
        F.bool_or("in_file").alias("in_file"), F.bool_or("in_page").alias("in_page"),
        F.array_sort(F.collect_set(F.when(F.col("in_file") != F.col("in_page"), F.col("name")))).alias("differing"))
    in_both = F.col("in_file") & F.col("in_page")
    return posts.select(
        dates.strict_date(F.col("day")).alias("day"), "share_url",
        F.when(in_both, F.lit("both")).when(F.col("in_file"), F.lit("file_only")).otherwise(F.lit("page_only")).alias("presence"),
        F.when(in_both, F.col("differing")).alias("differing"))
