"""Data-quality audits over raw captures and snapshot rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidsnap.functions import dates, ids, jsonfuncs as J
from vidsnap.functions.text import strip_ws_or_null
from vidsnap.operators import snapshots as snap
from vidsnap.operators.worklist import raw_capture_path
from vidsnap.schemas import PAYLOAD_COLUMNS


def payload_class(v: Column) -> Column:
    """unreadable, login_gated, unavailable or other, first that applies,
    for a parsed document ``v``."""
    return (
        F.when(v.isNull(), F.lit("unreadable"))
        .when(J.login_gated(v), F.lit("login_gated"))
        .when(J.unavailable(v), F.lit("unavailable"))
        .otherwise(F.lit("other"))
    )


def classified(captures: DataFrame) -> DataFrame:
    """Captures with a real folder day, each with its payload ``kind``
    (fenced: filter with ``jsonfuncs.where_fenced``)."""
    rows = snap.with_day(captures).where(F.col("day_date").isNotNull())
    kinds = rows.withColumn("_v", J.parse(F.col("data"))).withColumn("kind", payload_class(F.col("_v")))
    return J.fence(kinds.drop("_v"))


def payload_audit(captures: DataFrame) -> DataFrame:
    """Capture counts per folder day and payload class (repeats counted)."""
    return classified(captures).groupBy(F.col("day_date").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("captures")
    )


def unavailable_posts(captures: DataFrame) -> DataFrame:
    """Distinct (day, post id) whose capture says the post is unavailable."""
    rows = J.where_fenced(classified(captures), F.col("kind") == "unavailable")
    return rows.select(F.col("day_date").alias("day"), ids.file_stem(F.col("file_path")).alias("post_id")).distinct()


def login_gated_captures(captures: DataFrame) -> DataFrame:
    """Captures whose page-shape post object carries the login key."""
    parsed = J.fence(captures.withColumn("_v", J.parse(F.col("data"))))
    gated = J.where_fenced(parsed, J.login_gated(F.col("_v")))
    return gated.select("capture_id", "file_path", "share_url", ids.file_stem(F.col("file_path")).alias("post_id"))


def duplicate_captures(captures: DataFrame) -> DataFrame:
    """Files read more than once, with how many distinct payloads they hold.
    Payloads are compared by SHA-256 digest, so the distinct count shuffles
    32 bytes per capture instead of the document."""
    agg = captures.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.unhex(F.sha2(F.col("data"), 256))).alias("distinct_payloads"),
        F.min("modified_at").alias("first_at"),
        F.max("modified_at").alias("last_at"),
    )
    return agg.where(F.col("copies") >= 2)


def late_captures(captures: DataFrame) -> DataFrame:
    """Captures written at or after the end of their folder day (UTC)."""
    rows = snap.with_day(captures).where(F.col("day_date").isNotNull())
    end = dates.utc_day_start_micros(F.date_add(F.col("day_date"), 1))
    rows = rows.where(F.unix_micros(F.col("modified_at")) >= end)
    return rows.select("capture_id", F.col("day_date").alias("day"), "modified_at",
                       dates.hours_since(F.col("modified_at"), end).alias("lag_hours"))


def capture_lag_quantiles(captures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th percentile and maximum of hours between a capture's
    folder day midnight (UTC) and its write time.  ``percentile_approx``
    keeps a bounded sketch per day instead of sorting the day's rows."""
    rows = snap.with_day(captures).where(F.col("day_date").isNotNull())
    lag = dates.hours_since(F.col("modified_at"), dates.utc_day_start_micros(F.col("day_date")))
    agg = rows.groupBy(F.col("day_date").alias("day")).agg(
        F.percentile_approx(lag, [0.5, 0.95], accuracy).alias("q"), F.max(lag).alias("max")
    )
    return agg.select("day", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q95"), "max")


def id_url_mismatch(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows whose id is missing or not part of their URL."""
    bad = F.col("aweme_id").isNull() | F.col("share_url").isNull() | ~F.col("share_url").contains(F.col("aweme_id"))
    return snapshots.where(bad).select("share_url", "aweme_id")


def region_daily_summary(snapshot_rows_with_day: DataFrame) -> DataFrame:
    """Per capture day and region: rows, distinct URLs, rows with an empty
    payload and rows that matched no worklist row."""
    empty = F.lit(True)
    for c in PAYLOAD_COLUMNS:
        empty = empty & F.col(c).isNull()
    return snapshot_rows_with_day.groupBy(dates.strict_date(F.col("day")).alias("job_day"), "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("share_url").alias("posts"),
        F.count_if(empty).alias("empty_payload"),
        F.count_if(F.col("aweme_id").isNull()).alias("unmatched"),
    )


def first_capture_gap(manifest: DataFrame, captures: DataFrame) -> DataFrame:
    """Per post with a valid first sighting: that day, the first day with a
    usable capture, and the days between.  Usable means readable, neither gated
    nor unavailable, and with at least one field of the post."""
    seen = manifest.select(ids.post_id(strip_ws_or_null(F.col("share_url"))).alias("post_id"),
                           dates.strict_date(F.col("first_seen_date")).alias("day"))
    seen = seen.where("post_id IS NOT NULL AND day IS NOT NULL").groupBy("post_id").agg(F.min("day").alias("first_seen"))
    days = snap.with_day(captures).where(F.col("day_date").isNotNull())
    usable = F.col("reject_reason").isNull() & (payload_class(F.col("v")) == "other") & (J.key_count(F.col("item")) > 0)
    first = J.where_fenced(snap.classify(days), usable).select(ids.file_stem(F.col("file_path")).alias("post_id"), "day_date")
    first = first.groupBy("post_id").agg(F.min("day_date").alias("first_capture"))
    return seen.join(first, "post_id", "left").select(
        "post_id", "first_seen", "first_capture", F.datediff("first_capture", "first_seen").alias("gap_days"))


def capture_outcomes(captures: DataFrame) -> DataFrame:
    """What the latest capture of each file shows: ``file_path``,
    ``capture_id`` and ``outcome`` (unreadable, login_gated, unavailable, rejected, no_post
    or captured, first that applies).  Documents are judged where they are read; only
    the verdicts are grouped."""
    has_post = F.coalesce(J.key_count(F.col("item")) > 0, F.lit(False))
    outcome = (F.when(F.col("_class") != "other", F.col("_class"))
               .when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
               .when(~has_post, F.lit("no_post")).otherwise(F.lit("captured")))
    judged = snap.classify(captures).withColumn("_class", payload_class(F.col("v"))).select(
        "file_path", "capture_id", "modified_at", outcome.alias("outcome"))
    latest = F.max_by(F.struct("capture_id", "outcome"), F.struct("modified_at", "capture_id"))
    return judged.groupBy("file_path").agg(latest.alias("r")).select("file_path", "r.*")


def revisit_outcomes(manifest: DataFrame, captures: DataFrame) -> DataFrame:
    """How every due visit ended, one row per worklist row with a valid job
    date and a URL.  Keeps the row's ``first_seen_date`` and revisit flags."""
    url = strip_ws_or_null(F.col("share_url"))
    due = manifest.select("pos", dates.strict_date(F.col("job_date")).alias("job_date"), url.alias("url"),
                          ids.post_id(url).alias("post_id"), "first_seen_date", "rescrape_3d", "rescrape_7d")
    due = due.where(F.col("job_date").isNotNull() & F.col("url").isNotNull())
    path = raw_capture_path(dates.week_label(F.col("job_date")), F.date_format("job_date", "yyyy-MM-dd"), F.col("post_id"))
    found = due.withColumn("file_path", path).join(capture_outcomes(captures), "file_path", "left")
    outcome = F.when(F.col("post_id").isNull(), F.lit("no_id")).otherwise(F.coalesce("outcome", F.lit("missing")))
    return found.select("pos", "job_date", "post_id", outcome.alias("outcome"), "capture_id",
                        "first_seen_date", "rescrape_3d", "rescrape_7d")


def gone_posts(captures: DataFrame) -> DataFrame:
    """``post_id`` of posts whose latest telling capture says they are
    unavailable.  Other captures tell only if they hold a post, so broken or empty ones
    change nothing, and a post that is seen again later is not gone."""
    days = snap.with_day(captures).where(F.col("day_date").isNotNull())
    judged = snap.classify(days).withColumn("_gone", payload_class(F.col("v")) == "unavailable")
    has_post = F.col("reject_reason").isNull() & F.coalesce(J.key_count(F.col("item")) > 0, F.lit(False))
    telling = J.where_fenced(judged, F.col("_gone") | has_post)
    last = F.max(F.struct("day_date", "modified_at", "capture_id", "_gone")).alias("last")
    return telling.groupBy(ids.file_stem(F.col("file_path")).alias("post_id")).agg(last).where("last._gone").select("post_id")


def post_survival_weekly(visits: DataFrame) -> DataFrame:
    """Per week of first sighting: posts still up on day 3 and on day 7, and
    those taken down in between.  ``visits`` are rows of ``revisit_outcomes``; each post
    counts once."""
    day_3, day_7 = F.col("rescrape_3d") == "1", F.col("rescrape_7d") == "1"
    seen = lambda day, outcome: F.coalesce(F.bool_or(day & (F.col("outcome") == outcome)), F.lit(False))
    posts = visits.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        dates.week_start(F.min(dates.strict_date(F.col("first_seen_date")))).alias("period"),
        seen(day_3, "captured").alias("up_3d"), seen(day_7, "captured").alias("up_7d"), seen(day_7, "unavailable").alias("gone_7d"))
    removed, stayed = F.count_if(F.expr("up_3d AND NOT up_7d AND gone_7d")), F.count_if(F.expr("up_3d AND up_7d"))
    return posts.where(F.col("period").isNotNull()).groupBy("period").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("up_3d").alias("up_3d"), F.count_if("up_7d").alias("up_7d"), removed.alias("removed"),
        (removed / F.nullif(removed + stayed, F.lit(0))).alias("removal_rate"))
