"""Posts followed through time: from the worklist to the table, and from one
fetch to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidsnap.functions import dates, ids, jsonfuncs as J
from vidsnap.functions.counters import counted
from vidsnap.functions.text import strip_ws_or_null
from vidsnap.operators import captures as cap
from vidsnap.operators import snapshots as snap
from vidsnap.session import scratch_dir

# Stage, day and post id of a stored file.
_STAGE_FILE = "^(raw|transform)/[^/]*/([^/]*)/[^/]*/([0-9]+)\\.json\\z"


def stage_trace(manifest: DataFrame, storage: DataFrame, posts: DataFrame) -> DataFrame:
    """How far every due post came: captured, transformed, loaded, and the
    stage it got lost at (null when loaded).

    Worklist rows, files and table rows are each reduced to (day, post, stage) and
    counted together, so one grouping takes the place of three joins."""
    url_id = ids.post_id(strip_ws_or_null(F.col("share_url")))
    due = manifest.select(dates.strict_date(F.col("job_date")).alias("job_date"), url_id.alias("post_id"), F.lit("due").alias("stage"))
    part = lambda i: F.regexp_extract("path", _STAGE_FILE, i)
    files = storage.where(F.col("length") > 0).select(dates.strict_date(part(2)).alias("job_date"), part(3).alias("post_id"), part(1).alias("stage"), "path")
    expected = F.concat_ws("/", "stage", dates.week_label(F.col("job_date")), F.date_format("job_date", "yyyy-MM-dd"),
                           F.concat("stage", F.lit("_data")), F.concat("post_id", F.lit(".json")))
    loaded = posts.select("job_date", F.explode(F.array("aweme_id", url_id)).alias("post_id"), F.lit("loaded").alias("stage"))
    seen = due.unionByName(files.where(F.col("path") == expected).drop("path")).unionByName(loaded)
    reached = lambda stage: F.bool_or(F.col("stage") == stage)
    found = seen.where(F.col("job_date").isNotNull() & F.col("post_id").isNotNull()).groupBy("job_date", "post_id").agg(
        reached("due").alias("due"), reached("raw").alias("captured"), reached("transform").alias("transformed"), reached("loaded").alias("loaded"))
    lost_at = F.when(F.col("loaded"), F.lit(None)).when(F.col("transformed"), F.lit("load")).when(F.col("captured"), F.lit("transform")).otherwise(F.lit("capture"))
    return found.where("due").select("job_date", "post_id", "captured", "transformed", "loaded", lost_at.alias("lost_at"))


def all_fetches(captures: DataFrame, pages: DataFrame, responses: DataFrame) -> DataFrame:
    """``share_url``, ``fetched_at`` and ``data`` of every capture file, usable page
    and accepted photo response."""
    files = captures.select("share_url", F.col("modified_at").alias("fetched_at"), "data")
    usable = J.filter_once(cap.page_extract(pages, "fetched_at"), F.col("status") == "ok")
    bodies = cap.usable_responses(cap.triage(responses)).select("share_url", F.col("received_at").alias("fetched_at"), F.col("body").alias("data"))
    return files.unionByName(usable.select("share_url", "fetched_at", "data")).unionByName(bodies)


def _item_count(path: str) -> Column:
    """A counter of the post, written as digits in a number or a string.  A
    number with a fraction doesn't count, not even ``5.0``."""
    value = J.get(F.col("item"), path)
    return F.when(J.kind(value).isin("BIGINT", "STRING"), counted(J.get_text(value, "$")))


def growth_timeline(fetches: DataFrame) -> DataFrame:
    """Plays gained since the fetch before, in all and per hour, for every
    instant at which a post's plays were counted.

    ``fetches`` are rows of ``all_fetches``.  Rows are put in order within a post and
    day only; a day's first row looks up the last one of the days before.  So a post
    that is fetched all the time has its rows spread over as many tasks as days."""
    posts = fetches.withColumn("post_id", ids.route_id(F.col("share_url"))).where(F.col("post_id").isNotNull())
    accepted = J.where_fenced(snap.classify(posts), F.col("reject_reason").isNull())
    counts = J.filter_once(accepted.select("post_id", "fetched_at", _item_count("$.statsV2.playCount").alias("plays"),
                                           _item_count("$.statsV2.diggCount").alias("likes")), F.col("plays").isNotNull())
    instants = counts.groupBy("post_id", "fetched_at").agg(F.max("plays").alias("plays"), F.max("likes").alias("likes"))
    instants = snap.stage_frame(instants.withColumn("_day", F.to_date("fetched_at")), scratch_dir(fetches.sparkSession, "fetch-counts"))

    state = F.struct("fetched_at", "plays")
    days = instants.groupBy("post_id", "_day").agg(F.max(state).alias("_last"))
    days = days.select("post_id", "_day", F.lag("_last").over(Window.partitionBy("post_id").orderBy("_day")).alias("_earlier"))
    within = F.lag(state).over(Window.partitionBy("post_id", "_day").orderBy("fetched_at"))
    rows = instants.withColumn("_before", within).join(days, ["post_id", "_day"]).withColumn("_before", F.coalesce("_before", "_earlier"))
    gained = F.col("plays") - F.col("_before.plays")
    hours = dates.hours_since(F.col("fetched_at"), F.unix_micros("_before.fetched_at"))
    return rows.select("post_id", "fetched_at", "plays", "likes", gained.alias("plays_gained"), (gained / hours).alias("plays_per_hour"))
