"""Jobs over the input tables in ``data_dir``.

Every job takes ``(spark, data_dir, **parameters)`` and returns a lazy
DataFrame; nothing runs until the caller acts on it.  Parameter defaults are
the documented defaults of each job.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidsnap.functions import dates, ids
from vidsnap.functions import jsonfuncs as J
from vidsnap.operators import analytics
from vidsnap.operators import audits
from vidsnap.operators import captures as cap
from vidsnap.operators import documents as docs
from vidsnap.operators import learning
from vidsnap.operators import payloads
from vidsnap.operators import storage as store
from vidsnap.operators import snapshots as snap
from vidsnap.operators import timelines
from vidsnap.operators import worklist as wl
from vidsnap.schemas import SNAPSHOT_COLUMNS
from vidsnap.session import scratch_dir
from vidsnap.sinks import worklist as wl_sink
from vidsnap.sources import files
from vidsnap.sources.tables import load

DEFAULT_RUN_DATE = "2024-09-18"


def post_snapshots(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
                   output_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated 36-column snapshot rows of one run day.

    The day's captures are parsed and classified once and staged under
    ``output_dir`` (a fresh folder by default); rejected captures are written
    to ``output_dir/quarantine`` with their reason and the snapshot rows are
    built from the staged accepted captures."""
    out = output_dir or scratch_dir(spark, "post-snapshots")
    rows, _ = snap.snapshots_with_quarantine(spark, load(spark, data_dir, "captures"),
                                             load(spark, data_dir, "manifest"), run_date, out)
    return rows


def stored_file_snapshots(spark: SparkSession, data_dir: str, manifest_path: str, run_date: str = DEFAULT_RUN_DATE,
                          output_dir: str | None = None) -> DataFrame:
    """``post_snapshots`` from files: ``data_dir`` is the capture store and
    ``manifest_path`` the day's worklist TSV."""
    out = output_dir or scratch_dir(spark, "stored-file-snapshots")
    rows, _ = snap.snapshots_with_quarantine(spark, files.read_capture_files(spark, data_dir, run_date),
                                             files.read_manifest_tsv(spark, manifest_path, with_pos=True), run_date, out)
    return rows


def post_snapshots_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of every capture day that is a real date, with the
    capture ``day``; identical rows collapse within each day.  This is the
    backfill form of ``post_snapshots``: one plan, one pass over captures."""
    return snap.snapshot_rows(load(spark, data_dir, "captures"), load(spark, data_dir, "manifest"))


def snapshot_quarantine(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Captures of one run day that cannot become snapshot rows, with why."""
    return snap.quarantine(load(spark, data_dir, "captures"), run_date)


# --- worklist -------------------------------------------------------------

def due_worklist(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
                 output_dir: str | None = None) -> DataFrame:
    """The posts due on ``run_date`` in priority order.  Exports the day's
    worklist as TSV and its URL list under ``output_dir`` and fails when
    nothing is due."""
    manifest = load(spark, data_dir, "manifest")
    ranked = wl.ranked_due(manifest, run_date)
    if ranked.isEmpty():
        raise wl.NothingDue(f"no worklist row is due on {run_date}")
    out = output_dir or scratch_dir(spark, "worklist-export")
    paths = wl_sink.export_paths(out, run_date)
    wl_sink.write_manifest_tsv(ranked, paths["manifest"], manifest.columns)
    wl_sink.write_url_list(ranked, paths["urls"])
    return ranked.select("rank", "pos", "share_url", "region", "first_seen_date")


def url_list_load(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
                  output_dir: str | None = None) -> DataFrame:
    """Export the day's URL list and read it back as ordered rows."""
    out = output_dir or scratch_dir(spark, "url-list")
    ranked = wl.ranked_due(load(spark, data_dir, "manifest"), run_date)
    path = wl_sink.export_paths(out, run_date)["urls"]
    wl_sink.write_url_list(ranked, path)
    return wl_sink.read_url_list(spark, path)


def pending_worklist(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Due URLs without a raw capture file for the run day."""
    return wl.pending(load(spark, data_dir, "manifest"), load(spark, data_dir, "storage_objects"), run_date)


def processed_worklist(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Due URLs whose raw capture file exists for the run day."""
    return wl.processed(load(spark, data_dir, "manifest"), load(spark, data_dir, "storage_objects"), run_date)


def worklist_shards(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
                    n_workers: int = 1, batch_size: int = 5) -> DataFrame:
    """Pending URLs labelled with worker shard and batch, in priority order."""
    return wl.shards(load(spark, data_dir, "manifest"), load(spark, data_dir, "storage_objects"),
                     run_date, n_workers, batch_size)


def manifest_last_wins(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One worklist row per stripped URL for the run day, latest line winning."""
    latest = snap.manifest_latest(load(spark, data_dir, "manifest"), run_date)
    return latest.select("share_url_key", "pos", "aweme_id", "job_date", "period", "region",
                         "first_seen_date", "create_time", "rescrape_3d", "rescrape_7d")


def manifest_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every worklist row typed leniently, unusable rows marked with a
    reason.  Usable rows are written to ``output_dir/accepted`` and the
    others, with their reason, to ``output_dir/rejected``."""
    out = output_dir or scratch_dir(spark, "manifest-load")
    staged = snap.stage_frame(wl.typed(load(spark, data_dir, "manifest")), os.path.join(out, "typed"))
    staged.where(F.col("reject_reason").isNull()).write.mode("overwrite").parquet(os.path.join(out, "accepted"))
    staged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    return staged


def post_id_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing post id of each worklist URL."""
    m = load(spark, data_dir, "manifest")
    return m.select("pos", "share_url", ids.post_id(F.col("share_url")).alias("post_id"))


def url_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content type and id of each routable worklist URL."""
    m = load(spark, data_dir, "manifest")
    out = m.select("pos", ids.route_type(F.col("share_url")).alias("content_type"),
                   ids.route_id(F.col("share_url")).alias("post_id"))
    return out.where(F.col("content_type").isNotNull())


def week_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-based week of each worklist row's first-seen date."""
    m = load(spark, data_dir, "manifest")
    first = dates.strict_date(F.col("first_seen_date"))
    return m.select("pos", first.alias("first_seen"), dates.week_start(first).alias("week"))


def partition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week label, table suffix and folder of every valid job date."""
    m = load(spark, data_dir, "manifest")
    d = m.select(dates.strict_date(F.col("job_date")).alias("job_date")).where(F.col("job_date").isNotNull()).distinct()
    return d.select(
        "job_date", dates.week_label(F.col("job_date")).alias("week_label"),
        dates.table_suffix(F.col("job_date")).alias("table_suffix"),
        F.concat_ws("/", dates.week_label(F.col("job_date")), F.date_format("job_date", "yyyy-MM-dd")).alias("folder"),
    )


def revisit_schedule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worklist rows that break the day-3 / day-7 revisit schedule."""
    return wl.schedule_problems(load(spark, data_dir, "manifest"))


def capture_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due, captured and pending posts for every job date."""
    return wl.coverage_daily(load(spark, data_dir, "manifest"), load(spark, data_dir, "storage_objects"))


def never_captured_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that were due but never got a usable raw capture."""
    return wl.never_captured(load(spark, data_dir, "manifest"), load(spark, data_dir, "storage_objects"))


# --- captured pages, API responses and media -------------------------------

def page_capture_extract(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fetched pages screened and turned into envelope data with a status.
    Pages are screened once and staged; accepted pages are written as
    envelopes ``(scrape_date, share_url, data)`` to ``output_dir/envelopes``
    and rejected ones with their status to ``output_dir/rejected``."""
    return _screen_pages(load(spark, data_dir, "page_captures"), output_dir or scratch_dir(spark, "page-extract"))


def _screen_pages(pages: DataFrame, out: str) -> DataFrame:
    staged = snap.stage_frame(cap.page_extract(pages), os.path.join(out, "screened"))
    staged.where(F.col("status") == "ok").select("scrape_date", "share_url", "data").write.mode("overwrite").parquet(
        os.path.join(out, "envelopes"))
    staged.where(F.col("status") != "ok").select("page_id", "share_url", "scrape_date", "status").write.mode(
        "overwrite").parquet(os.path.join(out, "rejected"))
    return staged


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each photo API request labelled by its decisive attempt."""
    t = cap.triage(load(spark, data_dir, "api_responses"))
    return t.select("request_id", "share_url", "attempts_used", "outcome", "accepted")


def response_capture_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted photo API bodies as capture envelopes."""
    return cap.response_envelopes(load(spark, data_dir, "api_responses"))


def media_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded images that are storage error texts, with the reason."""
    return cap.media_screen(load(spark, data_dir, "media_files"))


def capture_envelopes_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """File captures, accepted pages and accepted API bodies in one table."""
    return cap.all_envelopes(load(spark, data_dir, "captures"), load(spark, data_dir, "page_captures"),
                             load(spark, data_dir, "api_responses"))


# --- audits -------------------------------------------------------------------

def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture counts per folder day and payload class."""
    return audits.payload_audit(load(spark, data_dir, "captures"))


def unavailable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids whose capture says the post is unavailable, per day."""
    return audits.unavailable_posts(load(spark, data_dir, "captures"))


def login_gated_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures of posts that need a login, to refetch with a session."""
    return audits.login_gated_captures(load(spark, data_dir, "captures"))


def duplicate_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture files read more than once."""
    return audits.duplicate_captures(load(spark, data_dir, "captures"))


def late_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures written after their folder day ended."""
    return audits.late_captures(load(spark, data_dir, "captures"))


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lag quantiles of capture writes per folder day."""
    return audits.capture_lag_quantiles(load(spark, data_dir, "captures"))


def id_url_mismatch(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Snapshot rows of the run day whose id is not in their URL."""
    return audits.id_url_mismatch(post_snapshots(spark, data_dir, run_date))


def region_daily_capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot counts per capture day and region over every capture day."""
    rows = snap.snapshot_rows(load(spark, data_dir, "captures"), load(spark, data_dir, "manifest"))
    return audits.region_daily_summary(rows)


# --- documents and captions ---------------------------------------------------

def hashtags_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of each capture's caption, ending at whitespace or '#'."""
    return docs.caption_tags(load(spark, data_dir, "captures"), "split")


def hashtags_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of each capture's caption, ending only at whitespace."""
    return docs.caption_tags(load(spark, data_dir, "captures"), "greedy")


def hashtags_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sorted hashtag set of each capture's caption."""
    return docs.caption_tags(load(spark, data_dir, "captures"), "merged")


def clean_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop category names normalised into identifier-like text."""
    from vidsnap.functions.text import clean_category as clean
    c = load(spark, data_dir, "category_names")
    return c.select("category_id", "name", clean(F.col("name")).alias("cleaned"))


def json_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte size of each capture document."""
    return docs.json_size(load(spark, data_dir, "captures"))


def json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid capture document as one compact canonical JSON line."""
    return docs.json_normalize(load(spark, data_dir, "captures"))


def flat_record_scan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Object records from capture documents; arrays give one per object.
    The numbers of documents and of those without a record are written to
    ``output_dir/summary`` as JSON."""
    records, summary = docs.flat_records(load(spark, data_dir, "captures"))
    summary.write.mode("overwrite").json(os.path.join(output_dir or scratch_dir(spark, "flat-records"), "summary"))
    return records


def date_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date-shaped text in each stored object's path."""
    s = load(spark, data_dir, "storage_objects")
    return s.select("path", dates.date_from_name(F.col("path")).alias("name_date"))


# --- capture store listing ------------------------------------------------------

def latest_partition(spark: SparkSession, data_dir: str, prefix: str = "export/") -> DataFrame:
    """Newest dated folder under a prefix."""
    return store.latest_partition(load(spark, data_dir, "storage_objects"), prefix)


def date_range_partitions(spark: SparkSession, data_dir: str, prefix: str = "raw/",
                          start: str = "2024-09-09", end: str = "2024-10-06") -> DataFrame:
    """Child folders of a prefix whose names carry a date in a range."""
    return store.date_range_partitions(load(spark, data_dir, "storage_objects"), prefix, start, end)


def retention_candidates(spark: SparkSession, data_dir: str, prefix: str = "raw/",
                         as_of: str = "2024-10-28T00:00:00+00:00", days: int = 30) -> DataFrame:
    """Stored files older than the retention threshold (nothing is deleted)."""
    return store.retention_candidates(load(spark, data_dir, "storage_objects"), prefix,
                                      _dt.datetime.fromisoformat(as_of), days)


def missing_partitions(spark: SparkSession, data_dir: str, source: str = "raw/",
                       destination: str = "transform/", start_date: str = "2024-09-02") -> DataFrame:
    """Day folders of one stage missing from the next, to drive backfills."""
    return store.missing_partitions(load(spark, data_dir, "storage_objects"), source, destination, start_date)


def prefix_objects(spark: SparkSession, data_dir: str, prefix: str = "transform/",
                   extension: str = ".json") -> DataFrame:
    """Objects under a prefix with an extension, zero-length and '_' files left out."""
    return store.prefix_objects(load(spark, data_dir, "storage_objects"), prefix, extension)


def latest_object(spark: SparkSession, data_dir: str, prefix: str = "export/") -> DataFrame:
    """The last-listed object under a prefix."""
    return store.latest_object(load(spark, data_dir, "storage_objects"), prefix)


def storage_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects, bytes and empty objects per stage and day."""
    return store.usage_by_day(load(spark, data_dir, "storage_objects"))


def keyword_backlog(spark: SparkSession, data_dir: str, region: str = "korea", day: str = DEFAULT_RUN_DATE,
                    pages: int = 5, limit: int = 5) -> DataFrame:
    """Next search pages to fetch for a region and day."""
    return store.keyword_backlog(load(spark, data_dir, "search_keywords"), load(spark, data_dir, "storage_objects"),
                                 region, day, pages, limit)


def size_batches(spark: SparkSession, data_dir: str, step: int = 2100, limit: int = 104857600) -> DataFrame:
    """Export batches of capture rows cut by chunk count and byte limit."""
    return store.size_batches(load(spark, data_dir, "captures"), step, limit)


# --- analytics over the weekly snapshot table -------------------------------------

def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play and like growth between day-3 and day-7 revisits."""
    return analytics.engagement_growth(load(spark, data_dir, "loaded_posts"))


def author_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's latest follower count and captured posts."""
    return analytics.author_latest_stats(load(spark, data_dir, "loaded_posts"))


def weekly_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per week, region and hashtag."""
    return analytics.weekly_hashtag_counts(load(spark, data_dir, "loaded_posts"))


def top_posts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-played posts per week and region."""
    return analytics.top_posts_weekly(load(spark, data_dir, "loaded_posts"))


def music_trends_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and plays per week and sound."""
    return analytics.music_trends_weekly(load(spark, data_dir, "loaded_posts"))


def weekly_table_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended more than once, per week."""
    return analytics.weekly_table_duplicates(load(spark, data_dir, "loaded_posts"))


def approx_distinct_authors_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per week and region."""
    return analytics.approx_distinct_authors_weekly(load(spark, data_dir, "loaded_posts"))


def approx_play_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate play-count percentiles per week and region."""
    return analytics.approx_play_percentiles(load(spark, data_dir, "loaded_posts"))


def hashtag_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used by at least one percent of a week's posts."""
    return analytics.hashtag_heavy_hitters(load(spark, data_dir, "loaded_posts"))


# --- reporting and ad-hoc queries ---------------------------------------------------

def warehouse_query(spark: SparkSession, data_dir: str, query: str | None = None,
                    args: dict | None = None) -> DataFrame:
    """Run caller SQL over the snapshot table (``snapshots``) and the
    worklist (``worklist``), both registered as temporary views.  Named
    parameters (``:name``) are bound from ``args``.  The default query
    reports rows, distinct posts and worklist matches per week and region."""
    load(spark, data_dir, "loaded_posts").createOrReplaceTempView("snapshots")
    load(spark, data_dir, "manifest").createOrReplaceTempView("worklist")
    return spark.sql(query or DEFAULT_WAREHOUSE_QUERY, args=args or {})


DEFAULT_WAREHOUSE_QUERY = """
SELECT s.period_web, s.region, count(*) AS rows, count(DISTINCT s.share_url) AS posts,
       count_if(s.aweme_id IS NOT NULL) AS matched_rows
FROM snapshots s
GROUP BY s.period_web, s.region
"""


# --- learned models ----------------------------------------------------------------

def play_count_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2024-09-20") -> DataFrame:
    """Day-7 play predictions from day-3 snapshots, trained on posts before ``cutoff``."""
    return learning.play_count_forecast(load(spark, data_dir, "loaded_posts"), cutoff)


def ad_post_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsored-post scores for every post with a known ad flag."""
    return learning.ad_post_classifier(load(spark, data_dir, "loaded_posts"))


def page_snapshots(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
                   output_dir: str | None = None) -> DataFrame:
    """Snapshot rows of one day built straight from fetched HTML pages.
    The day's screened pages (rejected ones with their status) are kept under
    ``output_dir`` as by ``page_capture_extract``; envelopes that cannot
    become rows go to ``output_dir/quarantine`` with their reason."""
    out = output_dir or scratch_dir(spark, "page-snapshots")
    start = F.lit(run_date).cast("timestamp")
    fetched = load(spark, data_dir, "page_captures").where(
        (F.col("fetched_at") >= start) & (F.col("fetched_at") < start + F.expr("INTERVAL 1 DAY")))
    pages = _screen_pages(fetched, out)
    envelopes = pages.where((F.col("status") == "ok") & (F.col("scrape_date") == F.lit(run_date)))
    rows, rejected = snap.envelope_snapshots(envelopes.select("page_id", "share_url", "data"),
                                             load(spark, data_dir, "manifest"), run_date)
    rejected.select("page_id", "share_url", F.col("reject_reason").alias("reason")).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine"))
    return rows


def author_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower count per author and week and its change since the
    author's previous counted week."""
    return analytics.author_weekly_growth(load(spark, data_dir, "loaded_posts"))


def region_capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and job date: due URLs, captured URLs and hours from the
    job date's midnight to their first capture write."""
    return wl.capture_latency(load(spark, data_dir, "manifest"), load(spark, data_dir, "captures"))


def weekly_region_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and likes of distinct posts per week and region."""
    return analytics.weekly_region_engagement(load(spark, data_dir, "loaded_posts"))


def post_first_capture_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each post's first sighting and its first usable capture."""
    return audits.first_capture_gap(load(spark, data_dir, "manifest"), load(spark, data_dir, "captures"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types found in the captured documents of each valid day."""
    captures = snap.with_day(load(spark, data_dir, "captures")).where(F.col("day_date").isNotNull())
    return payloads.field_profile(captures.select(F.col("day_date").alias("day"), "data"))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every handle, nickname and verified state of each author, with dates."""
    return analytics.author_profile_history(load(spark, data_dir, "loaded_posts"))


def snapshot_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and post, the payload columns in which its fetched page and its
    stored capture file differ."""
    files = snap.with_day(load(spark, data_dir, "captures")).where(F.col("day_date").isNotNull())
    pages = J.filter_once(cap.page_extract(load(spark, data_dir, "page_captures")), F.col("status") == "ok")
    return snap.source_differences(files, pages.withColumnRenamed("scrape_date", "day"))


def crawl_snapshots(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Snapshot rows of all days from everything fetched, video pages and
    photo responses together, one capture per post and day.

    Under ``output_dir`` are kept: ``rejected_pages`` and ``failed_requests`` with
    their status, the chosen ``envelopes`` by day, and the ``quarantine`` of those that
    could not become rows, with the reason."""
    out = output_dir or scratch_dir(spark, "crawl-snapshots")
    pages = snap.stage_frame(cap.page_extract(load(spark, data_dir, "page_captures"), "fetched_at"), os.path.join(out, "pages"))
    responses = snap.stage_frame(cap.triage(load(spark, data_dir, "api_responses")), os.path.join(out, "responses"))
    pages.where(F.col("status") != "ok").select("page_id", "share_url", "scrape_date", "status").write.mode(
        "overwrite").parquet(os.path.join(out, "rejected_pages"))
    responses.where(~F.col("accepted")).select("request_id", "share_url", "attempts_used", "outcome").write.mode(
        "overwrite").parquet(os.path.join(out, "failed_requests"))
    stored = os.path.join(out, "envelopes")
    chosen = cap.latest_fetches(pages, responses)
    chosen.write.mode("overwrite").partitionBy("scrape_date").parquet(stored)
    envelopes = spark.read.schema(chosen.schema).option("basePath", stored).parquet(stored)
    rows, _ = snap.staged_snapshots(envelopes.withColumn("day", F.col("scrape_date")), load(spark, data_dir, "manifest"), out,
                                    keep=("is_page", "id"))
    return rows.select(*SNAPSHOT_COLUMNS)


def revisit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every due visit ended, from captured to missing."""
    found = audits.revisit_outcomes(load(spark, data_dir, "manifest"), load(spark, data_dir, "captures"))
    return found.select("pos", "job_date", "post_id", "outcome", "capture_id")


def post_survival_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts up on day 3 and day 7, and taken down in between, per week."""
    return audits.post_survival_weekly(
        audits.revisit_outcomes(load(spark, data_dir, "manifest"), load(spark, data_dir, "captures")))


def breakout_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-7 plays of each post against its author's other posts."""
    return analytics.breakout_posts(load(spark, data_dir, "loaded_posts"))


def post_stage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages each due post passed, and the one it got lost at."""
    return timelines.stage_trace(load(spark, data_dir, "manifest"), load(spark, data_dir, "storage_objects"), load(spark, data_dir, "loaded_posts"))


def post_growth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays gained between one fetch of a post and the next, from all sources."""
    return timelines.growth_timeline(timelines.all_fetches(
        load(spark, data_dir, "captures"), load(spark, data_dir, "page_captures"), load(spark, data_dir, "api_responses")))
