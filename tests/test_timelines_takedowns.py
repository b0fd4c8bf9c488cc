"""Stage traces, growth timelines, breakout posts, reporting tables and
takedowns on hand-built rows (all made up for the tests)."""

import datetime as dt
import json
import os
import statistics

from tests.test_snapshots import api, item, manifest, url
from vidsnap.operators import timelines
from vidsnap.plans import exports
from vidsnap.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

DAY = dt.date(2024, 9, 18)
NOON = dt.datetime(2024, 9, 18, 12)
GONE = json.dumps({"__DEFAULT_SCOPE__": {"webapp.video-detail": {"statusCode": 10204, "statusMsg": "gone"}}})


def posts(spark, rows):
    """Table rows from dictionaries; columns left out are null."""
    return spark.createDataFrame([tuple({"period_web": "2024-09-16", **row}.get(c) for c in SNAPSHOT_COLUMNS) for row in rows], SNAPSHOT_SCHEMA)


def test_posts_are_traced_to_the_stage_they_got_lost_at(spark):
    listed = manifest(spark, [(i, str(i), u, "korea") for i, u in enumerate([url("1"), url("2"), url("3"), url("4") + "\n", url("4"), url("5"), url("6") + "/", None])])
    path = lambda stage, pid, week="2024-09-16": f"{stage}/{week}/2024-09-18/{stage}_data/{pid}.json"
    files = [(path("raw", "2"), 5), (path("raw", "2"), 5), (path("raw", "3"), 5), (path("transform", "3"), 5), (path("transform", "1"), 0),
             (path("raw", "1", "2024-09-09"), 5), (path("raw", "5"), 5), (path("raw", "9"), 5)]
    storage = spark.createDataFrame(files, "path string, length long")
    table = posts(spark, [{"job_date": DAY, "aweme_id": "4"}, {"job_date": DAY, "share_url": url("5") + " "}, {"job_date": DAY - dt.timedelta(1), "aweme_id": "1"}, {"aweme_id": "2"}])
    got = {r["post_id"]: (r["captured"], r["transformed"], r["loaded"], r["lost_at"]) for r in timelines.stage_trace(listed, storage, table).collect()}
    assert got == {"1": (False, False, False, "capture"), "2": (True, False, False, "transform"), "3": (True, True, False, "load"),
                   "4": (False, False, True, None), "5": (True, False, True, None)}


def test_growth_is_measured_from_fetch_to_fetch_across_days(spark):
    at = lambda hours: NOON + dt.timedelta(hours=hours)
    counts = [(0, "100"), (0, "90"), (2, 150), (30, "140"), (31, "x"), (32, 5.0), (33, -1), (80, "9" * 30), (102, "212")]
    rows = [(url("1"), at(h), api(item("1", plays=plays))) for h, plays in counts]
    rows += [(url("2") + "?from=app", at(1), api(item("2", plays="7"))), ("no id", at(1), api(item("3"))), (url("4"), at(1), "{"), (None, at(1), api(item("4")))]
    got = timelines.growth_timeline(spark.createDataFrame(rows, "share_url string, fetched_at timestamp, data string"))
    assert [(r["post_id"], r["fetched_at"], r["plays"], r["likes"], r["plays_gained"], r["plays_per_hour"]) for r in got.orderBy("post_id", "fetched_at").collect()] == [
        ("1", at(0), 100, 1, None, None), ("1", at(2), 150, 1, 50, 25.0), ("1", at(30), 140, 1, -10, -10 / 28), ("1", at(102), 212, 1, 72, 1.0),
        ("2", at(1), 7, 1, None, None)]


def test_reporting_tables_hold_every_id_once(spark, tmp_path):
    rows = [{"aweme_id": "1", "job_date": DAY, "author_id": "a", "music_id": "m", "desc": "old", "stats_playCount": "9"},
            {"aweme_id": "1", "job_date": DAY, "author_id": "b", "stats_playCount": "10", "stats_diggCount": "1.5"},
            {"aweme_id": "1", "job_date": DAY + dt.timedelta(4)}, {"aweme_id": "2", "job_date": DAY, "author_id": "a", "author_nickname": "n"},
            {"job_date": DAY, "author_id": "c"}, {"aweme_id": "3"}]
    posts(spark, rows).write.parquet(str(tmp_path / "loaded_posts.parquet"))
    out = str(tmp_path / "out")
    for _ in range(2):  # a second run replaces the first
        got = exports.reporting_tables(spark, str(tmp_path), out)
        assert sorted((r["aweme_id"], r["job_date"], r["author_id"], r["music_id"], r["plays"], r["likes"]) for r in got.collect()) == [
            ("1", DAY, "b", "m", 10, None), ("1", DAY + dt.timedelta(4), None, None, None, None), ("2", DAY, "a", None, None, None)]
    read = lambda name, *columns: sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, name)).select(*columns).collect())
    assert read("posts", "aweme_id", "caption", "last_day") == [("1", "old", DAY + dt.timedelta(4)), ("2", None, DAY)]
    assert read("authors", "author_id", "nickname") == [("a", "n"), ("b", None)] and read("sounds", "music_id") == [("m",)]
    skipped = spark.read.json(os.path.join(out, "_skipped")).first()
    assert (skipped["rows"], skipped["without_post_id"], skipped["without_job_date"]) == (6, 1, 1)
