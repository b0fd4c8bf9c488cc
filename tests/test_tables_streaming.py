"""Table-changing jobs and streaming restarts, on temporary folders."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vidsnap.operators import snapshots as snap
from vidsnap.schemas import CAPTURE_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from vidsnap.sinks import tables as tbl


def _rows(spark, specs):
    """Snapshot rows from (period_web, share_url, plays) triples; other columns null."""
    data = []
    for week, url, plays in specs:
        row = {c: None for c in SNAPSHOT_COLUMNS}
        row.update(period_web=week, share_url=url, stats_playCount=plays)
        data.append(tuple(row[c] for c in SNAPSHOT_COLUMNS))
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def _multiset(df):
    rows = [(r["period_web"], r["share_url"], r["stats_playCount"]) for r in df.collect()]
    return sorted(rows, key=repr)


def test_append_keeps_duplicates_and_idempotent_append_does_not(spark, tmp_path):
    table = str(tmp_path / "weekly")
    base = _rows(spark, [("2024-09-16", "u1", "1"), ("2024-09-16", "u1", "1"), ("2024-09-23", None, None)])
    tbl.append_weekly(base, table)
    batch = _rows(spark, [("2024-09-16", "u1", "1"), ("2024-09-23", None, None), ("2024-09-23", "u2", "5")])
    tbl.idempotent_append(spark, batch, table)
    tbl.idempotent_append(spark, batch, table)
    assert _multiset(tbl.read_weekly(spark, table)) == sorted(
        [("2024-09-16", "u1", "1")] * 2 + [("2024-09-23", None, None), ("2024-09-23", "u2", "5")], key=repr)
    tbl.append_weekly(batch, table)
    assert tbl.read_weekly(spark, table).count() == 7
    assert tbl.read_weekly(spark, table).columns == SNAPSHOT_COLUMNS


def test_replace_week_touches_only_that_week(spark, tmp_path):
    table = str(tmp_path / "weekly")
    tbl.append_weekly(_rows(spark, [("2024-09-16", "a", "1"), ("2024-09-23", "b", "2"), ("2024-09-23", "b", "2")]), table)
    tbl.replace_week(spark, table, _rows(spark, [("2024-09-16", "c", "3")]), "2024-09-16", str(tmp_path / "s1"))
    assert _multiset(tbl.read_weekly(spark, table)) == [("2024-09-16", "c", "3"), ("2024-09-23", "b", "2"), ("2024-09-23", "b", "2")]
    tbl.replace_week(spark, table, _rows(spark, []), "2024-09-23", str(tmp_path / "s2"))
    assert _multiset(tbl.read_weekly(spark, table)) == [("2024-09-16", "c", "3")]


def test_write_if_empty_refuses_a_filled_table(spark, tmp_path):
    table = str(tmp_path / "weekly")
    tbl.load_table(spark, _rows(spark, [("w", "a", "1")]), table, "empty")
    with pytest.raises(tbl.TargetNotEmpty):
        tbl.load_table(spark, _rows(spark, [("w", "b", "2")]), table, "empty")
    assert _multiset(tbl.read_weekly(spark, table)) == [("w", "a", "1")]
    tbl.load_table(spark, _rows(spark, [("w", "b", "2")]), table, "overwrite")
    assert _multiset(tbl.read_weekly(spark, table)) == [("w", "b", "2")]


def _files(table):
    return {folder: sorted(os.listdir(os.path.join(table, folder))) for folder in os.listdir(table) if "=" in folder}


T0 = dt.datetime(2024, 9, 18, 12, 0, 0)
DOC = json.dumps({"itemInfo": {"itemStruct": {"id": "1", "desc": "#a #b", "statsV2": {"playCount": "5"}}}})


def _caps(spark, rows):
    """Capture rows (capture_id, day, post, minutes after T0, data)."""
    data = [(cid, f"raw/2024-09-16/{day}/raw_data/{post}.json", T0 + dt.timedelta(minutes=m), day,
             f"https://x.example/video/{post}", doc) for cid, day, post, m, doc in rows]
    return spark.createDataFrame(data, CAPTURE_SCHEMA)


@pytest.fixture
def stored_in_parts(spark, tmp_path):
    """Tables whose captures are a folder of several files."""
    root = str(tmp_path / "tables")
    rows = [(1, "2024-09-18", "1", 0, DOC), (2, "2024-09-18", "1", 5, DOC), (3, "2024-09-19", "2", 70, DOC)]
    _caps(spark, rows).repartition(3).write.parquet(os.path.join(root, "captures.parquet"))
    spark.createDataFrame([(1, "2024-09-18", "2024-09-16", "1", " https://x.example/video/1?a=b ", "korea", "2024-09-15", None, "1", "0")],
                          "pos long, job_date string, period string, aweme_id string, share_url string, region string, first_seen_date string, "
                          "create_time string, rescrape_3d string, rescrape_7d string").write.parquet(os.path.join(root, "manifest.parquet"))
    return root
