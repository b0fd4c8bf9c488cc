"""One day's work reads one day's data, from tables and from stored files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vidsnap import __main__ as command
from vidsnap.operators import snapshots as snap
from vidsnap.plans import jobs
from vidsnap.schemas import CAPTURE_SCHEMA, SNAPSHOT_COLUMNS
from vidsnap.sinks import tables

DAY = "2024-09-18"
URL = "https://vid.example/@u/video/7"
DATA = {"itemInfo": {"itemStruct": {"id": "7", "desc": "made up #tag"}}}  # made up for the test


def test_snapshots_from_a_folder_of_files_and_a_tsv(spark, tmp_path):
    for day, name, text in [(DAY, "7", json.dumps({"scrape_date": DAY, "share_url": URL, "data": DATA})), (DAY, "8", "{broken"), ("2024-09-17", "9", "{}")]:
        folder = tmp_path / "raw" / "2024-09-16" / day / "raw_data"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{name}.json").write_text(text)
    header = ["share_url", "region", "job_date", "aweme_id", "period", "first_seen_date", "create_time", "rescrape_3d", "rescrape_7d"]
    lines = [[URL, region, DAY, "7", "p", "2024-09-15", "", "1", "0"] for region in ("old", "new")]
    (tmp_path / "list.tsv").write_text("\n".join("\t".join(cells) for cells in [header, *lines]) + "\n")
    out = jobs.stored_file_snapshots(spark, str(tmp_path), str(tmp_path / "list.tsv"), DAY, str(tmp_path / "out"))
    assert out.columns == SNAPSHOT_COLUMNS
    rows = out.collect()
    assert [(r["share_url"], r["region"], r["aweme_id"]) for r in rows] == [(URL, "new", "7")]
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r["file_path"], r["reason"]) for r in rejected] == [(f"raw/2024-09-16/{DAY}/raw_data/8.json", "not_json")]


def test_a_store_partitioned_by_day_is_pruned(spark, tmp_path, capsys):
    rows = [(i, f"raw/2024-09-16/{day}/raw_data/7.json", None, day, URL, json.dumps(DATA)) for i, day in enumerate(["2024-09-17", DAY])]
    path = str(tmp_path / "captures")
    spark.createDataFrame(rows, CAPTURE_SCHEMA).withColumn("day", F.col("scrape_date")).write.partitionBy("day").parquet(path)
    found = snap.captures_on(spark.read.parquet(path), DAY)
    assert [r["capture_id"] for r in found.collect()] == [1]
    found.explain("formatted")
    assert "(day#" in (plan := capsys.readouterr().out).split("PartitionFilters: ")[1].split("\n")[0] and DAY in plan


def _weekly(spark, rows):
    frame = spark.createDataFrame(rows, "period_web string, share_url string")
    return frame.select(*[F.col(c) if c in frame.columns else F.lit(None).cast(tables.SNAPSHOT_SCHEMA[c].dataType).alias(c) for c in SNAPSHOT_COLUMNS])


def test_dedup_leaves_clean_weeks_alone(spark, tmp_path):
    path = str(tmp_path / "weekly")
    tables.append_weekly(_weekly(spark, [("2024-09-09", "a"), ("2024-09-09", "b"), ("2024-09-16", "a"), ("2024-09-16", "a"), (None, "c"), (None, "c")]), path)
    clean = sorted(os.listdir(f"{path}/period_web=2024-09-09"))
    assert tables.dedup_weekly(spark, path, str(tmp_path / "staged")) == 2
    assert sorted(os.listdir(f"{path}/period_web=2024-09-09")) == clean
    assert tables.read_weekly(spark, path).count() == 4
    assert tables.dedup_weekly(spark, path, str(tmp_path / "again")) == 0


def test_pending_urls_set_the_exit_code(spark, tmp_path, monkeypatch):
    for ok, code in ((True, 0), (False, 1)):
        monkeypatch.setattr(command, "find_job", lambda name: lambda session, folder: session.createDataFrame([(ok,)], "run_ok boolean"))
        assert command.main(["job", "folder", str(tmp_path / str(ok))]) == code
