"""Exported images and capture archives, read back from their files."""

import datetime as dt
import json
import os

import pytest

from vidsnap.plans import exports
from vidsnap.schemas import CAPTURE_SCHEMA

NOON = dt.datetime(2024, 9, 18, 12, 0, 0, 123456)


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def _files(root):
    return sorted(os.path.relpath(os.path.join(folder, name), root) for folder, _, names in os.walk(root)
                  for name in names if not name.startswith((".", "_")) and "/_" not in folder)


def test_usable_images_become_files_and_errors_are_set_aside(spark, tmp_path):
    late = dt.datetime(2024, 9, 18, 23, 59, 59)
    media = [(1, "u/1", NOON, b"\xff\xd8\x00image"), (2, "u/1", late, b""), (3, "u/3", NOON, b"<Error>Access Denied</Error>"),
             (4, "u/4", late + dt.timedelta(seconds=1), b"\xff\xd8\x00image")]
    _table(spark, str(tmp_path), "media_files", media, "media_id long, url string, fetched_at timestamp, content binary")
    root = str(tmp_path / "out")
    for _ in range(2):  # exporting again changes nothing
        got = {r["media_id"]: (str(r["export_date"]), r["path"], bytes(r["content"])) for r in exports.media_export(spark, str(tmp_path), root).collect()}
        assert got == {1: ("2024-09-18", "2024-09-18/1.jpg", media[0][3]), 2: ("2024-09-18", "2024-09-18/2.jpg", b""), 4: ("2024-09-19", "2024-09-19/4.jpg", media[3][3])}
    assert _files(root) == ["2024-09-18/1.jpg", "2024-09-18/2.jpg", "2024-09-19/4.jpg"]
    assert [tuple(r) for r in spark.read.parquet(f"{root}/_rejected").collect()] == [(3, "u/3", "Access Denied")]


def _captures(rows):
    return [(i, f"raw/2024-09-16/{day}/raw_data/{i}.json", NOON, None if i % 2 else day, "u", text) for i, day, text in rows]


def test_archived_captures_come_back_unchanged_in_batches(spark, tmp_path):
    odd = ["", "{broken", "line\nbreak\r\n\t\"quoted\" \\", "é 日本   😀", '{"a": 1.50}', "null"]
    rows = [(i, "2024-09-18" if i < 10 else "2024-09-19", odd[i % 6].ljust(10) if i > 5 else odd[i]) for i in range(15)] + [(20, "2024-09-31", "x"), (21, "latest", "x")]
    _table(spark, str(tmp_path), "captures", _captures(rows), CAPTURE_SCHEMA)
    root = str(tmp_path / "out")
    for _ in range(2):
        got = exports.capture_archive_export(spark, str(tmp_path), root, step=2, limit=30).collect()
        assert sorted(tuple(r)[2:] for r in got) == _captures(rows[:15])
    expected, filled = {}, {}
    for day in ("2024-09-18", "2024-09-19"):
        own, batch, filled = [r for r in rows if r[1] == day], 0, 0
        for at in range(0, len(own), 2):
            expected |= {i: batch for i, _, _ in own[at:at + 2]}
            filled += sum(len(text.encode()) for _, _, text in own[at:at + 2])
            if filled >= 30:
                batch, filled = batch + 1, 0
    assert {r["capture_id"]: r["batch"] for r in got} == expected and max(expected.values()) > 1
    files = [name for name in _files(root) if name.startswith("export_date=")]
    held = [{json.loads(line)["batch"] for line in open(os.path.join(root, name), encoding="utf-8").read().split("\n") if line} for name in files]
    assert all(len(batches) == 1 for batches in held) and len(files) == len({(r["export_date"], r["batch"]) for r in got})
    summary = spark.read.json(f"{root}/_summary").first()
    assert (summary["exported"], summary["without_valid_day"]) == (15, 2)


def test_an_export_leaves_other_days_alone(spark, tmp_path):
    root = str(tmp_path / "out")
    for day in ("2024-09-18", "2024-09-19"):
        _table(spark, str(tmp_path), "captures", _captures([(1, day, "{}")]), CAPTURE_SCHEMA)
        rows = exports.capture_archive_export(spark, str(tmp_path), root)
    assert sorted(str(r["export_date"]) for r in rows.collect()) == ["2024-09-18", "2024-09-19"]
    _table(spark, str(tmp_path), "captures", [], CAPTURE_SCHEMA)
    assert exports.capture_archive_export(spark, str(tmp_path), root).count() == 2
