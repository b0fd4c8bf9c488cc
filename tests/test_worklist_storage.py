"""Worklist, ordering and storage-listing jobs on small built tables."""

import datetime as dt
import random

from vidsnap.operators import storage
from vidsnap.schemas import MANIFEST_SCHEMA

TS = dt.datetime(2024, 9, 18, 10, 0, 0)


def _manifest(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def _storage(spark, paths):
    return spark.createDataFrame([(p, n, TS) for p, n in paths], "path string, length bigint, modified_at timestamp")


def test_size_batches_restart_after_limit(spark):
    sizes = [90, 90, 30, 30, 50, 10]
    caps = spark.createDataFrame([(i * 3 + 1, "x" * n) for i, n in enumerate(sizes)], "capture_id long, data string")
    got = storage.size_batches(caps, step=1, limit=100).orderBy("capture_id").collect()
    assert [r["batch"] for r in got] == [0, 0, 1, 1, 1, 2]
    assert [r["chunk"] for r in got] == list(range(6))


def test_latest_partition_and_missing_folders(spark):
    s = _storage(spark, [("export/2025-10-20/a.parquet", 1), ("export/2025-10-22/b.parquet", 1),
                         ("export/tmp/c.parquet", 1), ("export/2025-13-01/d.parquet", 1)])
    assert storage.latest_partition(s, "export/").first()["latest"] == dt.date(2025, 10, 22)
    empty = storage.latest_partition(s, "nothing/").collect()
    assert len(empty) == 1 and empty[0]["latest"] is None
    s2 = _storage(spark, [("raw/2023-09-30/2023-09-30/raw_data/1.json", 1), ("raw/2023-10-01/2023-10-01/raw_data/1.json", 1),
                          ("raw/2023-10-02/2023-10-02/raw_data/1.json", 1), ("transform/2023-10-02/2023-10-02/t/1.json", 1),
                          ("raw/short.json", 1)])
    got = [r["folder"] for r in storage.missing_partitions(s2, "raw/", "transform/", "2023-10-01").collect()]
    assert got == ["2023-10-01/2023-10-01/"]


def test_keyword_backlog_skips_stored_pages(spark):
    kw = spark.createDataFrame([(0, "a"), (1, "b"), (2, "a")], "pos long, keyword string")
    s = _storage(spark, [("search/korea/2024-09-18/0_0.json", 0), ("search/korea/2024-09-18/0_1.json", 5)])
    got = [(r["rank"], r["pos"], r["page"]) for r in storage.keyword_backlog(kw, s, "korea", "2024-09-18", 3, 4).collect()]
    assert got == [(1, 0, 2), (2, 1, 0), (3, 1, 1), (4, 1, 2)]


def test_usage_by_day(spark):
    s = _storage(spark, [("raw/2024-09-16/2024-09-18/raw_data/1.json", 5), ("raw/2024-09-16/2024-09-18/raw_data/_SUCCESS", 0),
                         ("raw/latest/x.json", 3), ("tmp", 1)])
    got = {(r["stage"], r["day"]): (r["objects"], r["bytes"], r["empty_objects"]) for r in storage.usage_by_day(s).collect()}
    assert got == {("raw", dt.date(2024, 9, 18)): (2, 5, 1), ("raw", None): (1, 3, 0), ("tmp", None): (1, 1, 0)}
