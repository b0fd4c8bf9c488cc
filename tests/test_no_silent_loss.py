"""Cases in which rows, columns or text once went missing without an error."""

import datetime as dt

from pyspark.sql import functions as F

from vidsnap.__main__ import typed
from vidsnap.functions import jsonfuncs as J
from vidsnap.operators import audits, storage
from vidsnap.plans import jobs
from vidsnap.schemas import MANIFEST_SCHEMA
from vidsnap.sinks import tables

DAY = dt.datetime(2024, 9, 18, 10, 0, 0)


def test_size_batches_keep_every_row(spark):
    rows = spark.range(500_000).select(F.col("id").alias("capture_id"), F.lit("xy").alias("data"))
    out = storage.size_batches(rows, 2100, 100_000)
    assert out.agg(F.count("*"), F.countDistinct("capture_id")).first()[:] == (500_000, 500_000)


def test_merge_keeps_stored_rows_without_a_partition_value(spark, tmp_path):
    schema, path = "k string, v int, day date", str(tmp_path / "store")
    for i, row in enumerate([("a", 1, None), ("b", 2, None)]):
        tables.upsert_partitions(spark, path, spark.createDataFrame([row], schema), ["k"], "day", None, str(tmp_path / f"staged-{i}"))
    assert sorted(r["k"] for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_stray_brackets_make_json_invalid(spark):
    texts = ['{"a":1}', '{"a":1}]', '{"a":1}] [', '{"a":1}}', "[1]", '1, "b": 2', ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(J.parse(F.col("t")).isNotNull()).collect()] == [True, False, False, False, True, False, False]


def test_first_capture_gap(spark):
    manifest = spark.createDataFrame([
        (1, "2024-09-18", "p", "7", " https://x.example/video/7 ", None, "2024-09-15", None, "1", "0"),
        (2, "2024-09-18", "p", "8", "https://x.example/video/8", None, "2024-09-15", None, "1", "0")], MANIFEST_SCHEMA)
    rows = [(1, "raw/2024-09-16/2024-09-17/raw_data/7.json", "{}"), (2, "raw/2024-09-16/2024-09-18/raw_data/7.json", '{"itemInfo":{"itemStruct":{"id":"7"}}}')]
    caps = spark.createDataFrame([(i, p, DAY, None, None, d) for i, p, d in rows],
                                 "capture_id long, file_path string, modified_at timestamp, scrape_date string, share_url string, data string")
    got = {r["post_id"]: (str(r["first_capture"]), r["gap_days"]) for r in audits.first_capture_gap(manifest, caps).collect()}
    assert got == {"7": ("2024-09-18", 3), "8": ("None", None)}


def test_command_line_parameters_get_their_types():
    assert typed(jobs.keyword_backlog, {"pages": "5", "region": "korea"}) == {"pages": 5, "region": "korea"}
