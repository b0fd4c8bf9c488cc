"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vidsnap.functions import counters, dates, hashtags, ids, jsonfuncs as J, text


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("caption, split, greedy, merged", [
    ("#a#b", ["a", "b"], ["a#b"], ["a", "a#b", "b"]),
    ("#a#b#c", ["a", "b", "c"], ["a#b#c"], ["a", "b", "c"]),
    ("#fun! #fun", ["fun!", "fun"], ["fun!", "fun"], ["fun", "fun!"]),
    ("#x #x", ["x", "x"], ["x", "x"], ["x"]),
    ("##x", ["x"], ["#x"], ["#x", "x"]),
    ("#뷰티 #làm_đẹp", ["뷰티", "làm_đẹp"], ["뷰티", "làm_đẹp"], ["làm_đẹp", "뷰티"]),
    ("# none", [], [], []),
    (None, [], [], []),
    ("#FUN #fun　#tag x", ["FUN", "fun", "tag"], ["FUN", "fun", "tag"], ["FUN", "fun", "tag"]),
])
def test_hashtags(spark, caption, split, greedy, merged):
    t = F.col("t")
    assert _one(spark, hashtags.hashtags_split(t), caption) == split
    assert _one(spark, hashtags.hashtags_greedy(t), caption) == greedy
    assert _one(spark, hashtags.hashtags_merged(t), caption) == merged


@pytest.mark.parametrize("name, cleaned", [
    ("Men's Bags / Shoes", "Men_sBags_Shoes"),
    ("Sức khỏe & Đẹp", "Sứckhỏe_Đẹp"),
    ("  Tab\there ", "Tab\there"),
    ("Ｆｕｌｌ　ｗｉｄｔｈ", "Ｆｕｌｌ　ｗｉｄｔｈ"),
    (None, None),
])
def test_clean_category(spark, name, cleaned):
    assert _one(spark, text.clean_category(F.col("t")), name) == cleaned


@pytest.mark.parametrize("url, pid, kind, rid", [
    ("https://x.example/@u/photo/42", "42", "photo", "42"),
    ("https://x.example/@u/video/42?lang=en", None, "video", "42"),
    ("https://x.example/@u/video/42/", None, "video", "42"),
    ("https://x.example/@u/video/0042", "0042", "video", "0042"),
    ("https://x.example/@u/video/42\n", None, "video", "42"),
    ("https://x.example/@u/live/42", "42", None, None),
    (None, None, None, None),
])
def test_url_ids(spark, url, pid, kind, rid):
    t = F.col("t")
    assert _one(spark, ids.post_id(t), url) == pid
    assert _one(spark, ids.route_type(t), url) == kind
    assert _one(spark, ids.route_id(t), url) == rid


def test_strip_ws_removes_unicode_space(spark):
    assert _one(spark, text.strip_ws(F.col("t")), "　\t https://x/1 \n") == "https://x/1"
    assert _one(spark, text.strip_ws_or_null(F.col("t")), " 　 ") is None


@pytest.mark.parametrize("raw, parsed", [
    ("2024-09-30", dt.date(2024, 9, 30)), ("2024-09-31", None), ("24-10-01", None),
    ("2024-9-01", None), ("2024-09-01 ", None), (None, None),
])
def test_strict_date(spark, raw, parsed):
    assert _one(spark, dates.strict_date(F.col("t")), raw) == parsed


@pytest.mark.parametrize("raw, parsed", [
    ("2024-09-01T13:05:00.000000", dt.datetime(2024, 9, 1, 13, 5)),
    ("2024-09-01T13:05:00", dt.datetime(2024, 9, 1, 13, 5)),
    ("2024-09-01T13:05:00.123", dt.datetime(2024, 9, 1, 13, 5, 0, 123000)),
    ("2024-09-01 13:05:00.000000", None), ("2024-09-31T00:00:00", None),
])
def test_strict_timestamp(spark, raw, parsed):
    assert _one(spark, dates.strict_timestamp_ntz(F.col("t")), raw) == parsed


def test_week_start(spark):
    d = spark.createDataFrame([(dt.date(2025, 10, 26),), (dt.date(2026, 1, 1),)], "d date")
    assert [r[0] for r in d.select(dates.week_start(F.col("d"))).collect()] == [dt.date(2025, 10, 20), dt.date(2025, 12, 29)]


@pytest.mark.parametrize("name, found", [("x-2025-99-99-y", "2025-99-99"), ("none", None), ("a/2024-13-01/b", "2024-13-01")])
def test_date_from_name(spark, name, found):
    assert _one(spark, dates.date_from_name(F.col("t")), name) == found


@pytest.mark.parametrize("raw, value", [("123", 123), ("12a", None), (" 12", None), ("", None), ("1.5", None), (None, None)])
def test_counted(spark, raw, value):
    assert _one(spark, counters.counted(F.col("t")), raw) == value


@pytest.mark.parametrize("doc, gated, unavailable", [
    ('{"__DEFAULT_SCOPE__": {"webapp.video-detail": {"itemInfo": {"itemStruct": {"serverABVersions": null}}}}}', True, False),
    ('{"__DEFAULT_SCOPE__": {"webapp.video-detail": {"statusCode": 10204, "statusMsg": "gone"}}}', False, True),
    ('{"__DEFAULT_SCOPE__": {"webapp.video-detail": {"statusCode": null, "statusMsg": "gone"}}}', False, True),
    ('{"__DEFAULT_SCOPE__": {"webapp.video-detail": {"statusCode": "0", "statusMsg": "gone"}}}', False, True),
    ('{"__DEFAULT_SCOPE__": {"webapp.video-detail": {"statusCode": 0, "statusMsg": "gone"}}}', False, False),
    ('{"__DEFAULT_SCOPE__": {"webapp.video-detail": {"statusCode": 1, "statusMsg": "x", "extra": 1}}}', False, False),
    ('[]', False, False),
])
def test_payload_flags(spark, doc, gated, unavailable):
    v = J.parse(F.col("t"))
    assert _one(spark, J.login_gated(v), doc) is gated
    assert _one(spark, J.unavailable(v), doc) is unavailable
