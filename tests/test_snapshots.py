"""Capture classification and snapshot rows on hand-built captures."""

import json

import pytest
from pyspark.sql import functions as F

from vidsnap.operators import snapshots as snap
from vidsnap.schemas import CAPTURE_SCHEMA, MANIFEST_SCHEMA, PAYLOAD_COLUMNS, SNAPSHOT_COLUMNS

DAY = "2024-09-18"
FOLDER = f"raw/2024-09-16/{DAY}/raw_data"


def item(pid, plays="100", **extra):
    base = {"id": pid, "createTime": 1726000000, "desc": f"post {pid} #tag", "isAd": False,
            "video": {"cover": "c", "originCover": "o"},
            "author": {"id": "a1", "uniqueId": "u", "nickname": "n", "verified": True},
            "authorStatsV2": {"followerCount": "10", "followingCount": "1", "heart": "2", "heartCount": "2",
                              "videoCount": "3", "diggCount": "4", "friendCount": "5"},
            "music": {"id": "m1", "title": "t", "playUrl": "p", "authorName": "an"},
            "statsV2": {"diggCount": "1", "shareCount": "2", "commentCount": "3", "playCount": plays,
                        "collectCount": "4", "repostCount": "5"}}
    base.update(extra)
    return base


def page(it):
    return json.dumps({"__DEFAULT_SCOPE__": {"webapp.video-detail": {"itemInfo": {"itemStruct": it}}}})


def api(it):
    return json.dumps({"itemInfo": {"itemStruct": it}})


def url(pid):
    return f"https://vid.example/@u/video/{pid}"


def captures(spark, rows):
    data = [(i, f"{FOLDER}/{pid}.json", None, DAY, u, d) for i, (pid, u, d) in enumerate(rows)]
    return spark.createDataFrame(data, CAPTURE_SCHEMA)


def manifest(spark, rows):
    data = [(pos, DAY, "2024-09-09", aid, u, region, "2024-09-15", "2024-09-10T10:00:00.000000", "1", "0")
            for pos, aid, u, region in rows]
    return spark.createDataFrame(data, MANIFEST_SCHEMA)


def reasons(spark, docs):
    caps = captures(spark, [(str(i), url(i), d) for i, d in enumerate(docs)])
    out = snap.quarantine(caps, DAY).select("capture_id", "reason").collect()
    got = {r["capture_id"]: r["reason"] for r in out}
    return [got.get(i) for i in range(len(docs))]


def test_rejections(spark):
    docs = ["", "{", "null", "[]", "42", "{}", " { } ",
            api(None), page(item("1", author="x")), api([1]),
            page(item("2")), json.dumps({"other": 1}), page({"serverABVersions": None})]
    assert reasons(spark, docs) == [
        "not_json", "not_json", "not_object", "not_object", "not_object", "empty", "empty",
        "bad_shape", "bad_shape", "bad_shape", None, None, None]


def rows_by_url(df):
    return {r["share_url"]: r for r in df.collect()}


def test_item_choice_and_enrichment(spark):
    caps = captures(spark, [
        ("1", url(1), json.dumps({"__DEFAULT_SCOPE__": {"webapp.video-detail": {"itemInfo": {"itemStruct": item("1", "11")}}},
                                  "itemInfo": {"itemStruct": item("1", "99")}})),
        ("2", url(2), json.dumps({"__DEFAULT_SCOPE__": {"webapp.video-detail": {"itemInfo": {"itemStruct": {}}}},
                                  "itemInfo": {"itemStruct": item("2", "22")}})),
        ("3", url(3), page(item("3", music=None))),
        ("4", url(4), json.dumps({"__DEFAULT_SCOPE__": {"webapp.video-detail": {"statusCode": 5, "statusMsg": "gone"}}})),
        ("5", " " + url(5), page(item("5"))),
        ("6", url(6), page(item("6"))),
        ("6", url(6), page(item("6"))),
    ])
    man = manifest(spark, [(1, "1", url(1), "korea"), (2, "2", url(2), "korea"), (3, "3", url(3), "old"),
                           (4, "3", "　" + url(3) + "\t", "new"), (5, "5", url(5), "korea"),
                           (6, "6", url(6), None)])
    df = snap.post_snapshots(caps, man, DAY)
    assert df.columns == SNAPSHOT_COLUMNS
    got = rows_by_url(df)
    assert df.count() == 6
    assert got[url(1)]["stats_playCount"] == "11"
    assert got[url(2)]["stats_playCount"] == "22"
    assert got[url(3)]["music_id"] is None and got[url(3)]["region"] == "new"
    assert all(got[url(4)][c] is None for c in PAYLOAD_COLUMNS)
    assert got[" " + url(5)]["aweme_id"] is None
    assert got[url(1)]["createTime_web"] == "1726000000" and got[url(1)]["is_ads"] is False
    assert got[url(1)]["author_verified"] == "true" and got[url(1)]["period_web"] == "2024-09-16"
    assert str(got[url(1)]["create_time"]) == "2024-09-10 10:00:00"


def test_is_ads_needs_a_boolean(spark):
    caps = captures(spark, [("1", url(1), page(item("1", isAd="true"))), ("2", url(2), page(item("2", isAd=True)))])
    got = rows_by_url(snap.post_snapshots(caps, manifest(spark, []), DAY))
    assert got[url(1)]["is_ads"] is None and got[url(2)]["is_ads"] is True


def test_bad_manifest_cells_become_null(spark):
    data = [(1, DAY, "p", "1", url(1), "r", "2024-09-31", "2024-09-10 10:00:00", " 1", "x")]
    man = spark.createDataFrame(data, MANIFEST_SCHEMA)
    row = snap.post_snapshots(captures(spark, [("1", url(1), page(item("1")))]), man, DAY).first()
    assert row["first_seen_date"] is None and row["create_time"] is None
    assert row["rescrape_3d"] is None and row["rescrape_7d"] is None and row["job_date"] is not None


def test_other_days_are_ignored(spark):
    caps = spark.createDataFrame([(1, f"raw/2024-09-16/2024-09-17/raw_data/1.json", None, DAY, url(1), page(item("1")))],
                                 CAPTURE_SCHEMA)
    assert snap.post_snapshots(caps, manifest(spark, []), DAY).count() == 0


def test_accepted_and_rejected_cover_all(spark):
    docs = ["", "[]", "{}", page(item("1")), api(item("2")), page(item("3", author="x"))]
    caps = captures(spark, [(str(i), url(i), d) for i, d in enumerate(docs)])
    accepted = snap.snapshot_rows(caps, manifest(spark, []), DAY, distinct=False).count()
    rejected = snap.quarantine(caps, DAY).count()
    assert accepted + rejected == len(docs)
