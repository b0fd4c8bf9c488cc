"""Field profiles, source differences, crawl snapshots, visit outcomes, profile
histories and backfills on hand-built rows (all made up for the tests)."""

import datetime as dt
import json
import os

from tests.test_snapshots import api, captures, item, manifest, page, url
from vidsnap.operators import audits, payloads, snapshots as snap
from vidsnap.plans import jobs
from vidsnap.schemas import CAPTURE_SCHEMA

DAY = "2024-09-18"
NOON = dt.datetime(2024, 9, 18, 12)


def test_fields_have_paths_and_types(spark):
    documents = ['{"a":[1,2,"x"]}', '{"a~/b":{"":null},"a":true,"a":1.5}', "[]", "3", '{"a', None, '{"A ":[[{}]]}', '"\\ud83d"']
    rows = spark.createDataFrame([(dt.date(2024, 9, 18), d) for d in documents] + [(dt.date(2024, 9, 19), "{}")] * 2, "day date, data string")
    got = {(str(r["day"])[8:], r["path"], r["type"]): (r["captures"], round(r["share"], 4)) for r in payloads.field_profile(rows).collect()}
    one = (1, round(1 / 6, 4))
    assert got == {
        ("18", "", "object"): (3, 0.5), ("18", "", "array"): one, ("18", "", "number"): one, ("18", "", "string"): one,
        ("18", "/a", "array"): one, ("18", "/a/[]", "number"): one, ("18", "/a/[]", "string"): one, ("18", "/a", "number"): one,
        ("18", "/a~0~1b", "object"): one, ("18", "/a~0~1b/", "null"): one,
        ("18", "/A ", "array"): one, ("18", "/A /[]", "array"): one, ("18", "/A /[]/[]", "object"): one, ("19", "", "object"): (2, 1.0)}
    assert payloads.field_profile(rows.limit(0)).count() == 0


def test_deep_documents_and_many_names_are_profiled(spark, monkeypatch):
    monkeypatch.setattr(payloads, "_HELD", 10)
    deep = '{"a":' * 200 + "1" + "}" * 200
    wide = json.dumps({str(i): i for i in range(50)})
    rows = spark.createDataFrame([(dt.date(2024, 9, 18), deep), (dt.date(2024, 9, 18), wide), (dt.date(2024, 9, 18), wide)], "day date, data string")
    got = {r["path"]: r["captures"] for r in payloads.field_profile(rows).collect()}
    assert got["/a" * 200] == 1 and got["/7"] == 2 and got[""] == 3


def test_sources_differ_column_by_column(spark):
    named = lambda rows: spark.createDataFrame([(DAY, u, d) for u, d in rows], "day string, share_url string, data string")
    changed = item("2", plays="7", isAd=True)
    files = named([("u1", api(item("1", plays=100))), ("u1", page(item("1"))), ("u2", api(item("2"))), ("u3", api(item("3"))), ("u5", "{broken"), (None, api(item("4")))])
    pages = named([("u1", page(item("1"))), ("u2", page(changed)), ("u2", page(item("2"))), ("u4", page(item("4"))), ("u5", page(item("5")))])
    got = {r["share_url"]: (r["presence"], r["differing"]) for r in snap.source_differences(files, pages).collect()}
    assert got == {"u1": ("both", []), "u2": ("both", ["is_ads", "stats_playCount"]), "u3": ("file_only", None), "u4": ("page_only", None), "u5": ("page_only", None)}


def _save(folder, **frames):
    for name, frame in frames.items():
        frame.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def _html(post):
    return f'<html><script id="__UNIVERSAL_DATA_FOR_REHYDRATION__">{page(post)}</script></html>'


def test_only_the_last_fetch_of_a_post_and_day_counts(spark, tmp_path):
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    photo = "https://vid.example/@u/photo/"
    pages = [(1, url("1"), at(0), _html(item("1", plays="1"))), (2, url("1"), at(5), _html(item("1", plays="2"))), (3, url("1"), at(9), "Security Check"),
             (4, url("2"), at(0), _html(item("2", plays="3"))), (5, url("3"), at(0), _html(item("3"))), (6, url("3"), at(1), _html(item("3", author="text"))), (7, "no id/", at(0), _html(item("7")))]
    responses = [(1, photo + "2", 1, 500, "", at(0)), (2, photo + "2", 2, 200, api(item("2", plays="4")), at(3)), (3, photo + "1", 1, 200, api(item("1", plays="9")), at(5)), (4, photo + "8", 1, 403, "", at(0))]
    _save(str(tmp_path), manifest=manifest(spark, [(1, "1", url("1"), "korea")]),
          page_captures=spark.createDataFrame(pages, "page_id long, share_url string, fetched_at timestamp, html string"),
          api_responses=spark.createDataFrame(responses, "response_id long, share_url string, attempt int, status int, body string, received_at timestamp"))
    out = str(tmp_path / "out")
    got = sorted((r["share_url"], r["region"], r["stats_playCount"]) for r in jobs.crawl_snapshots(spark, str(tmp_path), out).collect())
    assert got == [(photo + "2", None, "4"), (url("1"), "korea", "2")]
    ids = lambda name, column: sorted(r[0] for r in spark.read.parquet(os.path.join(out, name)).select(column).collect())
    assert (ids("rejected_pages", "page_id"), ids("failed_requests", "outcome"), ids("envelopes", "id"), ids("quarantine", "reason")) == ([3], ["refused"], [1, 2, 6], ["bad_shape"])


def test_visits_end_in_the_state_of_their_latest_capture(spark):
    gone = json.dumps({"__DEFAULT_SCOPE__": {"webapp.video-detail": {"statusCode": 10204, "statusMsg": "gone"}}})
    documents = {"1": api(item("1")), "2": gone, "3": "{", "4": page(item("4", serverABVersions="1")), "5": "[]", "6": "{\"x\": 1}"}
    rows = [(i, f"raw/2024-09-16/{DAY}/raw_data/{pid}.json", NOON, DAY, url(pid), d) for i, (pid, d) in enumerate(documents.items())]
    rows.append((9, rows[0][1], NOON - dt.timedelta(hours=1), DAY, url("1"), gone))  # replaced by capture 0
    listed = manifest(spark, [(i, pid, u, "korea") for i, (pid, u) in enumerate([*((p, f" {url(p)}\n") for p in documents), ("7", url("7")), ("8", url("8") + "/"), ("1", url("1"))])])
    visits = audits.revisit_outcomes(listed, spark.createDataFrame(rows, CAPTURE_SCHEMA))
    assert [(r["outcome"], r["capture_id"]) for r in visits.orderBy("pos").collect()] == [
        ("captured", 0), ("unavailable", 1), ("unreadable", 2), ("login_gated", 3), ("rejected", 4), ("no_post", 5), ("missing", None), ("no_id", None), ("captured", 0)]


def test_posts_are_followed_from_day_3_to_day_7(spark):
    rows = [("a", "captured", "1", "0"), ("a", "captured", "0", "1"), ("b", "captured", "1", "0"), ("b", "unavailable", "0", "1"), ("b", "unavailable", "0", "1"),
            ("c", "captured", "1", None), ("c", "missing", "0", "1"), ("d", "unavailable", "0", "1")]
    visits = spark.createDataFrame([(*r, "2024-09-11") for r in rows] + [("e", "captured", "1", "0", "2024-09-02"), ("f", "captured", "1", "0", "never"), (None, "no_id", "1", "0", "2024-09-02")],
                                   "post_id string, outcome string, rescrape_3d string, rescrape_7d string, first_seen_date string")
    assert sorted(tuple(r) for r in audits.post_survival_weekly(visits).collect()) == [
        (dt.date(2024, 9, 2), 1, 1, 0, 0, None), (dt.date(2024, 9, 9), 4, 3, 1, 1, 0.5)]
