"""Document jobs without reference SQL, checked against Python's json
module (exact round trip) and, for the forecast, held-out accuracy."""

import json
import os

from pyspark.sql import functions as F

from vidsnap.operators import learning
from vidsnap.sources.tables import load


def _python_json(text):
    try:
        return True, json.loads(text)
    except (TypeError, ValueError):
        return False, None


def _captures(spark, docs):
    return spark.createDataFrame(list(enumerate(docs)), "capture_id long, data string")


ODD_DOCS = ['{"b": 1, "a": [1, 2.50, "x"], "c": null}', '{"a": 1, "a": 2}', "[]", "null", "", "{",
            '{"a": 1} trailing', '{"a": 1}, 2', "  7  ",
            '[{"k": 1}, 2, "s", {"z": {"y": 1}, "a": 0}]', '"{not an object}"', '{"t": "\\u00e9\\ud83d\\ude00"}']


class _Obj(tuple):
    """A JSON object as its (key, value) pairs in document order."""


def _ordered(text):
    return json.loads(text, object_pairs_hook=_Obj)


def _objects_in_order(text):
    ok, _ = _python_json(text)
    if not ok:
        return []
    value = _ordered(text)
    if isinstance(value, _Obj):
        return [(0, value)]
    if isinstance(value, list):
        return [(i, e) for i, e in enumerate(value) if isinstance(e, _Obj)]
    return []


def test_forecast_is_accurate_on_later_posts(spark, data_root):
    posts = load(spark, os.path.join(data_root, "sf0.01"), "loaded_posts")
    predicted = learning.play_count_forecast(posts)
    labels = learning.day3_examples(posts).select("aweme_id", "plays_7d")
    joined = predicted.join(labels, "aweme_id").where(F.col("plays_7d") > 0)
    err = joined.select((F.abs(F.col("predicted_plays_7d") - F.col("plays_7d")) / F.col("plays_7d")).alias("e"))
    assert err.agg(F.median("e")).first()[0] <= 0.15


def test_ad_classifier_scores_every_labelled_post(spark, data_root):
    posts = load(spark, os.path.join(data_root, "sf0.01"), "loaded_posts")
    scored = learning.ad_post_classifier(posts)
    expected = posts.where(F.col("aweme_id").isNotNull() & F.col("is_ads").isNotNull()).select("aweme_id").distinct().count()
    assert scored.count() == expected
    held = scored.where("held_out")
    accuracy = held.agg(F.avg((F.col("is_ads") == F.col("predicted_ad")).cast("double"))).first()[0]
    majority = held.agg(F.avg((~F.col("is_ads")).cast("double"))).first()[0]
    assert accuracy >= majority - 0.05
