"""Models learned from the weekly snapshot table with Spark ML.

Features are built with DataFrame aggregations and fitted with distributed
estimators; only the training share of ads reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidsnap.functions.counters import counted

_DAY3_COUNTERS = {
    "plays": "stats_playCount", "likes": "stats_diggCount", "shares": "stats_shareCount",
    "comments": "stats_commentCount", "saves": "stats_collectCount", "followers": "author_followerCount",
}


def day3_examples(posts: DataFrame) -> DataFrame:
    """Per post: day-3 counters (greatest counted value among its day-3
    rows), its first day-3 job date, and the day-7 play label."""
    d3 = posts.where((F.col("rescrape_3d") == 1) & F.col("aweme_id").isNotNull()).groupBy("aweme_id").agg(
        F.min("job_date").alias("day3_job_date"),
        *[F.max(counted(F.col(c))).alias(n) for n, c in _DAY3_COUNTERS.items()],
    )
    d7 = posts.where((F.col("rescrape_7d") == 1) & F.col("aweme_id").isNotNull()).groupBy("aweme_id").agg(
        F.max(counted(F.col("stats_playCount"))).alias("plays_7d"))
    return d3.join(d7, "aweme_id", "left")


def _log_features(df: DataFrame) -> DataFrame:
    cols = []
    for n in _DAY3_COUNTERS:
        cols.append(F.log1p(F.coalesce(F.col(n), F.lit(0)).cast("double")).alias(f"log_{n}"))
        cols.append(F.col(n).isNull().cast("double").alias(f"missing_{n}"))
    return df.select("*", *cols)


def play_count_forecast(posts: DataFrame, cutoff: str = "2024-09-20") -> DataFrame:
    """Predicted day-7 plays for posts whose first day-3 revisit is on or
    after ``cutoff``, from a log-linear model fitted on earlier posts."""
    ex = _log_features(day3_examples(posts))
    inputs = [f"log_{n}" for n in _DAY3_COUNTERS] + [f"missing_{n}" for n in _DAY3_COUNTERS]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    early = F.coalesce(F.col("day3_job_date") < F.lit(cutoff).cast("date"), F.lit(False))
    train = ex.where(early & F.col("plays_7d").isNotNull() & F.col("plays").isNotNull()).withColumn(
        "label", F.log1p(F.col("plays_7d").cast("double")))
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label",
                                                         regParam=1e-4, elasticNetParam=0.0)]).fit(train)
    scored = model.transform(ex.where(~early))
    return scored.select("aweme_id", F.expm1(F.col("prediction")).alias("predicted_plays_7d"))


def ad_examples(posts: DataFrame) -> DataFrame:
    """One example per post with a known ad flag: caption, author and sound
    text and the author's follower count."""
    rows = posts.where(F.col("aweme_id").isNotNull() & F.col("is_ads").isNotNull())
    per_post = rows.groupBy("aweme_id").agg(
        F.max(F.col("is_ads").cast("int")).alias("label_int"),
        F.max("desc").alias("desc"), F.max("author_uniqueId").alias("author"),
        F.max("author_verified").alias("verified"), F.max("music_title").alias("music"),
        F.max(counted(F.col("author_followerCount"))).alias("followers"),
    )
    text = F.concat_ws(" ", F.coalesce(F.col("desc"), F.lit("")), F.concat(F.lit("@"), F.coalesce(F.col("author"), F.lit(""))),
                       F.coalesce(F.col("music"), F.lit("")))
    return per_post.select(
        "aweme_id", F.col("label_int").cast("double").alias("label"), text.alias("text"),
        F.coalesce((F.col("verified") == "true").cast("double"), F.lit(0.0)).alias("verified_f"),
        F.log1p(F.coalesce(F.col("followers"), F.lit(0)).cast("double")).alias("log_followers"),
        # Held-out fifth chosen by a hash of the post id, stable across runs.
        (F.pmod(F.xxhash64("aweme_id"), F.lit(5)) == 0).alias("held_out"),
    )


def ad_post_classifier(posts: DataFrame) -> DataFrame:
    """Flag sponsored posts from caption, author and sound text with a
    class-weighted logistic regression fitted on four fifths of the posts;
    every post is scored and the held-out fifth shows the accuracy."""
    ex = ad_examples(posts)
    train = ex.where(~F.col("held_out"))
    # Class weights from the share of ads, computed over the training rows.
    p_ads = float(train.agg(F.avg("label")).first()[0] or 0.5)
    train = train.withColumn("weight", F.when(F.col("label") == 1, F.lit(1 - p_ads)).otherwise(F.lit(p_ads)))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[\\s#,.!?]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf", "verified_f", "log_followers"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=50),
    ])
    model = pipeline.fit(train)
    scored = model.transform(ex)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("aweme_id", (F.col("label") == 1).alias("is_ads"), p.alias("ad_probability"),
                         (F.col("prediction") == 1).alias("predicted_ad"), "held_out")
