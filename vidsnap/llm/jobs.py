"""Corpus jobs over the input tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import load
from . import decontamination, language, near_duplicates, packing, phrase_fingerprints, pivot_clustering, quality, ranked_search, repeated_text, secrets, toxicity
from . import training_order, url_filter
from .sampling import fold


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by weakly supervised quality rules."""
    judged = quality.judge(load(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from three of four folds."""
    docs = load(spark, data_dir, "documents")
    model = language.train(docs.filter(fold(4) != 2))
    found = language.identifier(docs, model)
    return (docs.select("doc_id", (fold(4) == 2).alias("held_out"), found("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of two of
    three folds."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.train(docs, load(spark, data_dir, "labels").filter(fold(3) != 1))
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxicity.scorer(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= model.threshold).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
    return secrets.scan(load(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
        joined("spans").alias("spans"))


#: URL rules by host and beginning of the path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Parts of host names that put a host on the block list.
UNWANTED_HOSTS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by rules and a host block list."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES, F.col("host").rlike(rf"(^|[.-])({'|'.join(UNWANTED_HOSTS)})([.-]|$)")).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences beside related ones."""
    return packing.pack(load(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards in training order."""
    return training_order.materialise(load(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], scratch_dir(spark, "training-shards"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their five-word shingles."""
    return near_duplicates.group(load(spark, data_dir, "documents"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte strings that occur more than once in the corpus."""
    kept = repeated_text.remove_repeats(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain or paraphrase."""
    return decontamination.search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for every benchmark item."""
    return ranked_search.search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings around sixteen centroids."""
    return pivot_clustering.cluster(load(spark, data_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, an edited copy of it and the next document."""
    return phrase_fingerprints.compare_edited(load(spark, data_dir, "documents"))
