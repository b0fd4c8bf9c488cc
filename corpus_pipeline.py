"""Turns raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it kept.  ``run`` writes each stage's rows
to the shared scratch folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidsnap.llm import decontamination, language, near_duplicates, packing, secrets
from vidsnap.llm.bloom import without
from vidsnap.llm.workspace import Workspace
from vidsnap.sources.tables import load


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language better
    than all others together."""
    found = language.identifier(docs, language.train(docs))
    return docs.withColumn("_found", found("text")).filter("_found.lang <> 'und' AND _found.score >= 0.5").drop("_found")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    groups = Workspace(spark, "groups").save(near_duplicates.group(docs).filter("doc_id <> component_id").select("doc_id"), "copies")
    return without(docs, groups)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain or paraphrase a benchmark item."""
    matches = decontamination.matcher(docs, load(spark, data_dir, "benchmark"))
    return docs.withColumn("_found", matches("text")).filter(F.size("_found") == 0).drop("_found")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return docs.withColumn("text", secrets.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, work = load(spark, data_dir, "documents"), Workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name)
    return docs
