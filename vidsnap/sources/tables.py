"""The job's input tables, stored as Parquet under one folder.

``data_dir`` holds one ``<name>.parquet`` per table: the worklist
(``manifest``), raw captures (``captures``), fetched pages
(``page_captures``), photo API attempts (``api_responses``), downloaded
images (``media_files``), the capture store listing (``storage_objects``),
search terms (``search_keywords``), shop categories (``category_names``)
and the weekly snapshot table loaded so far (``loaded_posts``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vidsnap.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes its columns and pushes filters
    into the Parquet scan."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))
