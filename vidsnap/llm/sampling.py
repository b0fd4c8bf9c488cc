"""Training samples of bounded size and folds by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, key: str = "doc_id") -> Column:
    """Fold 0 to ``folds`` - 1 of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def bounded(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has no more), picked by a hash
    of their key, so every run picks the same."""
    total = df.count()
    if total <= rows:
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * rows / total))
