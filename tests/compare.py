"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

_TABLES = ("manifest", "captures", "page_captures", "api_responses", "media_files",
           "storage_objects", "search_keywords", "category_names", "loaded_posts")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in _TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_sorted == d_sorted:
        return ""
    from collections import Counter
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return f"rows {len(s_rows)} vs {len(d_rows)}; only spark: {only_s}; only sql: {only_d}"
