"""Post ids and content types taken from share URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits after the final '/' at the very end of a URL (\z: no trailing newline).
TRAILING_ID = "/([0-9]+)\\z"
# First '/video/<digits>' or '/photo/<digits>' anywhere in a URL.
ROUTE = "/(video|photo)/([0-9]+)"


def post_id(url: Column) -> Column:
    """Trailing post id of a share URL, or null (query strings, trailing
    slashes and trailing whitespace give null)."""
    return F.nullif(F.regexp_extract(url, TRAILING_ID, 1), F.lit(""))


def route_type(url: Column) -> Column:
    """``video`` or ``photo`` from the first route match, else null."""
    return F.nullif(F.regexp_extract(url, ROUTE, 1), F.lit(""))


def route_id(url: Column) -> Column:
    """Post id from the first route match, else null."""
    return F.nullif(F.regexp_extract(url, ROUTE, 2), F.lit(""))


def file_stem(path: Column) -> Column:
    """File name without its extension: ``a/b/123.json`` gives ``123``."""
    return F.regexp_extract(path, "([^/]*?)(\\.[^./]*)?$", 1)
