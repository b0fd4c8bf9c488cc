"""JSON helpers over capture documents.

Documents are parsed once into a VARIANT column; fields are then read with
cheap binary lookups instead of re-parsing text for every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidsnap.schemas import API_ITEM_PATH, DETAIL_SCOPE_PATH, LOGIN_GATE_KEY, PAGE_ITEM_PATH

_JSON_WS = "[ \\t\\n\\r]*"


def parse(text: Column) -> Column:
    """VARIANT of a JSON document, null when it is not valid JSON.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows, so the text is also required to be exactly one element when
    wrapped in brackets, and one member when wrapped in braces (streaming
    checks that build nothing).  A stray closing mark can't end both."""
    single = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1)
    return F.when(single, F.try_parse_json(text))


def starts_object(text: Column) -> Column:
    """True when the document's first token opens an object."""
    return text.rlike("^" + _JSON_WS + "\\{")


def is_empty_object_text(text: Column) -> Column:
    return text.rlike("^" + _JSON_WS + "\\{" + _JSON_WS + "\\}" + _JSON_WS + "\\z")


def get(v: Column, path: str) -> Column:
    """Sub-value at a JSON path: VARIANT, SQL null when absent, variant null
    when JSON null."""
    return F.try_variant_get(v, path, "variant")


def get_text(v: Column, path: str) -> Column:
    """Value at a path as text: strings unquoted, numbers and booleans as
    JSON text, objects and arrays as compact JSON; absent or null gives null."""
    return F.try_variant_get(v, path, "string")


def kind(v: Column) -> Column:
    """Top-level JSON type of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, ...;
    VOID for JSON null, SQL null for absent."""
    return F.regexp_extract(F.schema_of_variant(v), "^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    """True when the VARIANT holds an object; false for any other value and
    for absent values.  Casting to an empty struct succeeds only for
    objects and copies nothing."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def key_count(v: Column) -> Column:
    """Number of keys of an object VARIANT; null for non-objects."""
    return F.size(F.try_variant_get(v, "$", "map<string,variant>"))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def page_item(v: Column) -> Column:
    return get(v, PAGE_ITEM_PATH)


def api_item(v: Column) -> Column:
    return get(v, API_ITEM_PATH)


def detail_scope(v: Column) -> Column:
    return get(v, DETAIL_SCOPE_PATH)


def has_key(v: Column, key: str) -> Column:
    """True when an object VARIANT has ``key``, whatever its value."""
    return F.coalesce(get(v, f"$['{key}']").isNotNull(), F.lit(False))


def login_gated(v: Column) -> Column:
    """True when the page-shape post object exists and has the login key."""
    item = page_item(v)
    return is_object(item) & has_key(item, LOGIN_GATE_KEY)


def unavailable(v: Column) -> Column:
    """True when the detail scope is an object with exactly the keys
    statusCode and statusMsg and statusCode is not the number 0."""
    scope = detail_scope(v)
    keys = F.try_variant_get(scope, "$", "map<string,variant>")
    code = get(scope, "$.statusCode")
    code_is_zero = (
        kind(code).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
        & (F.try_variant_get(code, "$", "double") == F.lit(0.0))
    )
    exact_keys = (
        (F.size(keys) == 2)
        & F.array_contains(F.map_keys(keys), F.lit("statusCode"))
        & F.array_contains(F.map_keys(keys), F.lit("statusMsg"))
    )
    return F.coalesce(exact_keys & ~F.coalesce(code_is_zero, F.lit(False)), F.lit(False))



def fence(df: DataFrame) -> DataFrame:
    """Mark ``df``'s columns to be computed once, before later filters.

    Catalyst pushes a filter below a projection by copying the projected
    expressions into the filter; for a parsed JSON document that means
    parsing it again for every reference.  A projection holding a
    nondeterministic column is never crossed, so this adds ``_fence``
    (``spark_partition_id()``, constant within a task and practically
    free; made nullable so its null test cannot be folded away).  Filter
    through ``where_fenced`` so the fence stays referenced.
    """
    return df.withColumn("_fence", F.nullif(F.spark_partition_id(), F.lit(-1)))


def where_fenced(df: DataFrame, condition: Column) -> DataFrame:
    """Filter a fenced DataFrame and drop the fence column."""
    return df.where(condition & F.col("_fence").isNotNull()).drop("_fence")


def filter_once(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` with ``df``'s columns computed once, not
    copied into the filter."""
    return where_fenced(fence(df), condition)


def row_digest(*cols: str) -> Column:
    """32-byte SHA-256 of an unambiguous JSON form of ``cols`` (nulls kept),
    so distinct counts shuffle a digest instead of whole rows or documents."""
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(text, 256))
