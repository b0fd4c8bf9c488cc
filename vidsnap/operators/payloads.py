"""Which fields captured payloads carry, whatever their depth and shape."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidsnap.functions import jsonfuncs as J

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}
#: A task sends its counts on when it holds so many, as member names may be ids.
_HELD = 200_000


def fields(document: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON document.

    Each step down adds ``/`` and the member's name, or ``/[]`` for an element of
    an array; in names ``~`` is written ``~0`` and ``/`` ``~1``.  Of members with one
    name the last counts."""
    found, open_values = set(), [("", json.loads(document, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        found.add((path, _KINDS[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", member) for name, member in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}/[]", element) for element in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def take() -> pa.RecordBatch:
        days, places = [day for day, _ in counts], [place for _, place in counts]
        # Escapes can spell half a character, which no text may hold.
        paths = [path.encode("utf-8", "replace").decode() for path, _ in places]
        return pa.RecordBatch.from_arrays(
            [pa.array(days, pa.date32()), pa.array(paths, pa.string()), pa.array([kind for _, kind in places], pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["day", "path", "type", "captures"])

    for batch in batches:
        for day, document in zip(batch.column("day").to_pylist(), batch.column("data")):
            counts.update((day, place) for place in fields(document.as_py()))
            if len(counts) >= _HELD:
                yield take()
                counts.clear()
    yield take()


def field_profile(captures: DataFrame) -> DataFrame:
    """For each ``day``, path and type: in how many of that day's captures it
    occurs, and in what share of them.

    ``captures`` has ``day`` (a date) and ``data``; documents that aren't valid JSON
    are left out.  The depth of a document isn't known beforehand, so a small walk in
    Python reads it; tasks add up their counts before anything is shuffled."""
    valid = J.filter_once(captures.select("day", "data", J.parse(F.col("data")).isNotNull().alias("_valid")), F.col("_valid"))
    counts = (valid.select("day", "data").mapInArrow(_count_fields, "day date, path string, type string, captures bigint")
              .groupBy("day", "path", "type").agg(F.sum("captures").alias("captures")))
    # The document itself, at the empty path, occurs once in every capture.
    of_day = F.sum(F.when(F.col("path") == "", F.col("captures"))).over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("captures") / of_day)
