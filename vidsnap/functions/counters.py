"""Engagement counters, which are stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def counted(c: Column) -> Column:
    """A counter's value when its text is one or more ASCII digits, else null."""
    return F.when(c.rlike("^[0-9]+\\z"), c.try_cast("bigint"))
