"""Strict date parsing, week buckets and partition labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_TS_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?\\z"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
# First date-shaped text in a name; not checked as a calendar date.
DATE_IN_NAME = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strict_date(c: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else null."""
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def strict_timestamp_ntz(c: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` with 0-6 fraction digits as a timestamp
    without zone, else null (a space instead of ``T`` gives null)."""
    parsed = F.try_to_timestamp(c, F.lit(TS_FORMAT))
    return F.when(c.rlike(_TS_SHAPE), parsed.cast("timestamp_ntz"))


def strict_tinyint(c: Column) -> Column:
    """Integer text as tinyint; anything else (spaces included) is null."""
    return F.when(c.rlike("^[+-]?[0-9]+\\z"), c.try_cast("tinyint"))


def week_start(d: Column) -> Column:
    """Monday on or before a date."""
    return F.trunc(d, "week")


def week_label(d: Column) -> Column:
    return F.date_format(week_start(d), "yyyy-MM-dd")


def table_suffix(d: Column) -> Column:
    return F.date_format(week_start(d), "yyyyMMdd")


def date_from_name(name: Column) -> Column:
    """First ``dddd-dd-dd`` substring of a name, or null."""
    return F.nullif(F.regexp_extract(name, DATE_IN_NAME, 0), F.lit(""))


def utc_day_start_micros(d: Column) -> Column:
    """Microseconds since the epoch of a date's UTC midnight."""
    return F.unix_date(d).cast("bigint") * F.lit(86_400_000_000)


def hours_since(ts: Column, start_micros: Column) -> Column:
    """Hours from an instant given in epoch microseconds to ``ts``."""
    return (F.unix_micros(ts) - start_micros).cast("double") / F.lit(3_600_000_000.0)


def monday_of(day: str) -> str:
    """Monday on or before a ``yyyy-MM-dd`` date, as text."""
    d = _dt.date.fromisoformat(day)
    return (d - _dt.timedelta(days=d.weekday())).isoformat()


def seoul_today() -> str:
    """Today's date in Asia/Seoul, the default run date of the daily job."""
    from zoneinfo import ZoneInfo
    return _dt.datetime.now(ZoneInfo("Asia/Seoul")).date().isoformat()
