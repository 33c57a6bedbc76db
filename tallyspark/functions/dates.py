"""Calendar expressions. All of them assume the session time zone is UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_utc(spark: SparkSession) -> None:
    """Month buckets and day differences are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_label(c: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    """A naive UTC datetime; the session time zone is UTC."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    text = str(value).strip().replace("T", " ").replace("Z", "")
    if text.endswith("UTC"):
        text = text[:-3].strip()
    return dt.datetime.fromisoformat(text)


def ts_literal(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal; the instant does not depend on the local clock's time zone."""
    return F.lit(as_timestamp(value).replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def month_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per calendar month from ``start``'s month to ``end``'s month, inclusive.

    Empty when ``start`` falls after ``end``. The spine is a handful of rows per year.
    """
    first = as_date(start).replace(day=1)
    last = as_date(end).replace(day=1)
    months = []
    while first <= last:
        months.append((first,))
        first = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return spark.createDataFrame(months, "month date")
