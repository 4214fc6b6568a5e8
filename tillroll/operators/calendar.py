"""Calendar spines: one row per day, week or month between two bounds.

Spines are generated with ``sequence`` + ``explode`` from per-group bounds, so
their size is the number of calendar steps (bounded by the data's time span),
never the number of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_days(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """Add one row per date from ``start`` to ``end`` (inclusive) for each input row."""
    days = F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY"))
    return df.withColumn(out, F.explode(days))


def explode_months(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """Add one row per month start from ``start`` to ``end`` (both month starts)."""
    months = F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 MONTH"))
    return df.withColumn(out, F.explode(months))


def utc_date(col) -> Column:
    """UTC calendar date of an instant (sessions run with a UTC time zone)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def month_start(col) -> Column:
    return F.trunc(utc_date(col), "month")


def week_monday(col) -> Column:
    """The Monday on or before the UTC date."""
    return F.date_trunc("week", utc_date(col)).cast("date")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months between two month-start dates."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
