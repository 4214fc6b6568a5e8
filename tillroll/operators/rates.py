"""Daily currency rates and the as-of lookup of a rate for a date.

Fixings exist on weekdays only, with gaps. ``daily_rates`` fills every
calendar day with the latest fixing on or before it. The filled table has
(currencies x days) rows, bounded by the calendar, not by the data that
looks rates up, so the lookup joins it by broadcast: the large side is
never shuffled for currency conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .calendar import explode_days
from .scalars import with_total


def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per currency and day from its first fixing to the table's last fixing.

    Columns: currency, rate_day, usd_per_unit, is_carried.
    """
    fixings = rates.select("currency", "rate_date", "usd_per_unit").dropDuplicates(["currency", "rate_date"])
    bounds = with_total(fixings.groupBy("currency").agg(F.min("rate_date").alias("first_day")),
                        fixings.agg(F.max("rate_date").alias("last_day")))
    days = explode_days(bounds, "first_day", "last_day", "rate_day").select("currency", "rate_day")
    joined = days.join(fixings.withColumnRenamed("rate_date", "rate_day"), ["currency", "rate_day"], "left")
    w = Window.partitionBy("currency").orderBy("rate_day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "currency", "rate_day",
        F.last("usd_per_unit", ignorenulls=True).over(w).alias("usd_per_unit"),
        F.col("usd_per_unit").isNull().alias("is_carried"),
    )


def with_usd_rate(df: DataFrame, currency_col: str, date_col: str, daily: DataFrame,
                  out: str = "usd_rate") -> DataFrame:
    """Add the latest fixing of ``currency_col`` on or before ``date_col``.

    Days after the last filled day use the currency's last fixing; days before
    its first fixing get null.
    """
    last = daily.groupBy("currency").agg(
        F.max_by("usd_per_unit", "rate_day").alias("__fx_last_rate"), F.max("rate_day").alias("__fx_last_day"))
    spine = daily.select(F.col("currency").alias("__fx_cur"), F.col("rate_day").alias("__fx_day"),
                         F.col("usd_per_unit").alias("__fx_rate"))
    joined = (df.join(F.broadcast(spine),
                      (F.col(currency_col) == F.col("__fx_cur")) & (F.col(date_col) == F.col("__fx_day")), "left")
              .join(F.broadcast(last.withColumnRenamed("currency", "__fx_cur2")),
                    F.col(currency_col) == F.col("__fx_cur2"), "left"))
    rate = F.coalesce(F.col("__fx_rate"),
                      F.when(F.col(date_col) > F.col("__fx_last_day"), F.col("__fx_last_rate")))
    return joined.withColumn(out, rate).drop("__fx_cur", "__fx_day", "__fx_rate", "__fx_cur2", "__fx_last_rate", "__fx_last_day")
