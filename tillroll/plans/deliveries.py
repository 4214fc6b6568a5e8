"""Deliveries: the carriers' parcel feed, checked and summed up per purchase and per carrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_upper
from ..operators.calendar import utc_date
from ..operators.latest import latest_by
from ..operators.quantiles import ceil_rank, medians
from ..operators.scalars import join_null_safe
from ..session import scratch_path
from ..sources import ShopTables
from .purchases import current_state_from

PARCEL = ["purchase_id", "carrier", "shipped_at", "promised_on", "delivered_at"]


def checked_parcels(shipments: DataFrame, current: DataFrame) -> DataFrame:
    """Each parcel once, with placed_at and ship_country of its purchase and the ``reasons`` against it."""
    parcels = latest_by(shipments, ["shipment_id"], ["shipped_at"], PARCEL)
    known = current.select("purchase_id", "placed_at", "ship_country", F.lit(True).alias("known"))
    checks = [("unknown_purchase", F.col("known").isNull()), ("delivered_before_shipped", F.col("delivered_at") < F.col("shipped_at"))]
    reasons = F.filter(F.array(*(F.when(failed, F.lit(name)) for name, failed in checks)), lambda reason: reason.isNotNull())
    return parcels.join(known, "purchase_id", "left").withColumn("reasons", reasons).drop("known")


def missed_promise() -> Column:
    """Delivered after the promised day; null without a promise or a delivery."""
    return utc_date("delivered_at") > F.col("promised_on")


def hours_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9


def deliveries_from(good: DataFrame) -> DataFrame:
    """One delivery per purchase from its good parcels."""
    delivered = F.when(F.count("delivered_at") == F.count("*"), F.max("delivered_at"))
    whole = good.groupBy("purchase_id").agg(
        F.count("*").cast("int").alias("n_parcels"), F.count("delivered_at").cast("int").alias("n_delivered"),
        F.min("shipped_at").alias("first_shipped_at"), delivered.alias("delivered_at"), F.first("placed_at").alias("placed_at"),
        F.coalesce(F.bool_or(missed_promise()), F.lit(False)).alias("is_late"))
    return whole.select("purchase_id", "n_parcels", "n_delivered", "first_shipped_at", "delivered_at",
                        hours_between("placed_at", "delivered_at").alias("door_h"), "is_late")


def write_deliveries(parcels: DataFrame, table: str, quarantine: str) -> None:
    """Replace the delivery table, keyed by purchase_id, and the parcels set aside with their reasons."""
    deliveries_from(parcels.where("size(reasons) = 0")).write.mode("overwrite").parquet(table)
    parcels.where("size(reasons) > 0").select("shipment_id", *PARCEL, "reasons").write.mode("overwrite").parquet(quarantine)


def performance_from(good: DataFrame) -> DataFrame:
    """Parcels, delivery hours and missed promises per carrier and country."""
    keys = ["carrier", "ship_country"]
    rows = good.select(norm_upper("carrier").alias("carrier"), F.coalesce(F.upper("ship_country"), F.lit("none")).alias("ship_country"),
                       "delivered_at", hours_between("shipped_at", "delivered_at").alias("hours"), missed_promise().alias("missed"))
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n_parcels"), F.count("delivered_at").alias("n_delivered"),
                                     F.avg(F.col("missed").cast("int")).alias("late_share"))
    spread = medians(rows, keys, "hours", "median_h", {"p90_h": ceil_rank(9)})
    return join_null_safe(counts, spread.drop("n"), keys, "left").select(
        *keys, "n_parcels", "n_delivered", "median_h", "p90_h", "late_share")


def purchase_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Write the delivery of every shipped purchase, quarantine impossible parcels, and return the table."""
    t, path = ShopTables(spark, base), scratch_path(spark, "deliveries")
    write_deliveries(checked_parcels(t.shipments, current_state_from(t.purchases)), f"{path}/deliveries", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/deliveries")


def delivery_performance(spark: SparkSession, base: str) -> DataFrame:
    """Delivery time and kept promises of each carrier per destination country."""
    t = ShopTables(spark, base)
    return performance_from(checked_parcels(t.shipments, current_state_from(t.purchases)).where("size(reasons) = 0"))
