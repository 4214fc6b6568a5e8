"""Erasing the personal data of deleted shoppers from every table that names them.

New versions of the five tables are written beside the old ones. Only after a
check that they name no erased shopper is the log written, which makes the new
version valid: whoever publishes the tables takes the newest folder that has a
log. A run that fails leaves a folder without one, and the tables as they were.

The written tables no longer hold the deletions, so a second run over them finds
nobody and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import ShopTables
from .shoppers import cdc_merge_from

#: Tables that name shoppers, and what the log calls their rows.
COUNTED = {"shoppers": "n_profiles", "shopper_updates": "n_changes", "ab_assignments": "n_assignments",
           "web_events": "n_events", "purchases": "n_purchase_rows"}


def shoppers_to_erase(shoppers: DataFrame, updates: DataFrame) -> DataFrame:
    """Deleted shoppers that did not come back, with the time of their last deletion."""
    deleted = updates.where("op = 'delete' AND shopper_id IS NOT NULL").groupBy("shopper_id").agg(F.max("changed_at").alias("deleted_at"))
    return deleted.join(cdc_merge_from(shoppers, updates).select("shopper_id"), "shopper_id", "left_anti")


def without_shoppers(name: str, table: DataFrame, erased: DataFrame) -> DataFrame:
    """``table`` without the erased shoppers' rows; purchases stay, but no longer say whose they were."""
    if name != "purchases":
        return table.join(erased.select("shopper_id"), "shopper_id", "left_anti").select(*table.columns)
    marked = table.join(erased.select("shopper_id", F.lit(True).alias("erased")), "shopper_id", "left")
    return marked.select(*(F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in ("shopper_id", "ship_to") else F.col(c)
                           for c in table.columns))


def erase_shoppers(tables: ShopTables, target: str) -> DataFrame:
    """Write new versions of the five tables and the log of erased shoppers under ``target``; returns the log."""
    spark = tables.spark
    shoppers_to_erase(tables.shoppers, tables.shopper_updates).write.parquet(f"{target}/to_erase.parquet")
    # Read back, so that Spark knows how many there are and can pick the joins by size.
    erased = spark.read.parquet(f"{target}/to_erase.parquet")
    log = erased
    for name, label in COUNTED.items():
        table = tables.read(name)
        without_shoppers(name, table, erased).write.parquet(f"{target}/{name}.parquet")
        left = tables.spark.read.parquet(f"{target}/{name}.parquet").join(erased, "shopper_id", "left_semi")
        if not left.isEmpty():
            raise RuntimeError(f"the new version of {name} still names erased shoppers")
        # Counting before the join to the log keeps a very active shopper's rows apart.
        found = table.join(erased, "shopper_id", "left_semi").groupBy("shopper_id").agg(F.count("*").alias(label))
        log = log.join(found, "shopper_id", "left")
    log.select("shopper_id", "deleted_at", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTED.values())).write.parquet(
        f"{target}/erasure_log.parquet")
    return spark.read.parquet(f"{target}/erasure_log.parquet")


def shopper_data_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Write the tables without deleted shoppers' personal data and return the log of what was erased."""
    return erase_shoppers(ShopTables(spark, base), scratch_path(spark, "erasure"))
