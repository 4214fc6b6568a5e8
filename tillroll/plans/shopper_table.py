"""The published shopper table, kept up to date from the change feed.

The feed delivers late and twice, and an early insert can make later updates
count that were ignored before. So the changes are kept beside the table, and a
merge works out anew, from all of their changes, those shoppers that have new
ones. Other shoppers' rows are only copied, within the partitions that a merge
touches.

Deleted shoppers stay in the table as rows without personal data, which tells
them from shoppers never seen. The changes are written last: a merge that fails
before finds its changes new again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import ShopTables
from ..streaming import tables as TB
from .shoppers import cdc_merge_from

#: Partitions of the table; shoppers are dealt over them by hash.
BUCKETS = 32


def merge_changes(shoppers: DataFrame, updates: DataFrame, folder: str) -> None:
    """Merge the changes in ``updates`` that are not known yet into the shopper table under ``folder``.

    ``shoppers`` is the snapshot that the feed builds on. It fills the table at the first merge.
    """
    spark = shoppers.sparkSession
    table, known = (TB.read_table(spark, f"{folder}/{name}") for name in ("current", "changes"))
    fresh = updates if known is None else updates.join(known.select("change_id"), "change_id", "left_anti").select(*updates.columns)
    place = TB.bucket_of(BUCKETS, "shopper_id")
    saved = scratch_path(spark, "new-changes")
    fresh.distinct().withColumn(TB.PART, place).write.parquet(saved)
    changes = spark.read.parquet(saved)
    touched = changes.select("shopper_id", TB.PART)
    if table is None:
        touched = touched.union(shoppers.select("shopper_id", place))
    touched = touched.distinct()
    parts = TB.touched_values(touched)
    if not parts:
        return
    if known is not None:
        changes = changes.unionByName(known.where(F.col(TB.PART).isin(parts)))
    whose = touched.select("shopper_id")
    live = cdc_merge_from(shoppers.join(whose, "shopper_id", "left_semi"),
                          changes.join(whose, "shopper_id", "left_semi").drop(TB.PART))
    rows = touched.join(live.withColumn("is_live", F.lit(True)), "shopper_id", "left").withColumn(
        "is_live", F.coalesce("is_live", F.lit(False)))
    if table is not None:
        rows = rows.unionByName(table.where(F.col(TB.PART).isin(parts)).join(whose, "shopper_id", "left_anti"))
    TB.replace_partitions(spark, rows, f"{folder}/current", scratch_path(spark, "merged-shoppers"))
    TB.replace_partitions(spark, changes, f"{folder}/changes", scratch_path(spark, "merged-changes"))


def read_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers that exist, from the table under ``folder``."""
    columns = ["shopper_id", "email", "full_name", "country_code", "city", "segment", "signup_ts", "updated_at"]
    return spark.read.parquet(f"{folder}/current").where("is_live").select(*columns)


def shopper_cdc_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the change feed into a shopper table that starts from the account snapshot, and return the live shoppers."""
    t, folder = ShopTables(spark, base), scratch_path(spark, "shopper-table")
    merge_changes(t.shoppers, t.shopper_updates, folder)
    return read_shoppers(spark, folder)
