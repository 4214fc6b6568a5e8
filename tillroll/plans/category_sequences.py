"""Product categories that shoppers buy one after another.

Spark ML's PrefixSpan searches the shoppers' histories. A history lists the
categories of each moment a shopper bought something, so it is as long as that
shopper's own purchases. Histories are written once and read by the count of
shoppers and by the search.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import ShopTables
from .purchases import COMPLETED_STATUSES, current_state_from

MIN_SHOPPERS = 5
#: A sequence is shown by one shopper in so many, at least.
ONE_IN = 50
#: Longest pattern that the search may follow; no limit in practice.
MAX_LENGTH = 1_000_000


def histories_from(current: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per shopper: ``sequence``, the categories bought at each moment, in time order."""
    known = products.join(F.broadcast(categories.select("category_id").distinct()), "category_id").select("product_id", "category_id")
    bought = current.where(F.col("status").isin(COMPLETED_STATUSES) & F.col("shopper_id").isNotNull())
    moments = (lines.where("quantity > 0").select("purchase_id", "product_id").join(known, "product_id")
               .join(bought.select("purchase_id", "shopper_id", "placed_at"), "purchase_id")
               .groupBy("shopper_id", "placed_at").agg(F.sort_array(F.collect_set("category_id")).alias("categories")))
    ordered = F.sort_array(F.collect_list(F.struct("placed_at", "categories")))
    return moments.groupBy("shopper_id").agg(ordered.alias("moments")).select("shopper_id", F.col("moments.categories").alias("sequence"))


def sequences_from(histories: DataFrame) -> DataFrame:
    """Sequences of two or more categories with the shoppers that show them, support and confidence."""
    total = histories.count()
    # Half a shopper less than needed keeps rounding from losing a sequence; the exact test follows.
    least = max(MIN_SHOPPERS, total / ONE_IN) - 0.5
    search = PrefixSpan(minSupport=min(1.0, least / max(1, total)), maxPatternLength=MAX_LENGTH)
    found = search.findFrequentSequentialPatterns(histories.select("sequence")).where(
        (F.col("freq") >= MIN_SHOPPERS) & (ONE_IN * F.col("freq") >= total) & F.forall("sequence", lambda bought: F.size(bought) == 1))
    steps = found.select(F.flatten("sequence").alias("steps"), F.col("freq").alias("n_shoppers"))
    before = steps.select(F.col("steps").alias("start"), F.col("n_shoppers").alias("n_start"))
    longer = steps.where(F.size("steps") > 1).withColumn("start", F.slice("steps", 1, F.size("steps") - 1))
    return longer.join(before, "start").select(
        F.array_join(F.col("steps").cast("array<string>"), ">").alias("sequence"), F.size("steps").alias("length"), "n_shoppers",
        (F.col("n_shoppers") / total).alias("support"), (F.col("n_shoppers") / F.col("n_start")).alias("confidence"))


def category_purchase_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Which categories follow which in shoppers' purchases, to choose and time follow-up offers."""
    t, path = ShopTables(spark, base), scratch_path(spark, "purchase-histories")
    histories_from(current_state_from(t.purchases), t.purchase_lines, t.products, t.categories).write.parquet(path)
    return sequences_from(spark.read.parquet(path))
