"""Catalog dimension: category paths, the published product table, category sales.

The category tree is flattened by walking parent links upward one level per
iteration (a self-join per level), so the work is (tree depth) joins over
the category table, independent of how sales grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import cents
from ..functions.text import strip_ws
from ..operators.rates import daily_rates, with_usd_rate
from ..sources import ShopTables
from . import purchases as P

PRICE_DATE = dt.date(2025, 6, 30)
UNKNOWN = "unknown"


def category_names_from(categories: DataFrame) -> DataFrame:
    """Per category: root_id and the trimmed names from root down to it (``names``)."""
    cats = categories.select("category_id", "parent_id", "name", strip_ws("name").alias("tname"))
    parents = cats.select(F.col("category_id").alias("up"), F.col("parent_id").alias("next_up"),
                          F.col("tname").alias("pname"))
    state = cats.select("category_id", "name", F.col("category_id").alias("root_id"),
                        F.col("parent_id").alias("up"), F.array("tname").alias("names"))
    limit = cats.count() + 1  # a walk longer than the table would mean a cycle
    for _ in range(limit):
        stepped = state.join(F.broadcast(parents), "up", "left")
        moves = F.col("pname").isNotNull()
        state = stepped.select(
            "category_id", "name",
            F.when(moves, F.col("up")).otherwise(F.col("root_id")).alias("root_id"),
            F.when(moves, F.col("next_up")).alias("up"),
            F.when(moves, F.concat(F.array("pname"), F.col("names"))).otherwise(F.col("names")).alias("names"))
        if state.where(F.col("up").isNotNull()).limit(1).count() == 0:
            break
    return state.select("category_id", "root_id", "name", "names")


def category_paths_from(categories: DataFrame) -> DataFrame:
    names = category_names_from(categories)
    return names.select("category_id", "root_id", F.size("names").cast("int").alias("depth"), "name",
                        F.array_join("names", " > ").alias("path"))


def product_catalog_from(products: DataFrame, categories: DataFrame, rates_daily: DataFrame,
                         price_date=PRICE_DATE) -> DataFrame:
    names = category_names_from(categories).select(
        "category_id", F.array_join("names", " > ").alias("category_path"),
        F.element_at("names", 1).alias("top_category"))
    priced = with_usd_rate(products.withColumn("__price_day", F.lit(price_date)), "currency", "__price_day",
                           rates_daily, out="__rate")
    tags = F.array_distinct(F.filter("tags", lambda x: x.isNotNull()))
    return (priced.join(F.broadcast(names), "category_id", "left")
            .select("product_id", "sku", "title", "brand", "category_path", "top_category",
                    cents(F.col("list_price") * F.col("__rate")).alias("list_price_usd"),
                    F.size(tags).cast("int").alias("n_tags"), F.array_sort(tags).alias("tags_sorted"),
                    "is_active"))


def valued_lines(facts: DataFrame, lines_clean: DataFrame) -> DataFrame:
    """Distinct lines with quantity > 0 of completed purchases, valued in USD (unrounded)."""
    done = facts.where("is_completed").select("purchase_id", "usd_rate")
    return (lines_clean.where(F.col("quantity") > 0)
            .select("purchase_id", "product_id", "quantity", "line_amount")
            .join(done, "purchase_id")
            .withColumn("value_usd", F.col("line_amount") * F.col("usd_rate")))


def category_revenue_rollup_from(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    names = category_names_from(categories).select("category_id", "names")
    prod = products.select("product_id", "category_id")
    tagged = (lines.join(prod, "product_id", "left").join(F.broadcast(names), "category_id", "left")
              .select("purchase_id", "quantity", "value_usd",
                      F.when(F.col("names").isNull(), F.lit(UNKNOWN))
                      .otherwise(F.element_at("names", 1)).alias("top_category"),
                      F.try_element_at("names", F.lit(2)).alias("mid_category"),
                      F.try_element_at("names", F.lit(3)).alias("leaf_category")))
    rolled = tagged.rollup("top_category", "mid_category", "leaf_category").agg(
        F.grouping_id().alias("__gid"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("purchase_id").alias("n_purchases"),
        cents(F.sum("value_usd"), 28).alias("revenue_usd"))
    return rolled.select((F.lit(3) - F.bit_count("__gid")).cast("int").alias("grouping_level"),
                         "top_category", "mid_category", "leaf_category", "units", "n_purchases", "revenue_usd")


def top_products_by_category_from(lines: DataFrame, products: DataFrame, categories: DataFrame,
                                  k: int = 5) -> DataFrame:
    known = products.join(F.broadcast(categories.select("category_id")), "category_id").select(
        "product_id", "category_id")
    per = (lines.join(known, "product_id").groupBy("category_id", "product_id")
           .agg(F.sum("quantity").cast("bigint").alias("units"), cents(F.sum("value_usd"), 28).alias("revenue_usd")))
    w = Window.partitionBy("category_id").orderBy(F.desc("units"), F.desc("revenue_usd"), F.asc("product_id"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("category_id", "rank", "product_id", "units", "revenue_usd"))


# ---------------------------------------------------------------- jobs over a table folder

def category_paths(spark: SparkSession, base: str) -> DataFrame:
    """Each category with its root, depth and full path of names."""
    return category_paths_from(ShopTables(spark, base).categories)


def product_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The product dimension with category path, USD list price and tags."""
    t = ShopTables(spark, base)
    return product_catalog_from(t.products, t.categories, daily_rates(t.currency_rates))


def category_revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and units per category with subtotals at each tree level and a grand total."""
    t = ShopTables(spark, base)
    i = P.sales_inputs(t)
    lines = valued_lines(P.facts_from(i["current"], i["lines"], i["rates"]), i["lines"])
    return category_revenue_rollup_from(lines, t.products, t.categories)


def top_products_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The five best-selling products of each leaf category by units."""
    t = ShopTables(spark, base)
    i = P.sales_inputs(t)
    lines = valued_lines(P.facts_from(i["current"], i["lines"], i["rates"]), i["lines"])
    return top_products_by_category_from(lines, t.products, t.categories)
