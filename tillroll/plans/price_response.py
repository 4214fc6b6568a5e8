"""How units sold react to price and discount, estimated for each product category.

The model of a category is linear in logarithms:

    log(units) = level of the product + elasticity * log(price) + effect * discount + trend * month

with one observation per product and month. Products are compared with
themselves only, so that cheap products selling more than dear ones isn't taken
for a reaction to price. Each product is summed up by its covariances, and a
category by the sum over its products; both merge across tasks, and one small
system of equations per category is left to solve.

Months without a sale have no price and are left out, which pulls the estimates
for rarely sold products toward zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import utc_date
from ..operators.rates import with_usd_rate
from ..sources import ShopTables
from .purchases import COMPLETED_STATUSES, sales_inputs

REGRESSORS = ["log_price", "discount", "month"]
#: 95% of a normal distribution lie within so many standard errors.
Z95 = 1.959964
#: Observations beyond the estimated levels and slopes that an error range needs.
MIN_FREEDOM = 30
#: A price or discount that varies less within its products is constant but for rounding.
LEAST_SPREAD = 1e-6

RESULT = ("category_id int, n_products long, n_observations long, price_elasticity double, price_low double, price_high double, "
          "discount_effect double, discount_low double, discount_high double")


def monthly_sales_from(current: DataFrame, lines: DataFrame, rates: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month with a completed sale: log_units, log_price (USD before discount), discount (0 to 1) and month."""
    sold = current.where(F.col("status").isin(COMPLETED_STATUSES)).select("purchase_id", "currency", utc_date("placed_at").alias("day"))
    rated = with_usd_rate(sold, "currency", "day", rates).select(
        "purchase_id", (12 * F.year("day") + F.month("day")).cast("double").alias("month"), F.col("usd_rate").cast("double").alias("rate"))
    full = F.col("quantity") * F.col("unit_price").cast("double") * F.col("rate")
    cut = full * F.coalesce(F.col("discount_pct").cast("double"), F.lit(0.0)) / 100
    months = lines.where("is_valid").join(rated, "purchase_id").groupBy("product_id", "month").agg(
        F.sum("quantity").alias("units"), F.sum(full).alias("full"), F.sum(cut).alias("cut"))
    known = products.where("category_id IS NOT NULL").select("product_id", "category_id")
    return months.where("full > 0").join(known, "product_id").select(
        "category_id", "product_id", "month", F.log("units").alias("log_units"),
        F.log(F.col("full") / F.col("units")).alias("log_price"), (F.col("cut") / F.col("full")).alias("discount"))


def _estimates(sums: pd.Series) -> list[float | None]:
    """Elasticity and discount effect, each with its range; nulls where the sales can't tell them."""
    names, size = [*REGRESSORS, "log_units"], len(REGRESSORS)
    spread = np.empty((size + 1, size + 1))
    for a, b in combinations_with_replacement(range(size + 1), 2):
        spread[a, b] = spread[b, a] = sums[f"{names[a]}__{names[b]}"]
    scale = np.sqrt(np.diag(spread)[:size])
    varies = scale > LEAST_SPREAD * np.sqrt(sums["n_observations"])
    freedom = sums["n_observations"] - sums["n_products"] - size
    if freedom < MIN_FREEDOM or not varies.all():
        return [None] * 6
    # In units of each regressor's own spread, the system's condition tells whether they can be told apart.
    system = spread[:size, :size] / np.outer(scale, scale)
    if np.linalg.cond(system) > 1e8:
        return [None] * 6
    inverse = np.linalg.inv(system) / np.outer(scale, scale)
    slopes = inverse @ spread[:size, size]
    noise = max(0.0, spread[size, size] - slopes @ spread[:size, size]) / freedom
    reach = Z95 * np.sqrt(noise * np.diag(inverse))
    return [float(v) for k in range(2) for v in (slopes[k], slopes[k] - reach[k], slopes[k] + reach[k])]


def response_from(sales: DataFrame) -> DataFrame:
    """One row per category: price elasticity and discount effect with 95% ranges.

    An elasticity of -1.5 means 1.5% fewer units for a price 1% higher; a
    discount effect of 2 means about 2% more units for each point of discount.
    """
    pairs = {f"{a}__{b}": (a, b) for a, b in combinations_with_replacement([*REGRESSORS, "log_units"], 2)}
    products = sales.groupBy("category_id", "product_id").agg(
        F.count("*").alias("n"), *(F.covar_pop(a, b).alias(name) for name, (a, b) in pairs.items()))
    sums = products.groupBy("category_id").agg(
        F.count("*").alias("n_products"), F.sum("n").alias("n_observations"), *(F.sum(F.col("n") * F.col(name)).alias(name) for name in pairs))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [[row["category_id"], row["n_products"], row["n_observations"], *_estimates(row)] for _, row in batch.iterrows()]
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in RESULT.split(", ")]).astype(
                {"category_id": "int32", "n_products": "int64", "n_observations": "int64"})

    return sums.mapInPandas(solve, RESULT)


def price_response_model(spark: SparkSession, base: str) -> DataFrame:
    """Price elasticity and discount effect of every product category with sales."""
    t = ShopTables(spark, base)
    return response_from(monthly_sales_from(**sales_inputs(t), products=t.products))
