"""Approximate and sampled reports for dashboards over the full clickstream and sales.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, one sketch per output row, so a day's estimate
  depends on that day's rows only.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary) with
  rank error 1/10000.
* Top viewed products are counted exactly with a map-side-combined
  aggregation (exact counts meet any over-count tolerance).
* The stratified sample keeps an event when a seeded hash of its event_id
  falls under its type's rate: reproducible, and copies never split.
* Similar products use MinHash signatures with banded LSH to find candidate
  pairs, then exact Jaccard on the candidates; market-basket pairs are
  counted within baskets once rare products are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.calendar import month_start, week_monday
from ..operators.scalars import with_total
from ..sources import ShopTables
from . import clickstream as K
from . import purchases as P

RSD = 0.01
SAMPLE_SEED = 20250101
SAMPLE_RATE = 0.01
SMALL_TYPE_RATE = 0.2
SMALL_TYPE_EVENTS = 10_000


def approx_daily_visitors_from(clean: DataFrame) -> DataFrame:
    return clean.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("device_id", RSD).alias("n_devices"),
        F.approx_count_distinct("shopper_id", RSD).alias("n_shoppers"))


def approx_distinct_search_terms_from(clean: DataFrame) -> DataFrame:
    s = K.searches_from(clean).withColumn("week", week_monday("event_ts"))
    return s.groupBy("week").agg(
        F.count(F.lit(1)).alias("n_searches"),
        F.approx_count_distinct("term", RSD).alias("n_terms"),
        F.approx_count_distinct("device_id", RSD).alias("n_devices"))


def approx_order_value_quantiles_from(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.col("total_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = facts.where("is_completed").groupBy("channel").agg(F.count(F.lit(1)).alias("n_purchases"), q.alias("__q"))
    return g.select("channel", "n_purchases", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99"))


def top_viewed_products_from(clean: DataFrame, k: int = 20) -> DataFrame:
    views = clean.where((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
    counts = views.groupBy(month_start("event_ts").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("est_views"))
    w = Window.partitionBy("month").orderBy(F.desc("est_views"), F.asc("product_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("month", "rank", "product_id", "est_views"))


def unit_hash(*cols, seed: int) -> F.Column:
    """A reproducible uniform number in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.abs(h % F.lit(1 << 52)) / F.lit(float(1 << 52)))


def stratified_sample_from(clean: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    per_type = clean.groupBy("event_type").agg(F.count(F.lit(1)).alias("__n"))
    rates = per_type.select("event_type", F.when(F.col("__n") < SMALL_TYPE_EVENTS, SMALL_TYPE_RATE)
                            .otherwise(SAMPLE_RATE).alias("__p"))
    # One row per event type (nine types): a bounded broadcast.
    s = clean.join(F.broadcast(rates), "event_type").where(unit_hash("event_id", seed=seed) < F.col("__p"))
    return s.select("event_id", "event_ts", "device_id", "shopper_id", "event_type",
                    (1.0 / F.col("__p")).alias("sample_weight"))


def product_buyers(facts: DataFrame, lines_clean: DataFrame) -> DataFrame:
    """Distinct (product_id, shopper_id) over completed purchases' lines with quantity > 0."""
    done = facts.where("is_completed").where(F.col("shopper_id").isNotNull()).select("purchase_id", "shopper_id")
    return (lines_clean.where(F.col("quantity") > 0).select("purchase_id", "product_id")
            .join(done, "purchase_id").select("product_id", "shopper_id").distinct())


def similar_products_from(buyers: DataFrame, min_buyers: int = 5, bands: int = 40, rows: int = 3,
                          min_jaccard: float = 0.5, seed: int = 7) -> DataFrame:
    sizes = buyers.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    kept = sizes.where(F.col("n") >= min_buyers)
    b = buyers.join(kept.select("product_id"), "product_id")
    k = bands * rows
    sig = b.groupBy("product_id").agg(
        *[F.min(F.xxhash64(F.lit(seed + i), "shopper_id")).alias(f"m{i}") for i in range(k)])
    band_keys = F.array(*[F.struct(F.lit(j).alias("band"),
                                   F.xxhash64(*[F.col(f"m{j * rows + r}") for r in range(rows)]).alias("h"))
                          for j in range(bands)])
    buckets = sig.select("product_id", F.inline(band_keys))
    left = buckets.select(F.col("product_id").alias("product_a"), "band", "h")
    right = buckets.select(F.col("product_id").alias("product_b"), "band", "h")
    cand = (left.join(right, ["band", "h"]).where(F.col("product_a") < F.col("product_b"))
            .select("product_a", "product_b").distinct())
    na = kept.select(F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    nb = kept.select(F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    sized = cand.join(na, "product_a").join(nb, "product_b")
    # Count common buyers by walking the buyers of the pair's product with fewer of them and
    # probing the other's: a pair with a very popular product costs the smaller list, not the larger.
    a_smaller = F.col("na") <= F.col("nb")
    oriented = sized.select("product_a", "product_b", "na", "nb",
                            F.when(a_smaller, F.col("product_a")).otherwise(F.col("product_b")).alias("__walk"),
                            F.when(a_smaller, F.col("product_b")).otherwise(F.col("product_a")).alias("__probe"))
    walk = b.select(F.col("product_id").alias("__walk"), "shopper_id")
    probe = b.select(F.col("product_id").alias("__probe"), "shopper_id")
    inter = (oriented.join(walk, "__walk").join(probe, ["__probe", "shopper_id"])
             .groupBy("product_a", "product_b", "na", "nb").agg(F.count(F.lit(1)).alias("inter")))
    j = inter.withColumn("est_jaccard", F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter")))
    return j.where(F.col("est_jaccard") >= min_jaccard).select("product_a", "product_b", "est_jaccard")


def market_basket_pairs_from(facts: DataFrame, lines_clean: DataFrame, min_count: int = 10) -> DataFrame:
    """Counts pairs within baskets, after dropping products too rare to be in any wanted pair.

    A basket of n products has n (n - 1) / 2 pairs; they are summed map-side before the shuffle.
    """
    done = facts.where("is_completed").select("purchase_id")
    baskets = (lines_clean.where(F.col("quantity") > 0).select("purchase_id", "product_id")
               .join(done, "purchase_id").distinct())
    singles = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_item")).where(F.col("n_item") >= min_count)
    frequent = baskets.join(singles, "product_id")
    a = frequent.select("purchase_id", F.col("product_id").alias("product_a"), F.col("n_item").alias("n_a"))
    b = frequent.select("purchase_id", F.col("product_id").alias("product_b"), F.col("n_item").alias("n_b"))
    pairs = (a.join(b, "purchase_id").where("product_a < product_b").groupBy("product_a", "product_b", "n_a", "n_b")
             .agg(F.count(F.lit(1)).alias("n_ab")).where(F.col("n_ab") >= min_count))
    n = F.col("n_baskets").cast("double")
    total = baskets.agg(F.count_distinct("purchase_id").alias("n_baskets"))
    return with_total(pairs, total).select(
        "product_a", "product_b", F.col("n_ab").cast("bigint").alias("n_ab"),
        (F.col("n_ab") / n).alias("support"), (F.col("n_ab") / F.col("n_a")).alias("conf_ab"),
        (F.col("n_ab") / F.col("n_b")).alias("conf_ba"), (F.col("n_ab") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"))


# ---------------------------------------------------------------- jobs over a table folder

def approx_daily_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct devices and signed-in shoppers per day."""
    return approx_daily_visitors_from(K.clean_events(ShopTables(spark, base)))


def approx_distinct_search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Approximate weekly distinct search terms and searching devices."""
    return approx_distinct_search_terms_from(K.clean_events(ShopTables(spark, base)))


def approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of completed order value per channel."""
    return approx_order_value_quantiles_from(P.facts_of(ShopTables(spark, base)))


def approx_top_viewed_products(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 most viewed products per month."""
    return top_viewed_products_from(K.clean_events(ShopTables(spark, base)))


def stratified_event_sample(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible 1% sample of clean events, stratified by event type."""
    return stratified_sample_from(K.clean_events(ShopTables(spark, base)))


def similar_products_by_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs with strongly overlapping buyer sets."""
    t = ShopTables(spark, base)
    i = P.sales_inputs(t)
    return similar_products_from(product_buyers(P.facts_from(i["current"], i["lines"], i["rates"]), i["lines"]))


def market_basket_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Products bought together often, with support, confidence and lift."""
    t = ShopTables(spark, base)
    i = P.sales_inputs(t)
    return market_basket_pairs_from(P.facts_from(i["current"], i["lines"], i["rates"]), i["lines"])



MARKET_BASKET_PAIRS_SQL_TEMPLATE = """
WITH b AS (
  SELECT DISTINCT lc.purchase_id, lc.product_id
  FROM ({lines}) lc JOIN ({completed}) f USING (purchase_id) WHERE lc.quantity > 0
), n AS (SELECT count(DISTINCT purchase_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS n_ab
  FROM b x JOIN b y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT p.a AS product_a, p.b AS product_b, p.n_ab, p.n_ab / n.n AS support, p.n_ab / sa.c AS conf_ab,
  p.n_ab / sb.c AS conf_ba, p.n_ab * n.n / (sa.c * sb.c) AS lift
FROM p CROSS JOIN n JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b
"""


def _market_basket_sql() -> str:
    from .purchases_sql import COMPLETED_FACTS_SQL, PURCHASE_LINES_CLEAN_SQL
    return MARKET_BASKET_PAIRS_SQL_TEMPLATE.format(lines=PURCHASE_LINES_CLEAN_SQL, completed=COMPLETED_FACTS_SQL)


# Reference SQL (DuckDB dialect) for the tests: all co-bought pairs counted directly.
MARKET_BASKET_PAIRS_SQL = _market_basket_sql()


def _top_viewed_sql() -> str:
    from .clickstream_sql import CLEAN_EVENTS_SQL
    return f"""
WITH c AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, product_id, count(*) AS est_views
  FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'product_view' AND product_id IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY est_views DESC, product_id) AS rk FROM c)
SELECT month, CAST(rk AS INTEGER) AS rank, product_id, est_views FROM r WHERE rk <= 20
"""


# Reference SQL (DuckDB dialect) for the tests: exact monthly view counts, top 20.
APPROX_TOP_VIEWED_PRODUCTS_SQL = _top_viewed_sql()
