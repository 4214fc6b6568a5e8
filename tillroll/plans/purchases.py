"""Purchase tables: current state, status history, clean lines, the sales fact.

The purchase feed carries one row per status change, re-delivered copies and
rows that arrive late. Everything downstream reads the purchase through
``current_state`` (latest known status, independent of arrival order) and
the lines through ``lines_clean`` (copies once, amounts computed, checks
flagged). ``facts`` joins both with the day's USD rate: it is the sales fact
table the marts aggregate.

Every step is a keyed aggregation or a join on ``purchase_id``; the two sides
of the fact join are both aggregated by ``purchase_id`` first, so the join
reads co-partitioned inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import cents, line_amount
from ..functions.text import norm_upper, null_if_empty
from ..operators.calendar import utc_date
from ..operators.latest import latest_by
from ..operators.rates import daily_rates, with_usd_rate
from ..session import scratch_path
from ..sources import ShopTables

COMPLETED_STATUSES = ["paid", "shipped"]

CURRENT_STATE_COLUMNS = ["purchase_id", "shopper_id", "placed_at", "status", "status_at", "channel",
                         "currency", "coupon_code", "shipping_fee", "ship_country", "n_versions"]


# ---------------------------------------------------------------- builders

def current_state_from(purchases: DataFrame) -> DataFrame:
    """Latest known state per purchase: greatest (updated_at, ingested_at).

    Ties on both are broken by status (descending), so the result never
    depends on the order rows arrived in.
    """
    payload = ["status", "updated_at", "shopper_id", "placed_at", "channel", "currency", "coupon_code",
               "shipping_fee", "ship_to"]
    picked = latest_by(purchases, ["purchase_id"], ["updated_at", "ingested_at"], payload,
                       extra_aggs=[F.count_distinct("status", "updated_at").alias("n_versions")])
    return picked.select(
        "purchase_id", "shopper_id", "placed_at", "status",
        F.col("updated_at").alias("status_at"), "channel", "currency",
        null_if_empty(norm_upper("coupon_code")).alias("coupon_code"),
        "shipping_fee", F.col("ship_to.country").alias("ship_country"),
        F.col("n_versions").cast("int").alias("n_versions"))


def status_history_from(purchases: DataFrame) -> DataFrame:
    """Distinct (purchase, status, updated_at) changes, numbered in time order."""
    changes = purchases.groupBy("purchase_id", "status", "updated_at").agg(
        F.min("ingested_at").alias("first_ingested_at"))
    w = Window.partitionBy("purchase_id").orderBy("updated_at", "first_ingested_at", "status")
    prev_at = F.lag("updated_at").over(w)
    micros = F.unix_micros("updated_at") - F.unix_micros(prev_at)
    return changes.select(
        "purchase_id", F.row_number().over(w).cast("int").alias("seq"), "status", "updated_at",
        F.lag("status").over(w).alias("prev_status"),
        F.floor(micros / F.lit(1000000)).cast("bigint").alias("secs_in_prev"))


def lines_clean_from(lines: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct purchase lines with their amount and three validity checks."""
    known_products = products.select("product_id").distinct().withColumn("__known_product", F.lit(True))
    known_purchases = purchases.select("purchase_id").distinct().withColumn("__known_purchase", F.lit(True))
    distinct_lines = lines.distinct()
    flagged = (distinct_lines
               .join(known_products, "product_id", "left")
               .join(known_purchases, "purchase_id", "left"))
    bad_quantity = F.col("quantity") <= 0
    unknown_product = F.col("__known_product").isNull()
    unknown_purchase = F.col("__known_purchase").isNull()
    return flagged.select(
        "purchase_id", "line_no", "product_id", "quantity", "unit_price", "discount_pct",
        line_amount().alias("line_amount"),
        bad_quantity.alias("bad_quantity"), unknown_product.alias("unknown_product"),
        unknown_purchase.alias("unknown_purchase"),
        (~(bad_quantity | unknown_product | unknown_purchase)).alias("is_valid"))


def line_totals(lines_clean: DataFrame) -> DataFrame:
    """Per purchase: number of lines, units and goods amount over lines with quantity > 0."""
    return (lines_clean.where(F.col("quantity") > 0)
            .groupBy("purchase_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_lines"),
                 F.sum("quantity").cast("bigint").alias("n_units"),
                 F.sum("line_amount").alias("goods_amount")))


def facts_from(current: DataFrame, lines_clean: DataFrame, rates_daily: DataFrame) -> DataFrame:
    """The sales fact: one row per purchase with line totals and USD values."""
    totals = line_totals(lines_clean)
    base = (current.join(totals, "purchase_id", "left")
            .withColumn("placed_date", utc_date("placed_at")))
    rated = with_usd_rate(base, "currency", "placed_date", rates_daily)
    goods = F.coalesce(F.col("goods_amount"), F.lit(0)).cast("decimal(14,2)")
    total = (goods + F.col("shipping_fee")).cast("decimal(14,2)")
    return rated.select(
        "purchase_id", "shopper_id", "placed_at", "placed_date", "status",
        F.col("status").isin(COMPLETED_STATUSES).alias("is_completed"),
        "channel", "currency",
        F.coalesce("n_lines", F.lit(0)).cast("int").alias("n_lines"),
        F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"),
        goods.alias("goods_amount"), "shipping_fee", total.alias("total_amount"),
        F.col("usd_rate").cast("decimal(18,8)").alias("usd_rate"),
        cents(goods * F.col("usd_rate")).alias("goods_usd"),
        cents(total * F.col("usd_rate")).alias("total_usd"))


def lifecycle_check_from(history: DataFrame) -> DataFrame:
    """Purchases whose status history is incomplete, out of order or conflicting."""
    def first(status):
        return F.min(F.when(F.col("status") == status, F.col("updated_at")))

    per = history.groupBy("purchase_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.count_distinct("updated_at").alias("n_instants"),
        first("placed").alias("placed_at"), first("paid").alias("paid_at"),
        first("shipped").alias("shipped_at"), first("cancelled").alias("cancelled_at"),
        F.max("updated_at").alias("last_at"))
    placed, paid, shipped = F.col("placed_at"), F.col("paid_at"), F.col("shipped_at")
    checks = [
        ("missing_placed", placed.isNull()),
        ("shipped_unpaid", shipped.isNotNull() & paid.isNull()),
        ("change_after_cancel", F.col("cancelled_at").isNotNull() & (F.col("last_at") > F.col("cancelled_at"))),
        ("conflicting_status", F.col("n_versions") > F.col("n_instants")),
        ("out_of_order", F.coalesce((paid < placed) | (shipped < placed), F.lit(False))
         | F.coalesce(shipped < paid, F.lit(False))),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return (per.select("purchase_id", "n_versions", issues.alias("issues"))
            .where(F.size("issues") > 0))


def reconciliation_from(current: DataFrame, lines_clean: DataFrame, payments: DataFrame) -> DataFrame:
    """Expected vs captured and refunded amounts per purchase."""
    totals = line_totals(lines_clean).select("purchase_id", "goods_amount")
    pay = payments.groupBy("purchase_id").agg(
        F.sum(F.when(F.col("status") == "captured", F.col("amount"))).alias("captured"),
        F.sum(F.when(F.col("status") == "refunded", F.col("amount"))).alias("refunded"),
        F.count(F.when(F.col("status") == "failed", 1)).cast("int").alias("n_failed"),
        F.count(F.when(F.col("status") == "captured", 1)).alias("n_captured"))
    state = current.select("purchase_id", F.col("status").alias("current_status"), "shipping_fee",
                           F.lit(True).alias("__known"))
    joined = (state.join(totals, "purchase_id", "left")
              .join(pay.withColumn("__paid", F.lit(True)), "purchase_id", "full_outer"))
    keep = F.col("current_status").isin(COMPLETED_STATUSES) | F.col("__paid").isNotNull()
    expected = F.when(F.col("__known"), (F.coalesce("goods_amount", F.lit(0)) + F.col("shipping_fee")))
    captured = F.coalesce("captured", F.lit(0)).cast("decimal(14,2)")
    status = (F.when(F.col("__known").isNull(), "orphan_payment")
              .when(F.coalesce("n_captured", F.lit(0)) == 0, "unpaid")
              .when(captured == expected.cast("decimal(14,2)"), "match")
              .otherwise("mismatch"))
    return joined.where(keep).select(
        "purchase_id", "current_status", expected.cast("decimal(14,2)").alias("expected_amount"),
        captured.alias("captured_amount"),
        (-F.coalesce("refunded", F.lit(0))).cast("decimal(14,2)").alias("refunded_amount"),
        F.coalesce("n_failed", F.lit(0)).cast("int").alias("n_failed"),
        status.alias("recon_status"))


# ---------------------------------------------------------------- jobs over a table folder

def sales_inputs(t: ShopTables) -> dict:
    """Current state, clean lines and daily rates: the inputs of the fact table."""
    purchases = t.purchases
    return {
        "current": current_state_from(purchases),
        "lines": lines_clean_from(t.purchase_lines, t.products, purchases),
        "rates": daily_rates(t.currency_rates),
    }


def facts_of(t: ShopTables) -> DataFrame:
    i = sales_inputs(t)
    return facts_from(i["current"], i["lines"], i["rates"])


def daily_usd_rates(spark: SparkSession, base: str) -> DataFrame:
    """Daily USD rate per currency for every calendar day, last fixing carried over gaps."""
    return daily_rates(ShopTables(spark, base).currency_rates)


def purchase_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Merge the status feed into a table of every purchase's latest state, and return the table."""
    from ..streaming import jobs  # which imports this module

    work = scratch_path(spark, "purchase-state")
    jobs.purchase_batch_merger(work, with_hourly=False)(ShopTables(spark, base).purchases, 0)
    return jobs.read_purchase_state(spark, work)


def purchase_status_history(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated status changes per purchase with time spent in the previous status."""
    return status_history_from(ShopTables(spark, base).purchases)


def purchase_lines_clean(spark: SparkSession, base: str) -> DataFrame:
    """Write distinct purchase lines with amounts, those that fail a check to quarantine, and return both tables."""
    t, path = ShopTables(spark, base), scratch_path(spark, "purchase-lines")
    lines = lines_clean_from(t.purchase_lines, t.products, t.purchases)
    write_lines(lines, f"{path}/clean", f"{path}/quarantine")
    return spark.read.schema(lines.schema).parquet(f"{path}/clean", f"{path}/quarantine")


def purchase_facts(spark: SparkSession, base: str) -> DataFrame:
    """Write one fact row per purchase with status, line totals, fee and USD value, by month, and return the table."""
    facts, path = facts_of(ShopTables(spark, base)), scratch_path(spark, "sales-facts")
    write_facts(facts, path)
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def purchase_lifecycle_check(spark: SparkSession, base: str) -> DataFrame:
    """Purchases whose status history breaks placed -> paid -> shipped or conflicts."""
    return lifecycle_check_from(status_history_from(ShopTables(spark, base).purchases))


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What each purchase should cost against what was captured and refunded."""
    t = ShopTables(spark, base)
    purchases = t.purchases
    return reconciliation_from(current_state_from(purchases),
                               lines_clean_from(t.purchase_lines, t.products, purchases), t.payments)


# ---------------------------------------------------------------- writers

def write_facts(facts: DataFrame, path: str) -> None:
    """Write the fact table partitioned by placed month; re-writing a month replaces it.

    Rows are rebalanced by month first (large months split into advisory-size
    tasks), so each task writes into few month folders.
    """
    (facts.withColumn("placed_month", F.trunc("placed_date", "month")).hint("rebalance", "placed_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("placed_month").parquet(path))


def write_lines(lines_clean: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Valid lines to the clean table, failing lines (with their flags) to quarantine."""
    lines_clean.where("is_valid").write.mode("overwrite").parquet(clean_path)
    lines_clean.where("NOT is_valid").write.mode("overwrite").parquet(quarantine_path)
