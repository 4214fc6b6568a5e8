"""Sales marts over the purchase fact table.

All marts start from completed purchases of the fact table (current status
paid or shipped) and use ``goods_usd`` as revenue. Aggregations are keyed
group-bys with map-side partial aggregation; calendar gaps are filled from
spines whose size is the number of days or months, never the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import cents, zero
from ..operators.calendar import explode_days, explode_months, month_start, months_between_starts, utc_date, week_monday
from ..operators.quantiles import ceil_rank, count_strictly_less, join_null_safe, medians, values_at_ranks
from ..operators.rates import daily_rates, with_usd_rate
from ..operators.scans import last_marker_before, time_chunk
from ..session import checkpoint_root
from ..sources import ShopTables
from . import purchases as P

CHANNELS = ["web", "app", "marketplace", "phone"]
LAST_MONTH = dt.date(2025, 6, 1)
RFM_AS_OF = dt.date(2025, 7, 1)
SIGNUP_FROM = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def completed(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("is_completed"))


def dsum(col: str) -> F.Column:
    """Sum of a cents column as decimal(28,2)."""
    return F.sum(col).cast("decimal(28,2)")


def with_segment(facts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Snapshot segment of the buyer: 'guest' without shopper, 'unknown' when absent."""
    seg = shoppers.select("shopper_id", F.col("segment").alias("__seg"), F.lit(True).alias("__known"))
    joined = facts.join(seg, "shopper_id", "left")
    segment = (F.when(F.col("shopper_id").isNull(), "guest")
               .when(F.col("__known").isNull(), "unknown")
               .otherwise(F.col("__seg")))
    return joined.withColumn("segment", segment).drop("__seg", "__known")


# ---------------------------------------------------------------- builders

def daily_revenue_from(facts: DataFrame) -> DataFrame:
    return (completed(facts).groupBy("placed_date", "channel")
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.count_distinct("shopper_id").alias("n_buyers"),
                 dsum("goods_usd").alias("revenue_usd"),
                 (F.sum("total_usd").cast("double") / F.count(F.lit(1))).alias("avg_order_usd")))


def channel_month_pivot_from(facts: DataFrame) -> DataFrame:
    c = completed(facts).withColumn("month", month_start("placed_at"))
    per_channel = [F.coalesce(F.sum(F.when(F.col("channel") == ch, F.col("goods_usd"))), zero()).cast("decimal(28,2)")
                   .alias(ch) for ch in CHANNELS]
    return c.groupBy("month").agg(*per_channel, dsum("goods_usd").alias("total"))


def monthly_segment_trend_from(facts: DataFrame, shoppers: DataFrame, last_month=LAST_MONTH) -> DataFrame:
    c = with_segment(completed(facts), shoppers).withColumn("month", month_start("placed_at"))
    monthly = c.groupBy("segment", "month").agg(F.sum("goods_usd").alias("rev"))
    spans = (monthly.groupBy("segment").agg(F.min("month").alias("first_month"))
             .withColumn("last_month", F.lit(last_month))
             .where(F.col("first_month") <= F.col("last_month")))
    grid = explode_months(spans, "first_month", "last_month", "month").select("segment", "month")
    filled = grid.join(monthly, ["segment", "month"], "left").withColumn(
        "revenue_usd", F.coalesce("rev", zero()).cast("decimal(28,2)"))
    w = Window.partitionBy("segment").orderBy("month")
    return filled.select(
        "segment", "month", "revenue_usd",
        F.sum("revenue_usd").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(28,2)").alias("running_usd"),
        (F.col("revenue_usd") - F.lag("revenue_usd").over(w)).cast("decimal(28,2)").alias("change_usd"))


def _cohort_activity(facts: DataFrame, last_month) -> tuple[DataFrame, DataFrame]:
    """(shopper, cohort_month, month_offset, goods_usd) rows and cohort sizes."""
    c = completed(facts).where(F.col("shopper_id").isNotNull()).withColumn("month", month_start("placed_at"))
    first = c.groupBy("shopper_id").agg(F.min("month").alias("cohort_month"))
    act = (c.join(first, "shopper_id")
           .withColumn("month_offset", months_between_starts(F.col("month"), F.col("cohort_month")))
           .where(F.col("month") <= F.lit(last_month)))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return act, sizes


def _cohort_grid(sizes: DataFrame, last_month) -> DataFrame:
    span = months_between_starts(F.lit(last_month), F.col("cohort_month"))
    return (sizes.where(span >= 0)
            .withColumn("month_offset", F.explode(F.sequence(F.lit(0), span))))


def cohort_retention_from(facts: DataFrame, last_month=LAST_MONTH) -> DataFrame:
    act, sizes = _cohort_activity(facts, last_month)
    active = act.groupBy("cohort_month", "month_offset").agg(F.count_distinct("shopper_id").alias("n_active"))
    grid = _cohort_grid(sizes, last_month)
    out = grid.join(active, ["cohort_month", "month_offset"], "left")
    n_active = F.coalesce("n_active", F.lit(0)).cast("bigint")
    return out.select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"), "cohort_size",
                      n_active.alias("n_active"), (n_active / F.col("cohort_size")).alias("retention"))


def cohort_ltv_from(facts: DataFrame, last_month=LAST_MONTH) -> DataFrame:
    act, sizes = _cohort_activity(facts, last_month)
    rev = act.groupBy("cohort_month", "month_offset").agg(F.sum("goods_usd").alias("rev"))
    grid = _cohort_grid(sizes, last_month)
    out = grid.join(rev, ["cohort_month", "month_offset"], "left").withColumn(
        "revenue_usd", F.coalesce("rev", zero()).cast("decimal(28,2)"))
    w = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("revenue_usd").over(w).cast("decimal(28,2)")
    return (out.select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"), "cohort_size",
                       "revenue_usd", cum.alias("cum_revenue_usd"))
            .withColumn("ltv_usd", F.col("cum_revenue_usd").cast("double") / F.col("cohort_size")))


def order_value_by_segment_from(facts: DataFrame, shoppers: DataFrame) -> DataFrame:
    c = with_segment(completed(facts), shoppers)
    means = c.groupBy("segment").agg(F.count(F.lit(1)).alias("n_purchases"),
                                     (F.sum("total_usd").cast("double") / F.count(F.lit(1))).alias("mean_usd"))
    q = medians(c, ["segment"], "total_usd", out="median_usd", extra={"p90": ceil_rank(9)})
    return means.join(q, "segment").select(
        "segment", "n_purchases", "mean_usd", "median_usd", F.col("p90").cast("double").alias("p90_usd"))


def coupon_performance_from(facts: DataFrame, current: DataFrame) -> DataFrame:
    coupons = current.select("purchase_id", F.coalesce("coupon_code", F.lit("NONE")).alias("coupon"))
    f = facts.join(coupons, "purchase_id")
    n = F.count(F.lit(1))
    n_cancelled = F.count(F.when(F.col("status") == "cancelled", 1))
    return f.groupBy("coupon").agg(
        n.alias("n_purchases"), F.count(F.when(F.col("is_completed"), 1)).alias("n_completed"),
        n_cancelled.alias("n_cancelled"), (n_cancelled / n).alias("cancel_share"),
        F.coalesce(F.sum(F.when(F.col("is_completed"), F.col("goods_usd"))), zero()).cast("decimal(28,2)")
        .alias("revenue_usd"))


def refund_rate_by_channel_from(facts: DataFrame, payments: DataFrame) -> DataFrame:
    refunds = (payments.where(F.col("status") == "refunded").groupBy("purchase_id")
               .agg(F.sum("amount").alias("refund_amount")))
    c = completed(facts).join(refunds, "purchase_id", "left")
    n = F.count(F.lit(1))
    n_ref = F.count(F.col("refund_amount"))
    return c.groupBy("channel").agg(
        n.alias("n_completed"), n_ref.alias("n_refunded"), (n_ref / n).alias("refund_rate"),
        F.coalesce(cents(F.sum(-F.col("refund_amount") * F.col("usd_rate")), 28), zero()).alias("refunded_usd"))


def guest_vs_member_sales_from(facts: DataFrame, current: DataFrame) -> DataFrame:
    ship = current.select("purchase_id", F.coalesce(F.upper("ship_country"), F.lit("none")).alias("ship_country"))
    c = (completed(facts).join(ship, "purchase_id")
         .withColumn("buyer_type", F.when(F.col("shopper_id").isNull(), "guest").otherwise("member")))
    n = F.count(F.lit(1))
    return c.groupBy("ship_country", "buyer_type").agg(
        n.alias("n_purchases"), dsum("goods_usd").alias("revenue_usd"),
        (F.sum("n_units").cast("double") / n).alias("avg_basket_units"))


def payment_method_mix_from(payments: DataFrame, rates_daily: DataFrame) -> DataFrame:
    cap = payments.where(F.col("status") == "captured").withColumn("paid_date", utc_date("paid_at"))
    rated = with_usd_rate(cap, "currency", "paid_date", rates_daily, out="rate").withColumn(
        "month", F.trunc("paid_date", "month"))
    per = rated.groupBy("month", "method").agg(
        F.count(F.lit(1)).alias("n_payments"), cents(F.sum(F.col("amount") * F.col("rate")), 28).alias("amount_usd"))
    w = Window.partitionBy("month")
    return per.withColumn("share", F.col("n_payments") / F.sum("n_payments").over(w))


def payment_failure_report_from(payments: DataFrame) -> DataFrame:
    """Per UTC month of ``paid_at`` and payment method: attempts, failures and failures later recovered.

    Attempts are captured and failed payments (refunds are not attempts); exact
    repeated rows count once. A failed attempt is recovered when its purchase
    has a captured payment at or after it, by any method: that holds exactly
    when the purchase's last capture is not earlier, so each failure meets
    one row per purchase instead of every other attempt of the purchase.
    """
    attempts = payments.where(F.col("status").isin("captured", "failed")).distinct()
    last_capture = attempts.where(F.col("status") == "captured").groupBy("purchase_id").agg(
        F.max("paid_at").alias("__last_cap"))
    failed = F.col("status") == "failed"
    rows = (attempts.join(last_capture, "purchase_id", "left")
            .select(F.trunc(utc_date("paid_at"), "month").alias("month"), "method", failed.alias("__failed"),
                    (failed & F.coalesce(F.col("__last_cap") >= F.col("paid_at"), F.lit(False))).alias("__rec")))
    n_failed = F.count(F.when(F.col("__failed"), 1))
    n_rec = F.count(F.when(F.col("__rec"), 1))
    return rows.groupBy("month", "method").agg(
        F.count(F.lit(1)).alias("n_attempts"), n_failed.alias("n_failed"),
        (n_failed / F.count(F.lit(1))).alias("failure_rate"), n_rec.alias("n_recovered"),
        F.when(n_failed > 0, n_rec / n_failed).alias("recovery_rate"))


def _paid_and_shipped(history: DataFrame) -> DataFrame:
    """Per purchase: its earliest paid and earliest shipped instants (null when never reached)."""
    return history.groupBy("purchase_id").agg(
        F.min(F.when(F.col("status") == "paid", F.col("updated_at"))).alias("paid_at"),
        F.min(F.when(F.col("status") == "shipped", F.col("updated_at"))).alias("shipped_at"))


def _lead_hours() -> F.Column:
    return (F.unix_micros("shipped_at") - F.unix_micros("paid_at")) / F.lit(3.6e9)


def _ship_groups(current: DataFrame) -> DataFrame:
    return current.select("purchase_id", "channel", F.coalesce("ship_country", F.lit("none")).alias("ship_country"))


def fulfilment_lead_time_from(history: DataFrame, current: DataFrame) -> DataFrame:
    firsts = _paid_and_shipped(history)
    lead = (firsts.where(F.col("paid_at").isNotNull() & F.col("shipped_at").isNotNull())
            .withColumn("lead_h", _lead_hours()))
    rows = lead.join(_ship_groups(current), "purchase_id")
    keys = ["channel", "ship_country"]
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_purchases"), F.avg("lead_h").alias("mean_h"),
                                    F.max("lead_h").alias("max_h"))
    med = medians(rows, keys, "lead_h", out="median_h").drop("n")
    return stats.join(med, keys).select(*keys, "n_purchases", "mean_h", "median_h", "max_h")


SLA_HOURS = (24, 48)


def fulfilment_sla_from(history: DataFrame, current: DataFrame) -> DataFrame:
    """Per channel and ship country: paid purchases, the share shipped within 24 and 48 hours, slowest decile.

    Every paid purchase counts in the shares' denominator; one not shipped (yet)
    is outside both limits. Hours run from the earliest paid to the earliest
    shipped status; shipping recorded before payment counts as within limits.
    ``p90_h`` is the nearest-rank 90th percentile of shipped purchases' hours
    (the smallest value with at least nine tenths at or below it), so a tenth
    of shipped purchases took ``p90_h`` hours or longer.
    """
    firsts = _paid_and_shipped(history).where(F.col("paid_at").isNotNull())
    rows = (firsts.withColumn("lead_h", F.when(F.col("shipped_at").isNotNull(), _lead_hours()))
            .join(_ship_groups(current), "purchase_id"))
    keys = ["channel", "ship_country"]
    paid = F.count(F.lit(1))
    shares = [(F.count(F.when(F.col("lead_h") <= h, 1)) / paid).alias(f"share_{h}h") for h in SLA_HOURS]
    stats = rows.groupBy(*keys).agg(paid.alias("n_paid"), F.count("lead_h").alias("n_shipped"), *shares,
                                    F.max("lead_h").alias("worst_h"))
    slow = values_at_ranks(rows, keys, "lead_h", {"p90_h": ceil_rank(9)}).drop("n")
    return (join_null_safe(stats, slow, keys, "left")
            .select(*keys, "n_paid", "n_shipped", *[f"share_{h}h" for h in SLA_HOURS], "p90_h", "worst_h"))


def revenue_anomalies_from(daily: DataFrame) -> DataFrame:
    per_day = daily.groupBy("placed_date").agg(F.sum("revenue_usd").alias("rev"))
    span = per_day.agg(F.min("placed_date").alias("d0"), F.max("placed_date").alias("d1"))
    days = explode_days(span, "d0", "d1", "day").select("day")
    series = days.join(per_day.withColumnRenamed("placed_date", "day"), "day", "left").select(
        "day", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("revenue_usd"))
    # One row per calendar day: the ordered pass covers the span of days, not purchases.
    w = Window.orderBy("day")
    prev = w.rowsBetween(-28, -1)
    out = series.select(
        "day", "revenue_usd", F.row_number().over(w).alias("__i"),
        F.avg("revenue_usd").over(prev).alias("mean_28"),
        F.stddev_samp("revenue_usd").over(prev).alias("sd_28"))
    z = F.when(F.col("sd_28") != 0, (F.col("revenue_usd") - F.col("mean_28")) / F.col("sd_28"))
    return (out.where(F.col("__i") > 28)
            .select("day", "revenue_usd", "mean_28", "sd_28", z.alias("z"))
            .withColumn("is_anomaly", F.coalesce(F.abs("z") > 3, F.lit(False))))


def rfm_from(facts: DataFrame, as_of=RFM_AS_OF) -> DataFrame:
    c = completed(facts).where(F.col("shopper_id").isNotNull())
    base = c.groupBy("shopper_id").agg(
        F.datediff(F.lit(as_of), utc_date(F.max("placed_at"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), dsum("goods_usd").alias("monetary_usd"))
    # Read several times below (size checks, three rank lookups, the final join): materialize it once
    # in the shared checkpoint folder instead of re-running the fact pipeline for each read.
    checkpoint_root(facts.sparkSession)
    base = base.checkpoint(eager=True)
    # Worse recency is larger, worse frequency and monetary smaller.
    r = count_strictly_less(base.select((-F.col("recency_days")).alias("neg_r")), "neg_r", "s_r", total="__n")
    f = count_strictly_less(base.select("frequency"), "frequency", "s_f").drop("n_all")
    m = count_strictly_less(base.select("monetary_usd"), "monetary_usd", "s_m").drop("n_all")
    joined = (base.withColumn("neg_r", -F.col("recency_days"))
              .join(r, "neg_r").join(f, "frequency").join(m, "monetary_usd"))

    def score(s):
        return (F.floor(F.col(s) * 5 / F.col("__n")) + 1).cast("int")

    return joined.select(
        "shopper_id", "recency_days", "frequency", "monetary_usd",
        score("s_r").alias("r_score"), score("s_f").alias("f_score"), score("s_m").alias("m_score")
    ).withColumn("rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                      F.col("m_score").cast("string")))


def repeat_purchase_gap_from(facts: DataFrame, shoppers: DataFrame) -> DataFrame:
    c = completed(facts).where(F.col("shopper_id").isNotNull())
    c = with_segment(c, shoppers)
    # Previous purchase of the same shopper: a chunked scan, so one very active shopper spreads over tasks.
    prev = last_marker_before(c.select("shopper_id", "segment", "placed_at", "purchase_id"), "shopper_id",
                              [F.unix_micros("placed_at"), F.col("purchase_id")], time_chunk("placed_at", 86400),
                              F.lit(True), F.col("placed_at"), "prev_at")
    gaps = (prev.where(F.col("prev_at").isNotNull())
            .withColumn("gap_days", (F.unix_micros("placed_at") - F.unix_micros("prev_at")) / F.lit(86400e6)))
    per_shopper = c.groupBy("segment", "shopper_id").agg(F.count(F.lit(1)).alias("k"))
    share = per_shopper.groupBy("segment").agg(
        (F.count(F.when(F.col("k") >= 2, 1)) / F.count(F.lit(1))).alias("repeat_share"),
        F.count(F.when(F.col("k") >= 2, 1)).alias("n_shoppers"))
    stats = gaps.groupBy("segment").agg(F.count(F.lit(1)).alias("n_gaps"), F.avg("gap_days").alias("mean_days"))
    med = medians(gaps, ["segment"], "gap_days", out="median_days").drop("n")
    return (stats.join(med, "segment").join(share, "segment")
            .select("segment", "n_shoppers", "n_gaps", "mean_days", "median_days", "repeat_share"))


def time_to_first_purchase_from(shoppers: DataFrame, facts: DataFrame, since=SIGNUP_FROM) -> DataFrame:
    s = shoppers.where(F.col("signup_ts") >= F.lit(since)).select("shopper_id", "signup_ts")
    buys = completed(facts).where(F.col("shopper_id").isNotNull()).select(
        F.col("shopper_id").alias("__sid"), "placed_at")
    first = (s.join(buys, (F.col("shopper_id") == F.col("__sid")) & (F.col("placed_at") >= F.col("signup_ts")), "left")
             .groupBy("shopper_id", "signup_ts").agg(F.min("placed_at").alias("first_purchase_at")))
    days = (F.unix_micros("first_purchase_at") - F.unix_micros("signup_ts")) / F.lit(86400e6)
    return first.select(
        "shopper_id", week_monday("signup_ts").alias("signup_week"), "first_purchase_at",
        days.alias("days_to_first"), F.coalesce(days <= 7, F.lit(False)).alias("bought_7d"))


# ---------------------------------------------------------------- jobs over a table folder

def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue, orders and buyers per sales channel."""
    return daily_revenue_from(P.facts_of(ShopTables(spark, base)))


def channel_month_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue spread into one column per sales channel."""
    return channel_month_pivot_from(P.facts_of(ShopTables(spark, base)))


def monthly_segment_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue per shopper segment with running total and month-over-month change."""
    t = ShopTables(spark, base)
    return monthly_segment_trend_from(P.facts_of(t), t.shoppers)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each first-purchase month's shoppers who buy again in each later month."""
    return cohort_retention_from(P.facts_of(ShopTables(spark, base)))


def cohort_ltv(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative revenue per cohort shopper by months since first purchase."""
    return cohort_ltv_from(P.facts_of(ShopTables(spark, base)))


def order_value_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, median and 90th percentile of order value per shopper segment."""
    t = ShopTables(spark, base)
    return order_value_by_segment_from(P.facts_of(t), t.shoppers)


def coupon_performance(spark: SparkSession, base: str) -> DataFrame:
    """Orders, revenue and cancellation share per coupon code."""
    t = ShopTables(spark, base)
    i = P.sales_inputs(t)
    return coupon_performance_from(P.facts_from(i["current"], i["lines"], i["rates"]), i["current"])


def refund_rate_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Share of completed purchases refunded, and refunded USD, per channel."""
    t = ShopTables(spark, base)
    return refund_rate_by_channel_from(P.facts_of(t), t.payments)


def guest_vs_member_sales(spark: SparkSession, base: str) -> DataFrame:
    """Guest checkouts against member purchases per delivery country."""
    t = ShopTables(spark, base)
    i = P.sales_inputs(t)
    return guest_vs_member_sales_from(P.facts_from(i["current"], i["lines"], i["rates"]), i["current"])


def payment_method_mix(spark: SparkSession, base: str) -> DataFrame:
    """Monthly count, USD amount and share of captured payments per method."""
    t = ShopTables(spark, base)
    return payment_method_mix_from(t.payments, daily_rates(t.currency_rates))


def payment_failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly failure and recovery rates of payment attempts per method."""
    return payment_failure_report_from(ShopTables(spark, base).payments)


def fulfilment_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """Hours from payment to shipping per channel and ship country."""
    purchases = ShopTables(spark, base).purchases
    return fulfilment_lead_time_from(P.status_history_from(purchases), P.current_state_from(purchases))


def fulfilment_sla_report(spark: SparkSession, base: str) -> DataFrame:
    """Share of paid purchases shipped within 24 and 48 hours per channel and ship country, slowest decile."""
    purchases = ShopTables(spark, base).purchases
    return fulfilment_sla_from(P.status_history_from(purchases), P.current_state_from(purchases))


def revenue_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Days whose revenue departs strongly from the preceding four weeks."""
    return revenue_anomalies_from(daily_revenue(spark, base))


def shopper_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary value per buying shopper with quintile scores."""
    return rfm_from(P.facts_of(ShopTables(spark, base)))


def repeat_purchase_gap(spark: SparkSession, base: str) -> DataFrame:
    """Typical days between a shopper's consecutive purchases, per segment."""
    t = ShopTables(spark, base)
    return repeat_purchase_gap_from(P.facts_of(t), t.shoppers)


def time_to_first_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Days from sign-up to first completed purchase for shoppers who signed up in the data span."""
    t = ShopTables(spark, base)
    return time_to_first_purchase_from(t.shoppers, P.facts_of(t))
