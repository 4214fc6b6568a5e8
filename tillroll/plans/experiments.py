"""A/B experiment read-outs over assignments and completed purchases.

Assignments are cleaned to one row per (experiment, shopper); shoppers who
were assigned to both variants are flagged and left out of outcome
comparisons. A shopper's outcome window is the 14 days from assignment.
Test statistics are computed in Spark on the per-experiment aggregates; only
the final tail probabilities (normal, Student t, chi-square) call small
Arrow-batched Python helpers, on one row per experiment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import chi2_1df_p, normal_p_two_sided, student_t_p_two_sided
from ..functions.text import norm_lower, norm_upper
from ..operators.calendar import explode_days, utc_date
from ..operators.latest import latest_by
from ..sources import ShopTables
from . import purchases as P

WINDOW_DAYS = 14
Z_95 = 1.959964
LAST_DAY = dt.date(2025, 6, 30)
CONTROL, TREATMENT = "control", "treatment"


def assignments_clean_from(assignments: DataFrame) -> DataFrame:
    a = assignments.withColumn("variant", norm_lower("variant"))
    return latest_by(
        a, ["experiment_key", "shopper_id"], ["assigned_at", "assignment_id"], ["variant", "assigned_at"],
        extra_aggs=[F.count(F.lit(1)).cast("int").alias("n_assignments"),
                    (F.count_distinct("variant") > 1).alias("switched")], earliest=True)


def stable(assignments_clean: DataFrame) -> DataFrame:
    return assignments_clean.where(~F.col("switched"))


def window_purchases(assigned: DataFrame, facts: DataFrame, completed_only: bool = True) -> DataFrame:
    """Purchases of each assigned shopper placed within [assigned_at, assigned_at + 14 days)."""
    f = facts.where("is_completed") if completed_only else facts
    f = f.where(F.col("shopper_id").isNotNull()).select(
        "shopper_id", "purchase_id", "placed_at", "status", "is_completed", "goods_usd", "total_usd")
    end = F.col("assigned_at") + F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")
    return (assigned.select("experiment_key", "shopper_id", "variant", "assigned_at")
            .join(f, "shopper_id")
            .where((F.col("placed_at") >= F.col("assigned_at")) & (F.col("placed_at") < end)))


def outcomes(assigned: DataFrame, facts: DataFrame) -> DataFrame:
    """Per assigned shopper: converted flag, first qualifying purchase time and revenue (0 if none)."""
    per = window_purchases(assigned, facts).groupBy("experiment_key", "shopper_id").agg(
        F.min("placed_at").alias("first_purchase_at"), F.sum("goods_usd").alias("revenue"))
    return (assigned.join(per, ["experiment_key", "shopper_id"], "left")
            .withColumn("converted", F.col("first_purchase_at").isNotNull())
            .withColumn("revenue", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))))


def _by_variant(df: DataFrame, aggs: dict) -> DataFrame:
    """One row per experiment with each aggregate split into control (_c) and treatment (_t)."""
    cols = []
    for name, expr_fn in aggs.items():
        for v, suffix in ((CONTROL, "c"), (TREATMENT, "t")):
            cols.append(expr_fn(F.col("variant") == v).alias(f"{name}_{suffix}"))
    return df.groupBy("experiment_key").agg(*cols)


def conversion_test_from(assignments_clean: DataFrame, facts: DataFrame) -> DataFrame:
    o = outcomes(stable(assignments_clean), facts)
    g = _by_variant(o, {"n": lambda c: F.count(F.when(c, 1)),
                        "x": lambda c: F.count(F.when(c & F.col("converted"), 1))})
    p_c = F.try_divide(F.col("x_c"), F.col("n_c"))
    p_t = F.try_divide(F.col("x_t"), F.col("n_t"))
    g = g.withColumn("p_c", p_c).withColumn("p_t", p_t).withColumn("diff", F.col("p_t") - F.col("p_c"))
    se = F.sqrt(F.try_divide(F.col("p_c") * (1 - F.col("p_c")), F.col("n_c"))
                + F.try_divide(F.col("p_t") * (1 - F.col("p_t")), F.col("n_t")))
    pooled = F.try_divide(F.col("x_c") + F.col("x_t"), F.col("n_c") + F.col("n_t"))
    denom = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("n_c")) + F.try_divide(F.lit(1.0), F.col("n_t"))))
    z = F.when(denom > 0, F.col("diff") / denom)
    g = g.withColumn("ci_low", F.col("diff") - Z_95 * se).withColumn("ci_high", F.col("diff") + Z_95 * se) \
         .withColumn("z", z)
    return g.select("experiment_key", "n_c", "n_t", "x_c", "x_t", "p_c", "p_t", "diff", "ci_low", "ci_high", "z",
                    normal_p_two_sided(F.col("z")).alias("p_value"))


def revenue_test_from(assignments_clean: DataFrame, facts: DataFrame) -> DataFrame:
    o = outcomes(stable(assignments_clean), facts)
    g = _by_variant(o, {"n": lambda c: F.count(F.when(c, 1)),
                        "mean": lambda c: F.avg(F.when(c, F.col("revenue"))),
                        "sd": lambda c: F.stddev_samp(F.when(c, F.col("revenue")))})
    vc = F.try_divide(F.col("sd_c") * F.col("sd_c"), F.col("n_c"))
    vt = F.try_divide(F.col("sd_t") * F.col("sd_t"), F.col("n_t"))
    denom = F.sqrt(vc + vt)
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & (denom > 0)
    diff = F.col("mean_t") - F.col("mean_c")
    t = F.when(ok, diff / denom)
    df_ = F.when(ok, (vc + vt) * (vc + vt) / (vc * vc / (F.col("n_c") - 1) + vt * vt / (F.col("n_t") - 1)))
    g = g.select("experiment_key", "n_c", "n_t", "mean_c", "mean_t", "sd_c", "sd_t", diff.alias("diff"),
                 t.alias("t"), df_.alias("df"))
    return g.withColumn("p_value", student_t_p_two_sided(F.col("t"), F.col("df")))


def sample_ratio_check_from(assignments_clean: DataFrame) -> DataFrame:
    a = assignments_clean.where(F.col("variant").isin(CONTROL, TREATMENT))
    g = a.groupBy("experiment_key").agg(
        F.count(F.when(F.col("variant") == CONTROL, 1)).alias("n_c"),
        F.count(F.when(F.col("variant") == TREATMENT, 1)).alias("n_t"),
        F.count(F.when(F.col("switched"), 1)).alias("n_switched"))
    e = (F.col("n_c") + F.col("n_t")) / 2.0
    chi2 = ((F.col("n_c") - e) ** 2 + (F.col("n_t") - e) ** 2) / e
    g = g.withColumn("chi2", chi2).withColumn("p_value", chi2_1df_p(F.col("chi2")))
    return g.withColumn("srm", F.col("p_value") < 0.001)


def daily_cumulative_from(assignments_clean: DataFrame, facts: DataFrame, last_day=LAST_DAY) -> DataFrame:
    o = outcomes(stable(assignments_clean), facts)
    assigned = o.groupBy("experiment_key", "variant", utc_date("assigned_at").alias("day")).agg(
        F.count(F.lit(1)).alias("a"))
    converted = o.where("converted").groupBy("experiment_key", "variant",
                                             utc_date("first_purchase_at").alias("day")).agg(
        F.count(F.lit(1)).alias("c"))
    starts = o.groupBy("experiment_key").agg(F.min(utc_date("assigned_at")).alias("d0"))
    variants = o.select("experiment_key", "variant").distinct()
    grid = explode_days(variants.join(starts, "experiment_key").withColumn("d1", F.lit(last_day))
                        .where(F.col("d0") <= F.col("d1")), "d0", "d1", "day") \
        .select("experiment_key", "variant", "day")
    daily = (grid.join(assigned, ["experiment_key", "variant", "day"], "left")
             .join(converted, ["experiment_key", "variant", "day"], "left"))
    w = Window.partitionBy("experiment_key", "variant").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = daily.select("experiment_key", "variant", "day",
                       F.sum(F.coalesce("a", F.lit(0))).over(w).cast("bigint").alias("cum_assigned"),
                       F.sum(F.coalesce("c", F.lit(0))).over(w).cast("bigint").alias("cum_converted"))
    return out.withColumn("cum_rate", F.when(F.col("cum_assigned") > 0,
                                             F.col("cum_converted") / F.col("cum_assigned")))


def guardrails_from(assignments_clean: DataFrame, facts: DataFrame, payments: DataFrame) -> DataFrame:
    refunded = payments.where(F.col("status") == "refunded").select("purchase_id").distinct() \
        .withColumn("__refunded", F.lit(True))
    p = window_purchases(stable(assignments_clean), facts, completed_only=False) \
        .join(refunded, "purchase_id", "left")
    n = F.count(F.lit(1))
    n_done = F.count(F.when(F.col("is_completed"), 1))
    variants = stable(assignments_clean).select("experiment_key", "variant").distinct()
    agg = p.groupBy("experiment_key", "variant").agg(
        n.alias("n_purchases"),
        (F.count(F.when(F.col("status") == "cancelled", 1)) / n).alias("cancel_rate"),
        F.try_divide(F.count(F.when(F.col("is_completed") & F.col("__refunded").isNotNull(), 1)), n_done)
        .alias("refund_rate"),
        F.avg(F.when(F.col("is_completed"), F.col("total_usd").cast("double"))).alias("aov_usd"))
    return variants.join(agg, ["experiment_key", "variant"], "left").select(
        "experiment_key", "variant", F.coalesce("n_purchases", F.lit(0)).cast("bigint").alias("n_purchases"),
        "cancel_rate", "refund_rate", "aov_usd")


def segment_breakdown_from(assignments_clean: DataFrame, facts: DataFrame, shoppers: DataFrame) -> DataFrame:
    o = outcomes(stable(assignments_clean), facts)
    s = shoppers.select("shopper_id", F.col("segment").alias("__seg"), norm_upper("country_code").alias("__cc"))
    j = o.join(s, "shopper_id", "left").select(
        "experiment_key", F.coalesce("__seg", F.lit("unknown")).alias("segment"),
        F.coalesce("__cc", F.lit("unknown")).alias("country_code"), "variant", "converted")
    n = F.count(F.lit(1))
    x = F.count(F.when(F.col("converted"), 1))
    return j.groupBy("experiment_key", "segment", "country_code", "variant").agg(
        n.alias("n_assigned"), x.alias("n_converted"), (x / n).alias("rate"))


# Cumulative Poisson(1) probabilities P(K <= k), k = 0..7: thresholds for drawing
# resampling weights from a uniform number.
POISSON1_CDF = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
                0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999898508030975]


def bootstrap_interval_from(assignments_clean: DataFrame, facts: DataFrame, n_boot: int = 200,
                            seed: int = 17, level: float = 0.95) -> DataFrame:
    """Poisson bootstrap of the mean-revenue difference (treatment - control) per experiment.

    Each replicate reweights every shopper by an independent Poisson(1) draw
    derived from a hash of (seed, replicate, experiment, shopper), so the
    replicates are computed in one distributed aggregation and are
    reproducible. Returns the observed difference and the percentile interval.
    """
    o = outcomes(stable(assignments_clean), facts).where(F.col("variant").isin(CONTROL, TREATMENT))
    reps = o.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))))
    u = (F.abs(F.xxhash64(F.lit(seed), "b", "experiment_key", "shopper_id")) % F.lit(1 << 52)) / F.lit(float(1 << 52))
    weight = sum(F.when(u > F.lit(c), 1).otherwise(0) for c in POISSON1_CDF)
    reps = reps.withColumn("w", weight)
    per = reps.groupBy("experiment_key", "b").agg(
        *[F.sum(F.when(F.col("variant") == v, F.col("w") * F.col("revenue"))).alias(f"s_{v}") for v in (CONTROL, TREATMENT)],
        *[F.sum(F.when(F.col("variant") == v, F.col("w"))).alias(f"w_{v}") for v in (CONTROL, TREATMENT)])
    diffs = per.select("experiment_key", (F.try_divide(F.col(f"s_{TREATMENT}"), F.col(f"w_{TREATMENT}"))
                                          - F.try_divide(F.col(f"s_{CONTROL}"), F.col(f"w_{CONTROL}"))).alias("d"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    interval = diffs.groupBy("experiment_key").agg(
        F.percentile("d", lo).alias("ci_low"), F.percentile("d", hi).alias("ci_high"),
        F.count("d").alias("n_boot"))
    observed = o.groupBy("experiment_key").agg(
        F.count(F.when(F.col("variant") == CONTROL, 1)).alias("n_c"),
        F.count(F.when(F.col("variant") == TREATMENT, 1)).alias("n_t"),
        (F.avg(F.when(F.col("variant") == TREATMENT, F.col("revenue")))
         - F.avg(F.when(F.col("variant") == CONTROL, F.col("revenue")))).alias("diff"))
    return observed.join(interval, "experiment_key").select(
        "experiment_key", "n_c", "n_t", "diff", "ci_low", "ci_high", "n_boot")


# ---------------------------------------------------------------- jobs over a table folder

def _inputs(spark: SparkSession, base: str):
    t = ShopTables(spark, base)
    return t, assignments_clean_from(t.ab_assignments), P.facts_of(t)


def ab_assignments_clean(spark: SparkSession, base: str) -> DataFrame:
    """One assignment per shopper and experiment, flagging shoppers who switched variant."""
    return assignments_clean_from(ShopTables(spark, base).ab_assignments)


def ab_conversion_test(spark: SparkSession, base: str) -> DataFrame:
    """Conversion per variant, difference, 95% interval and two-sided z-test."""
    _, a, f = _inputs(spark, base)
    return conversion_test_from(a, f)


def ab_revenue_test(spark: SparkSession, base: str) -> DataFrame:
    """Mean revenue per assigned shopper by variant with Welch's t-test."""
    _, a, f = _inputs(spark, base)
    return revenue_test_from(a, f)


def ab_sample_ratio_check(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test that each experiment split shoppers evenly."""
    return sample_ratio_check_from(assignments_clean_from(ShopTables(spark, base).ab_assignments))


def ab_daily_cumulative(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative assigned shoppers, converters and conversion by day and variant."""
    _, a, f = _inputs(spark, base)
    return daily_cumulative_from(a, f)


def ab_guardrails(spark: SparkSession, base: str) -> DataFrame:
    """Cancellation, refund and order value per experiment variant."""
    t, a, f = _inputs(spark, base)
    return guardrails_from(a, f, t.payments)


def ab_segment_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Conversion by variant within each shopper segment and country."""
    t, a, f = _inputs(spark, base)
    return segment_breakdown_from(a, f, t.shoppers)


def ab_bootstrap_interval(spark: SparkSession, base: str) -> DataFrame:
    """Bootstrap confidence interval of the revenue difference between variants."""
    _, a, f = _inputs(spark, base)
    return bootstrap_interval_from(a, f)
