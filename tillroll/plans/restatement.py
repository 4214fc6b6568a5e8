"""How each day's reported revenue changed as late purchase statuses arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import ShopTables
from .purchases import COMPLETED_STATUSES, facts_of

#: Days after the day itself at whose end a report is drawn up.
REPORT_DAYS = (0, 1, 3, 7)


def restatement_from(purchases: DataFrame, facts: DataFrame) -> DataFrame:
    """Revenue per day as reported after ``REPORT_DAYS`` and as known in the end.

    One aggregation finds each purchase's latest status among the rows known to
    every report, so the feed is read and shuffled once, however many there are.
    Copies change no maximum.
    """
    valued = facts.select("purchase_id", "placed_date", "goods_usd")
    # The greatest (updated_at, ingested_at, status) decides, as in the current state.
    version = F.struct("updated_at", "ingested_at", "status")
    rows = purchases.join(valued.select("purchase_id", "placed_date"), "purchase_id").select(
        "purchase_id", version.alias("version"), F.datediff(F.to_date("ingested_at"), "placed_date").alias("known_after"))
    latest = rows.groupBy("purchase_id").agg(
        F.max("version").alias("final"), *(F.max(F.when(F.col("known_after") <= k, F.col("version"))).alias(f"after_{k}") for k in REPORT_DAYS))

    def counts(name: str):
        return F.coalesce(F.col(f"{name}.status").isin(COMPLETED_STATUSES), F.lit(False))

    reports = F.array(*(F.struct(F.lit(k).alias("days_after"), counts(f"after_{k}").alias("then")) for k in REPORT_DAYS))
    judged = latest.select("purchase_id", counts("final").alias("now"), F.inline(reports)).join(valued, "purchase_id")

    def revenue(counted: str):
        return F.coalesce(F.sum(F.when(F.col(counted), F.col("goods_usd"))), F.lit(0)).cast("decimal(28,2)")

    return judged.groupBy("placed_date", "days_after").agg(
        revenue("then").alias("known_usd"), revenue("now").alias("final_usd"), F.count_if(F.col("then") != F.col("now")).alias("n_changed"))


def revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Each day's revenue as known 0, 1, 3 and 7 days later, against the final figure."""
    t = ShopTables(spark, base)
    return restatement_from(t.purchases, facts_of(t))
