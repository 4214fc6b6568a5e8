"""Payment reminders: the purchase and the payment stream, matched per purchase.

Both feeds run through one query as changes of a purchase. What a purchase has
come to is kept as an aggregate in the query's state: the latest status row, the
earliest cancellation and captured payment, and the failed attempts. Whichever
side comes first waits there for the other. Maxima, minima and sets don't depend
on order, and copies don't change them.

After each micro-batch the purchases that it touched are written to the reminder
table. It is partitioned by ranges of ids, which grow with time, so a batch
rewrites the few partitions of recent purchases. Settled purchases stay in the
table as closed, so a replayed batch leaves the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import scratch_path
from . import tables as TB
from .jobs import feed_glob, open_stream, run_available

#: Time to pay before a reminder is due.
GRACE = "INTERVAL 1 HOUR"
#: Purchase ids per partition of the reminder table.
IDS_PER_PART = 1_000_000
REMINDERS = ("purchase_id bigint, shopper_id bigint, placed_at timestamp, due_at timestamp, n_failed int, "
             "paid_late_at timestamp, is_open boolean, __part bigint")
OUTPUT = ["purchase_id", "shopper_id", "placed_at", "due_at", "n_failed", "paid_late_at"]


def purchase_progress(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase_id, what both feeds say about it so far; for streams and for tables."""
    latest = F.struct("updated_at", "ingested_at", "status", F.col("shopper_id"), F.col("placed_at"))
    changes = purchases.select(
        "purchase_id", latest.alias("latest"), F.when(F.col("status") == "cancelled", F.col("updated_at")).alias("cancelled_at"),
        F.lit(None).cast("timestamp").alias("captured_at"),
        F.lit(None).cast("struct<payment_id:bigint,paid_at:timestamp>").alias("failed"))
    attempts = payments.select(
        "purchase_id", F.lit(None).cast(changes.schema["latest"].dataType).alias("latest"),
        F.lit(None).cast("timestamp").alias("cancelled_at"),
        F.when(F.col("status") == "captured", F.col("paid_at")).alias("captured_at"),
        F.when(F.col("status") == "failed", F.struct("payment_id", "paid_at")).alias("failed"))
    return changes.union(attempts).groupBy("purchase_id").agg(
        F.max("latest").alias("latest"), F.min("cancelled_at").alias("cancelled_at"),
        F.min("captured_at").alias("captured_at"), F.collect_set("failed").alias("failed"))


def reminders_from(progress: DataFrame) -> DataFrame:
    """A row per purchase that was seen; ``is_open`` if nothing settled it by ``due_at``."""
    known = progress.where(F.col("latest").isNotNull()).select("*", (F.col("latest.placed_at") + F.expr(GRACE)).alias("due_at"))

    def by_then(at: str):
        return F.coalesce(F.col(at) <= F.col("due_at"), F.lit(False))

    early = F.filter("failed", lambda attempt: attempt["paid_at"] <= F.col("due_at"))
    return known.select(
        "purchase_id", "latest.shopper_id", "latest.placed_at", "due_at", F.size(early).alias("n_failed"),
        F.col("captured_at").alias("paid_late_at"), (~by_then("captured_at") & ~by_then("cancelled_at")).alias("is_open"),
        F.floor(F.col("purchase_id") / IDS_PER_PART).cast("bigint").alias(TB.PART))


def reminder_writer(work: str):
    """foreachBatch function that brings the reminder table up to the latest progress."""
    path = os.path.join(work, "reminders")

    def merge(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        if existing is None:
            return updates
        return existing.join(updates.select("purchase_id"), "purchase_id", "left_anti").unionByName(updates)

    def write_batch(progress: DataFrame, batch_id: int) -> None:
        # Reading the changed states once more would run the stateful aggregation again.
        staged = os.path.join(work, "_staging", f"changed-{batch_id}")
        reminders_from(progress).write.mode("overwrite").parquet(staged)
        changed = progress.sparkSession.read.schema(REMINDERS).parquet(staged)
        TB.upsert(progress.sparkSession, changed, path, os.path.join(work, "_staging", f"reminders-{batch_id}"), merge)

    return write_batch


def run_reminders(spark: SparkSession, purchases: str, payments: str, work: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process what both feeds hold now; a later call goes on from its checkpoint in ``work``."""
    progress = purchase_progress(open_stream(spark, purchases, "purchases", max_files_per_trigger),
                                 open_stream(spark, payments, "payments", max_files_per_trigger))
    return run_available(progress.writeStream.outputMode("update").foreachBatch(reminder_writer(work))
                         .option("checkpointLocation", os.path.join(work, "_checkpoints", "reminders")))


def open_reminders(spark: SparkSession, work: str) -> DataFrame:
    """Purchases without a payment or cancellation in time; each may be reminded of from its ``due_at`` on."""
    return TB.read_or_empty(spark, os.path.join(work, "reminders"), REMINDERS).where("is_open").select(*OUTPUT)


def stream_unpaid_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases still unpaid an hour after placing, from the purchase and payment streams."""
    work = scratch_path(spark, "stream_unpaid_purchases")
    run_reminders(spark, feed_glob(base, "purchases"), feed_glob(base, "payments"), work)
    return open_reminders(spark, work)
