"""What was known about a shopper at the moment of each purchase.

Every feed becomes facts on the shopper's timeline: an account version starts,
a purchase is placed, one of its payments fails, an event happens. A purchase
asks two questions, one at its own instant and one seven days before, and a
running count over the timeline answers both; the difference of two answers is
a count within the last week. Questions come before facts of the same instant,
so nothing dated at or after the purchase counts, but a version that begins
with it does.

The running counts are chunked scans: a very active shopper's timeline is cut
by time and spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scans import last_markers_before, running_sums, time_chunk
from ..session import scratch_path
from ..sources import ShopTables
from .clickstream import distinct_events
from .purchases import COMPLETED_STATUSES, current_state_from, status_history_from
from .shoppers import history_scd2_from

CHUNK_SECONDS = 86400
EVENT_DAYS = 7
#: Order of what happens at one instant: versions, then questions, then facts.
VERSION, QUESTION, FACT = 0, 1, 2
COUNTS = ["n_earlier", "n_earlier_paid", "n_earlier_failed", "n_events"]


def _timeline(current: DataFrame, history: DataFrame, payments: DataFrame, versions: DataFrame,
              events: DataFrame) -> DataFrame:
    """Versions, questions and facts of all shoppers: shopper_id, at, turn, purchase_id, kind, version."""
    bought = current.where(F.col("shopper_id").isNotNull()).select("purchase_id", "shopper_id", "placed_at")
    no_version = F.lit(None).cast("struct<segment:string,country_code:string,valid_to:timestamp>")

    def rows(source: DataFrame, at, turn: int, kind: str, purchase=F.lit(None).cast("long"), version=no_version) -> DataFrame:
        return source.select("shopper_id", at.alias("at"), F.lit(turn).alias("turn"), purchase.alias("purchase_id"),
                             F.lit(kind).alias("kind"), version.alias("version"))

    placed, purchase = F.col("placed_at"), F.col("purchase_id")
    paid = history.where(F.col("status").isin(COMPLETED_STATUSES)).groupBy("purchase_id").agg(F.min("updated_at").alias("paid_at"))
    failed = payments.where(F.col("status") == "failed").select("purchase_id", F.col("paid_at").alias("failed_at"))
    version = F.struct("segment", "country_code", "valid_to")
    parts = [
        rows(versions, F.col("valid_from"), VERSION, "version", version=version),
        rows(bought, placed, QUESTION, "now", purchase),
        rows(bought, placed - F.expr(f"INTERVAL {EVENT_DAYS} DAYS"), QUESTION, "week_ago", purchase),
        rows(bought, placed, FACT, "n_earlier"),
        # A purchase counts as paid or failed once it was placed and that had happened.
        rows(bought.join(paid, "purchase_id"), F.greatest("placed_at", "paid_at"), FACT, "n_earlier_paid"),
        rows(bought.join(failed, "purchase_id"), F.greatest("placed_at", "failed_at"), FACT, "n_earlier_failed"),
        rows(events.where(F.col("shopper_id").isNotNull()), F.col("event_ts"), FACT, "n_events"),
    ]
    timeline = parts[0]
    for part in parts[1:]:
        timeline = timeline.union(part)
    return timeline


def shopper_context_from(current: DataFrame, history: DataFrame, payments: DataFrame, versions: DataFrame,
                         events: DataFrame) -> DataFrame:
    """One row per purchase with a shopper. ``events``: shopper_id and event_ts of clean events."""
    timeline = _timeline(current, history, payments, versions, events)
    # Equal facts of one instant are one row with a count, so the scans order fewer rows.
    facts = timeline.groupBy("shopper_id", "at", "turn", "kind", "purchase_id", "version").agg(F.count("*").alias("times"))
    order = [F.unix_micros("at"), F.col("turn")]
    chunk = time_chunk("at", CHUNK_SECONDS)
    # Both scans read the timeline more than once, so it is written first.
    path = scratch_path(timeline.sparkSession, "shopper-timeline")
    facts.write.parquet(path)
    facts = timeline.sparkSession.read.schema(facts.schema).parquet(path)
    counted = running_sums(facts, "shopper_id", order, chunk, {
        name: F.when(F.col("kind") == name, F.col("times")).otherwise(0) for name in COUNTS})
    known = last_markers_before(counted, "shopper_id", [*order, F.coalesce("purchase_id", F.lit(0))], chunk, [
        (F.col("kind") == "version", F.col("version"), "then"),
        (F.col("kind") == "n_earlier", F.col("at"), "last_at")])
    now = F.col("kind") == "now"
    valid = F.col("then.valid_to").isNull() | (F.col("then.valid_to") > F.col("at"))
    answers = known.where(F.col("turn") == QUESTION).groupBy("purchase_id", "shopper_id").agg(
        F.max(F.when(now, F.struct("at", "last_at", *COUNTS, F.when(valid, F.col("then")).alias("then")))).alias("now"),
        F.max(F.when(~now, F.col("n_events"))).alias("before"))
    hours = (F.unix_micros("now.at") - F.unix_micros("now.last_at")) / 3.6e9
    return answers.select(
        "purchase_id", "shopper_id", F.col("now.at").alias("placed_at"), "now.then.segment", "now.then.country_code",
        "now.n_earlier", "now.n_earlier_paid", "now.n_earlier_failed", hours.alias("hours_since_last"),
        (F.col("now.n_events") - F.col("before")).alias("n_events_7d"))


def purchase_shopper_context(spark: SparkSession, base: str) -> DataFrame:
    """Account, purchase history and activity of the shopper as known when each purchase was placed."""
    t = ShopTables(spark, base)
    events = distinct_events(t.web_events, ["event_ts", "shopper_id"]).where("is_valid")
    return shopper_context_from(current_state_from(t.purchases), status_history_from(t.purchases), t.payments,
                                history_scd2_from(t.shoppers, t.shopper_updates), events)
