"""Shopper dimension: change-feed merge, history (SCD type 2), identity checks, 360 profile.

The change feed is applied as a per-shopper state machine over the
shopper's changes in (changed_at, change_id) order:

* existence after a change is the last insert (exists) or delete (gone),
  else whether the shopper is in the snapshot;
* an update applies only while the shopper exists; inserts always apply;
* a field's value is the last non-null value set since the last applied
  delete, falling back to the snapshot only when no delete intervened.

Each rule is a lookup of the latest earlier change of some kind, evaluated
with the chunked scans of ``operators.scans`` rather than one window over a
shopper's whole history.

Because the result depends only on the set of changes and never on arrival
order, re-applying the same feed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_lower, norm_upper, strip_ws
from ..operators.latest import latest_by
from ..operators.scans import last_marker_before, last_markers_before, running_sum, time_chunk
from ..sources import ShopTables
from . import clickstream as K
from . import experiments as X
from . import purchases as P

FEED_FIELDS = ["email", "country_code", "segment"]
SNAPSHOT_ONLY = ["full_name", "city", "signup_ts"]
CHANGE_CHUNK_SECONDS = 86400


def applied_changes(shoppers: DataFrame, updates: DataFrame) -> DataFrame:
    """Non-stale changes with their effect: applied, exists_before/after and field values after.

    Every step is a "latest earlier change of some kind" lookup, evaluated
    with chunked scans (day chunks per shopper), so a shopper with a huge
    change history is spread over many tasks.
    """
    feed = latest_by(updates, ["change_id"], ["changed_at"],
                     ["changed_at", "shopper_id", "op", "email", "country_code", "segment", "source"])
    snap = shoppers.select("shopper_id", F.col("updated_at").alias("__snap_at"), F.lit(True).alias("__in_snap"),
                           *[F.col(c).alias(f"__snap_{c}") for c in FEED_FIELDS])
    ch = feed.join(snap, "shopper_id", "left").withColumn("__in_snap", F.coalesce("__in_snap", F.lit(False)))
    ch = ch.where(~(F.col("__in_snap") & (F.col("changed_at") <= F.col("__snap_at"))))
    order = [F.unix_micros("changed_at"), F.col("change_id")]
    chunk = time_chunk("changed_at", CHANGE_CHUNK_SECONDS)
    op = F.col("op")
    existence = op.isin("insert", "delete")
    ch = last_marker_before(ch, "shopper_id", order, chunk, existence, op == "insert", "__prev_exists")
    exists_before = F.coalesce(F.col("__prev_exists"), F.col("__in_snap"))
    ch = ch.withColumn("exists_before", exists_before).withColumn(
        "exists_after", F.when(op == "insert", True).when(op == "delete", False).otherwise(F.col("exists_before")))
    ch = ch.withColumn("applied", (op == "insert") | F.col("exists_before"))
    ch = ch.withColumn("deleting", F.col("applied") & (op == "delete"))
    # Per field, the latest applied change that set it or deleted the shopper decides its value.
    markers = {c: F.col("applied") & ((op == "delete") | F.col(c).isNotNull()) for c in FEED_FIELDS}
    values = {c: F.struct((op == "delete").alias("gone"), F.col(c).alias("v")) for c in FEED_FIELDS}
    ch = last_markers_before(ch, "shopper_id", order, chunk,
                             [(markers[c], values[c], f"__prev_{c}") for c in FEED_FIELDS])
    for c in FEED_FIELDS:
        latest = F.when(markers[c], values[c]).otherwise(F.col(f"__prev_{c}"))
        after = F.when(latest.isNull(), F.col(f"__snap_{c}")).when(latest.gone, F.lit(None)).otherwise(latest.v)
        ch = ch.withColumn(f"after_{c}", after).drop(f"__prev_{c}")
    return ch


def cdc_merge_from(shoppers: DataFrame, updates: DataFrame) -> DataFrame:
    ch = applied_changes(shoppers, updates)
    last = latest_by(ch.where("applied"), ["shopper_id"], ["changed_at", "change_id"],
                     ["exists_after", *[f"after_{c}" for c in FEED_FIELDS]],
                     extra_aggs=[F.max("changed_at").alias("__last_at"), F.max("deleting").alias("__recreated")])
    snap = shoppers.select("shopper_id", F.lit(True).alias("__in_snap"), "updated_at", *FEED_FIELDS, *SNAPSHOT_ONLY)
    j = snap.join(last, "shopper_id", "full_outer")
    changed = F.col("exists_after").isNotNull()
    exists = F.when(changed, F.col("exists_after")).otherwise(F.col("__in_snap").isNotNull())
    fresh = changed & F.col("__recreated")

    def field(c):
        return F.when(changed, F.col(f"after_{c}")).otherwise(F.col(c))

    def kept(c):
        return F.when(fresh, F.lit(None)).otherwise(F.col(c))

    return j.where(exists).select(
        "shopper_id", field("email").alias("email"), kept("full_name").alias("full_name"),
        norm_upper(field("country_code")).alias("country_code"), kept("city").alias("city"),
        field("segment").alias("segment"), kept("signup_ts").alias("signup_ts"),
        F.coalesce("__last_at", "updated_at").alias("updated_at"))


def history_scd2_from(shoppers: DataFrame, updates: DataFrame) -> DataFrame:
    ch = applied_changes(shoppers, updates).where("applied")
    # State after all changes of one instant: the values of its last change.
    instants = latest_by(ch, ["shopper_id", "changed_at"], ["change_id"],
                         ["exists_after", *[f"after_{c}" for c in FEED_FIELDS]])
    events = instants.select(
        "shopper_id", F.col("changed_at").alias("at"), F.col("exists_after").alias("open"),
        *[F.col(f"after_{c}").alias(c) for c in FEED_FIELDS])
    starts = shoppers.select("shopper_id", F.col("updated_at").alias("at"), F.lit(True).alias("open"), *FEED_FIELDS)
    timeline = starts.unionByName(events)
    # Next event time (scanning backwards) and the running count of opened versions, per shopper in chunks.
    chunk = time_chunk("at", CHANGE_CHUNK_SECONDS)
    timeline = last_marker_before(timeline, "shopper_id", [-F.unix_micros("at")], -chunk, F.lit(True),
                                  F.col("at"), "valid_to")
    timeline = running_sum(timeline, "shopper_id", [F.unix_micros("at")], chunk,
                           F.col("open").cast("long"), "__opened")
    versions = timeline.where("open")
    return versions.select(
        "shopper_id", F.col("__opened").cast("int").alias("version"), "email",
        norm_upper("country_code").alias("country_code"), "segment", F.col("at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def norm_email(col: str = "email") -> Column:
    return norm_lower(col)


def email_duplicates_from(shoppers: DataFrame) -> DataFrame:
    s = shoppers.select("shopper_id", norm_email().alias("norm_email")).where(
        F.col("norm_email").isNotNull() & (F.col("norm_email") != ""))
    groups = s.groupBy("norm_email").agg(F.count(F.lit(1)).alias("group_size"),
                                         F.min("shopper_id").alias("canonical_shopper_id")) \
              .where(F.col("group_size") >= 2)
    return s.join(groups, "norm_email").select("shopper_id", "norm_email", "group_size", "canonical_shopper_id")


def validation_from(shoppers: DataFrame) -> DataFrame:
    dups = email_duplicates_from(shoppers).select("shopper_id", F.lit(True).alias("__dup"))
    s = shoppers.join(dups, "shopper_id", "left")
    checks = [
        ("missing_email", F.col("email").isNull() | (strip_ws("email") == "")),
        ("duplicate_email", F.col("__dup").isNotNull()),
        ("bad_country", F.col("country_code").isNull() | ~F.col("country_code").rlike(r"^[A-Z]{2}\z")),
        ("bad_birth_year", F.col("birth_year").isNotNull() & ~F.col("birth_year").between(1905, 2012)),
        ("signup_after_update", F.coalesce(F.col("signup_ts") > F.col("updated_at"), F.lit(False))),
    ]
    issues = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return s.select("shopper_id", issues.alias("issues")).where(F.size("issues") > 0)


def shopper_360_from(current: DataFrame, facts: DataFrame, clean: DataFrame, assignments: DataFrame) -> DataFrame:
    buys = facts.where("is_completed").where(F.col("shopper_id").isNotNull()).groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("goods_usd").alias("revenue_usd"),
        F.max("placed_at").alias("last_purchase_at"))
    seen = clean.where(F.col("shopper_id").isNotNull()).groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("event_ts").alias("last_seen_at"),
        F.count_distinct("device_id").alias("n_devices"))
    exps = assignments.groupBy("shopper_id").agg(
        F.array_sort(F.collect_list(F.concat_ws(":", "experiment_key", "variant"))).alias("experiments"))
    j = current.select("shopper_id", "segment", "country_code") \
        .join(buys, "shopper_id", "left").join(seen, "shopper_id", "left").join(exps, "shopper_id", "left")
    return j.select(
        "shopper_id", "segment", "country_code",
        F.coalesce("n_purchases", F.lit(0)).cast("bigint").alias("n_purchases"),
        F.coalesce("revenue_usd", F.lit(0)).cast("decimal(28,2)").alias("revenue_usd"), "last_purchase_at",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"), "last_seen_at",
        F.coalesce("n_devices", F.lit(0)).cast("bigint").alias("n_devices"),
        F.coalesce("experiments", F.array().cast("array<string>")).alias("experiments"))


# ---------------------------------------------------------------- jobs over a table folder

def shopper_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Versioned shopper dimension with validity intervals."""
    t = ShopTables(spark, base)
    return history_scd2_from(t.shoppers, t.shopper_updates)


def shopper_email_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Accounts sharing an email address once case and surrounding spaces are ignored."""
    return email_duplicates_from(ShopTables(spark, base).shoppers)


def shopper_validation(spark: SparkSession, base: str) -> DataFrame:
    """Shopper accounts with invalid or missing attributes."""
    return validation_from(ShopTables(spark, base).shoppers)


def shopper_360(spark: SparkSession, base: str) -> DataFrame:
    """One wide profile row per current shopper."""
    t = ShopTables(spark, base)
    return shopper_360_from(cdc_merge_from(t.shoppers, t.shopper_updates), P.facts_of(t), K.clean_events(t),
                            X.assignments_clean_from(t.ab_assignments))
