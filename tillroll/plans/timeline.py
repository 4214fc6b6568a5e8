"""Everything a shopper did and everything about a purchase, gathered from all feeds.

The timeline numbers each shopper's activities without gaps. A wholesale
account or a scripted device can own a large share of all rows, so the numbers
are running counts over (shopper, hour) chunks and no task orders a shopper's
whole history.

A purchase document holds what belongs to one purchase. Its parts meet in one
aggregation by purchase, whose lists are as long as that purchase's own rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import line_amount
from ..functions.text import norm_event_type
from ..operators.scans import running_sum, time_chunk
from ..session import scratch_path
from ..sources import ShopTables
from .clickstream import distinct_events
from .purchases import current_state_from, status_history_from

TIMELINE = ["shopper_id", "seq", "activity_at", "source", "activity", "ref_id"]
#: Keeps microseconds, which the default format of JSON files drops.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _activities(rows: DataFrame, owner: str, at: str, source: str, activity: str | Column, ref: str) -> DataFrame:
    """Activities of one feed, with re-delivered copies."""
    return rows.select(F.col(owner).alias("owner"), F.col(at).alias("activity_at"), F.lit(source).alias("source"),
                       (F.col(activity) if isinstance(activity, str) else activity).alias("activity"),
                       F.col(ref).cast("long").alias("ref_id")).where("owner IS NOT NULL AND activity_at IS NOT NULL")


def activities_from(t: ShopTables) -> DataFrame:
    """One row per activity of a known shopper, from every feed that names shoppers or their purchases."""
    events = distinct_events(t.web_events.where("shopper_id IS NOT NULL"), ["event_ts", "shopper_id", "event_type"])
    # Copies are equal and count once; events have lost theirs already.
    by_shopper = [
        _activities(t.shoppers, "shopper_id", "signup_ts", "account", F.lit("signup"), "shopper_id").distinct(),
        _activities(t.shopper_updates, "shopper_id", "changed_at", "change", "op", "change_id").distinct(),
        _activities(t.ab_assignments, "shopper_id", "assigned_at", "experiment", "experiment_key", "assignment_id").distinct(),
        _activities(events.where("is_valid"), "shopper_id", "event_ts", "web", norm_event_type("event_type"), "event_id"),
    ]
    by_purchase = [
        _activities(t.purchases, "purchase_id", "updated_at", "purchase", "status", "purchase_id").distinct(),
        _activities(t.payments, "purchase_id", "paid_at", "payment", "status", "payment_id").distinct(),
        _activities(t.shipments, "purchase_id", "delivered_at", "delivery", F.lit("delivered"), "shipment_id").distinct(),
    ]
    buyers = current_state_from(t.purchases).select(F.col("purchase_id").alias("owner"), "shopper_id").where("shopper_id IS NOT NULL")
    bought = reduce(DataFrame.union, by_purchase).join(buyers, "owner").drop("owner")
    return reduce(DataFrame.union, by_shopper).withColumnRenamed("owner", "shopper_id").unionByName(bought)


def numbered(activities: DataFrame) -> DataFrame:
    """The timeline: ``seq`` counts a shopper's activities from 1 by time, source, ref_id and activity."""
    order = [F.col(c) for c in ("activity_at", "source", "ref_id", "activity")]
    return running_sum(activities, "shopper_id", order, time_chunk("activity_at"), F.lit(1), "seq").select(*TIMELINE)


def _ordered(entries: str, fields: list[str]) -> Column:
    """A list of structs in the order of their fields, nulls first, then with ``fields`` only."""
    return F.transform(F.sort_array(entries), lambda entry: F.struct(*(entry[f].alias(f) for f in fields)))


def documents_from(purchases: DataFrame, lines: DataFrame, products: DataFrame, payments: DataFrame,
                   shipments: DataFrame) -> DataFrame:
    """One row per purchase with its ``history``, ``lines``, ``payments`` and ``parcels`` as ordered lists."""
    titled = lines.distinct().withColumn("line_amount", line_amount()).join(products.select("product_id", "title"), "product_id", "left")
    # Each list's entries, with the fields that order them first, and the fields that are published.
    parts = {
        "history": (status_history_from(purchases), ["seq", "status", "updated_at"], ["seq", "status", "updated_at"]),
        "lines": (titled, ["line_no", "product_id", "quantity", "unit_price", "discount_pct", "title", "line_amount"],
                  ["line_no", "product_id", "title", "quantity", "unit_price", "discount_pct", "line_amount"]),
        "payments": (payments, ["paid_at", "payment_id", "method", "status", "amount", "currency"],
                     ["payment_id", "paid_at", "method", "status", "amount", "currency"]),
        "parcels": (shipments.select("purchase_id", "shipment_id", "carrier", "shipped_at", "delivered_at").distinct(),
                    ["shipped_at", "shipment_id", "carrier", "delivered_at"], ["shipment_id", "carrier", "shipped_at", "delivered_at"]),
    }
    entries = [rows.select("purchase_id", F.struct(*fields).alias(name)) for name, (rows, fields, _) in parts.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), entries)
    lists = together.groupBy("purchase_id").agg(*(F.collect_list(name).alias(name) for name in parts))
    state = current_state_from(purchases).select("purchase_id", "shopper_id", "placed_at", "status")
    return state.join(lists, "purchase_id").select(*state.columns, *(_ordered(name, shown).alias(name)
                                                                   for name, (_, _, shown) in parts.items()))


def write_documents(documents: DataFrame, path: str) -> None:
    """Publish the documents as JSON lines in a new folder, nulls spelled out."""
    documents.write.option("timestampFormat", JSON_TIMESTAMP).option("ignoreNullFields", False).json(path)


def read_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP).option("mode", "FAILFAST").json(path)


def shopper_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Everything each shopper did, in order, for support staff and data access requests."""
    return numbered(activities_from(ShopTables(spark, base)))


def purchase_documents(spark: SparkSession, base: str) -> DataFrame:
    """Publish one JSON document per purchase for the order page, and return the published documents."""
    t, path = ShopTables(spark, base), scratch_path(spark, "purchase-documents")
    documents = documents_from(t.purchases, t.purchase_lines, t.products, t.payments, t.shipments)
    write_documents(documents, path)
    return read_documents(spark, path, documents.schema)
