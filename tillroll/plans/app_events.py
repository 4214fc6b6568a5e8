"""Events of the phone app: nested uploads become one clean event table and a quarantine.

Phones number their events and send them in bundles. A phone that is not sure
that a bundle arrived sends its events again with the next one, and its clock
may be hours off. An event counts as it first arrived. Its time is corrected by
what the phone's clock showed when the server received the bundle.

Re-delivered copies of an upload hold the same events, so picking one row per
event also settles those; the nested lists never have to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_known_event_type, norm_event_type
from ..operators.calendar import utc_date
from ..operators.latest import latest_by
from ..session import scratch_path
from ..sources import ShopTables

APP_EVENT_COLUMNS = ["install_id", "seq", "event_ts", "event_type", "shopper_id", "product_id", "purchase_id", "search_text", "upload_id"]


def corrected_time(at: str = "at") -> Column:
    """The phone's time ``at``, moved by how far its clock was behind the server's when it sent the upload."""
    return F.timestamp_micros(F.unix_micros(at) + F.unix_micros("received_at") - F.unix_micros("sent_at"))


def uploaded_events(uploads: DataFrame) -> DataFrame:
    """One row per event and upload, with its ``place`` in the upload and the ``reasons`` against it."""
    rows = uploads.select("upload_id", "install_id", "shopper_id", "sent_at", "received_at", F.posexplode("events").alias("place", "event"))
    rows = rows.select("*", "event.*").drop("event")
    checks = [("missing_number", F.col("seq").isNull()), ("missing_time", F.col("at").isNull()),
              ("unknown_event_type", ~F.coalesce(is_known_event_type("type"), F.lit(False)))]
    reasons = F.filter(F.array(*(F.when(failed, F.lit(name)) for name, failed in checks)), lambda reason: reason.isNotNull())
    return rows.withColumn("reasons", reasons)


def app_events_from(events: DataFrame) -> DataFrame:
    """Each valid event once, as the first upload that held it tells it."""
    good = events.where("size(reasons) = 0").select(
        "install_id", "seq", "received_at", "upload_id", "place", corrected_time().alias("event_ts"),
        norm_event_type("type").alias("event_type"), "shopper_id", "product_id", "purchase_id", "search_text")
    first = latest_by(good, ["install_id", "seq"], ["received_at", "upload_id", "place"],
                      [c for c in APP_EVENT_COLUMNS if c not in ("install_id", "seq")], earliest=True)
    return first.select(*APP_EVENT_COLUMNS)


def set_aside_from(events: DataFrame) -> DataFrame:
    """Events that fail a check, once for each upload that holds them."""
    return events.where("size(reasons) > 0").dropDuplicates(["upload_id", "place"]).select(
        "upload_id", "place", "install_id", "seq", "at", "type", "product_id", "purchase_id", "search_text", "reasons")


def write_app_events(uploads: DataFrame, table: str, quarantine: str) -> None:
    """Replace the clean table, partitioned by event date, and the events set aside with their reasons."""
    events = uploaded_events(uploads)
    clean = app_events_from(events).withColumn("event_date", utc_date("event_ts"))
    clean.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(table)
    set_aside_from(events).write.mode("overwrite").parquet(quarantine)


def app_event_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Write the app's events once each with corrected times, invalid ones to quarantine, and return the table."""
    uploads, path = ShopTables(spark, base).app_uploads, scratch_path(spark, "app-events")
    write_app_events(uploads, f"{path}/events", f"{path}/quarantine")
    schema = app_events_from(uploaded_events(uploads)).schema
    return spark.read.schema(schema).parquet(f"{path}/events").select(*APP_EVENT_COLUMNS)
