"""Rows of the clickstream are shuffled and sorted no more often than a job needs."""

import datetime as dt
import re

from tillroll.operators.scans import sessionize
from tillroll.plans import clickstream
from tillroll.plans.clickstream import distinct_events, quarantine_from
from tillroll.sources.schemas import SCHEMAS


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_deal_the_rows_out_once(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([("a", at, 1, "x")], "device_id string, ts timestamp, event_id long, payload string")
    plan = executed(sessionize(events, "device_id", "ts", "event_id", 1800))
    exchanges = [line for line in plan.split("\n") if re.search(r"\bExchange hashpartitioning", line)]
    # The rows, the chunks' narrow rows, and the chunks by device and back again.
    assert len(exchanges) <= 4, plan


def test_copies_of_events_are_found_after_the_shuffle_only(spark):
    events = spark.createDataFrame([], SCHEMAS["web_events"])
    plan = executed(quarantine_from(events.repartition(2)))
    by_event = plan.index("Exchange hashpartitioning(event_id")
    assert "Aggregate" in plan[:by_event] and "Aggregate" not in plan[by_event:], plan


def events(spark, rows):
    """Made-up events from (event_id, event_type, props)."""
    at = dt.datetime(2024, 1, 1)
    full = [(i, at, at, None, "d1", kind, "https://shop.example.com/", None, None, None, props) for i, kind, props in rows]
    columns = "event_id, event_ts, received_ts, shopper_id, device_id, event_type, page_url, referrer, product_id, purchase_id, props"
    return spark.createDataFrame(full, spark.createDataFrame([], SCHEMAS["web_events"]).select(*columns.split(", ")).schema)


def test_only_events_with_a_failing_copy_are_sorted_for_the_quarantine(spark):
    rows = events(spark, [(1, "search", None), (2, "tap", None), (2, "search", None), (3, "tap", None), (3, "tap", None),
                          (4, "login", "{broken")])
    quarantine = quarantine_from(rows)
    plan = executed(quarantine)
    by_event = plan.index("Exchange hashpartitioning(event_id")
    assert "ShuffledHashJoin" in plan[by_event:] and "Sort " not in plan[by_event:], plan
    assert sorted((r.event_id, r.reasons) for r in quarantine.collect()) == [(3, ["unknown_event_type"]), (4, ["malformed_props"])]


def test_more_tasks_share_more_events(spark, monkeypatch):
    monkeypatch.setattr(clickstream, "EVENTS_PER_TASK", 10)
    distinct = distinct_events(events(spark, [(i % 190, "search", None) for i in range(200)]))
    assert distinct.rdd.getNumPartitions() == 20
    assert distinct.count() == 190
