"""Nightly refresh: ingestion, merges and marts as one resumable run.

Steps run in dependency order. Each finished step leaves a one-row marker
table under ``<warehouse>/_runs/<run_id>/``; running again with the same
``run_id`` skips the finished steps, so a run that failed half-way resumes
where it stopped. The streaming steps only pick up files that arrived since
their checkpoint, so each night processes just the new feed data; the table
merges and marts are deterministic rewrites of what changed (dynamic
partition overwrite), so repeating a step is harmless.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession

from ..operators.rates import daily_rates
from ..session import checkpoint_root, scratch_path
from ..sources import ShopTables
from ..streaming import jobs as S
from ..streaming import tables as TB
from . import marts as M
from . import purchases as P
from .shopper_table import merge_changes, read_shoppers

RUN_LOG_SCHEMA = "run_id string, step string, status string, rows bigint, seconds double, finished_at timestamp"


def _marker(warehouse: str, run_id: str, step: str) -> str:
    return os.path.join(warehouse, "_runs", run_id, step)


def run_refresh(spark: SparkSession, feeds: str, warehouse: str, run_id: str) -> DataFrame:
    """Run (or resume) the refresh of ``warehouse`` from the feed files under ``feeds``."""
    t = ShopTables(spark, feeds)
    ingest_dir = os.path.join(warehouse, "clickstream")
    purchase_dir = os.path.join(warehouse, "purchases")
    paths = {name: os.path.join(warehouse, name) for name in
             ["shoppers", "purchase_lines", "purchase_lines_quarantine", "sales_facts", "daily_revenue",
              "payment_reconciliation"]}

    def ingest():
        S.run_incremental_ingest(spark, S.feed_glob(feeds, "web_events"), ingest_dir)
        return spark.read.parquet(os.path.join(ingest_dir, "clean_events")).count()

    def purchase_state():
        S.run_purchase_feed(spark, S.feed_glob(feeds, "purchases"), purchase_dir, with_hourly=True)
        return spark.read.parquet(os.path.join(purchase_dir, "purchase_state")).count()

    def shoppers():
        merge_changes(t.shoppers, t.shopper_updates, paths["shoppers"])
        return read_shoppers(spark, paths["shoppers"]).count()

    def lines():
        P.write_lines(P.lines_clean_from(t.purchase_lines, t.products, t.purchases), paths["purchase_lines"],
                      paths["purchase_lines_quarantine"])
        return spark.read.parquet(paths["purchase_lines"]).count()

    def facts():
        current = S.published_purchase_state(spark.read.parquet(os.path.join(purchase_dir, "purchase_state")))
        clean_lines = spark.read.parquet(paths["purchase_lines"]).unionByName(
            spark.read.parquet(paths["purchase_lines_quarantine"]))
        P.write_facts(P.facts_from(current, clean_lines, daily_rates(t.currency_rates)), paths["sales_facts"])
        return spark.read.parquet(paths["sales_facts"]).count()

    def daily():
        f = spark.read.parquet(paths["sales_facts"]).drop("placed_month")
        M.daily_revenue_from(f).write.mode("overwrite").parquet(paths["daily_revenue"])
        return spark.read.parquet(paths["daily_revenue"]).count()

    def reconciliation():
        current = S.published_purchase_state(spark.read.parquet(os.path.join(purchase_dir, "purchase_state")))
        clean_lines = spark.read.parquet(paths["purchase_lines"]).unionByName(
            spark.read.parquet(paths["purchase_lines_quarantine"]))
        P.reconciliation_from(current, clean_lines, t.payments).write.mode("overwrite").parquet(
            paths["payment_reconciliation"])
        return spark.read.parquet(paths["payment_reconciliation"]).count()

    steps = [("ingest_web_events", ingest), ("purchase_state", purchase_state), ("shopper_merge", shoppers),
             ("purchase_lines", lines), ("sales_facts", facts), ("daily_revenue", daily),
             ("payment_reconciliation", reconciliation)]
    for step, fn in steps:
        marker = _marker(warehouse, run_id, step)
        if TB.read_table(spark, marker) is not None:
            continue
        start = time.perf_counter()
        rows = fn()
        row = (run_id, step, "done", int(rows), round(time.perf_counter() - start, 3),
               dt.datetime.now(dt.timezone.utc))
        spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("overwrite").parquet(marker)
    log = spark.read.parquet(os.path.join(warehouse, "_runs", run_id, "*"))
    return log.select("run_id", "step", "status", "rows", "seconds", "finished_at")


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """One refresh run into a fresh warehouse folder under the shared checkpoint root; returns its run log."""
    checkpoint_root(spark)
    warehouse = scratch_path(spark, "warehouse")
    return run_refresh(spark, base, warehouse, run_id=dt.date.today().isoformat())

