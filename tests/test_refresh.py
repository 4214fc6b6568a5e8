"""The nightly refresh produces the same tables as the individual jobs and resumes after a failure."""

import os
import tempfile

import pytest

from tillroll.plans import marts as M
from tillroll.plans import marts_sql as MS
from tillroll.plans import purchases_sql as PS
from tillroll.plans import refresh as R
from tests.oracle import assert_same, duck


def test_refresh_resumes_and_matches_reference(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.01")
    warehouse = tempfile.mkdtemp(prefix="warehouse-")

    def broken(_facts):
        raise RuntimeError("simulated failure in the daily revenue step")

    monkeypatch.setattr(M, "daily_revenue_from", broken)
    with pytest.raises(RuntimeError):
        R.run_refresh(spark, base, warehouse, "night-1")
    first = {r.step: r.finished_at for r in spark.read.parquet(os.path.join(warehouse, "_runs", "night-1", "*")).collect()}
    assert "sales_facts" in first and "daily_revenue" not in first
    monkeypatch.undo()

    log = {r.step: r for r in R.run_refresh(spark, base, warehouse, "night-1").collect()}
    assert set(log) == {"ingest_web_events", "purchase_state", "shopper_merge", "purchase_lines", "sales_facts",
                        "daily_revenue", "payment_reconciliation"}
    for step, finished in first.items():
        assert log[step].finished_at == finished, f"{step} ran again"

    con = duck(base)
    facts = spark.read.parquet(os.path.join(warehouse, "sales_facts")).drop("placed_month")
    assert assert_same(facts.select(*[c for c in facts.columns]), con, PS.PURCHASE_FACTS_SQL) > 0
    assert assert_same(spark.read.parquet(os.path.join(warehouse, "daily_revenue")), con, MS.DAILY_REVENUE_SQL) > 0
