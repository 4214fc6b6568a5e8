"""Shopper context of purchases: equals reference SQL and never sees the future."""

import os

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillroll.plans import context as C
from tillroll.plans.context_sql import PURCHASE_SHOPPER_CONTEXT_SQL
from tillroll.plans.purchases import current_state_from, status_history_from
from tillroll.plans.shoppers import history_scd2_from
from tillroll.sources import ShopTables


def test_context_matches_reference_sql(spark, data_root):
    for name in ("sf0.01", "odd"):
        base = os.path.join(data_root, name)
        assert assert_same(C.purchase_shopper_context(spark, base), duck(base), PURCHASE_SHOPPER_CONTEXT_SQL) > 0


def test_later_rows_change_nothing(spark, sf001):
    t, cut = ShopTables(spark, sf001), "TIMESTAMP '2025-04-01'"

    def context(until):
        purchases = t.purchases.where(f"placed_at < {until}")
        rows = C.shopper_context_from(
            current_state_from(purchases), status_history_from(purchases.where(f"updated_at < {until}")),
            t.payments.where(f"paid_at < {until}"), history_scd2_from(t.shoppers, t.shopper_updates.where(f"changed_at < {until}")),
            t.web_events.select("shopper_id", "event_ts").where(f"event_ts < {until}"))
        return sorted(map(tuple, rows.where(F.col("placed_at") < F.expr(cut)).collect()))

    assert context(cut) == context("TIMESTAMP '2030-01-01'") != []
