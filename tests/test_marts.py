"""Sales marts and catalog jobs against their reference SQL."""

import os

import pytest

from tillroll.plans import catalog as C
from tillroll.plans import catalog_sql as CS
from tillroll.plans import marts as M
from tillroll.plans import marts_sql as MS
from tests.oracle import assert_same, duck

CASES = {
    "daily_revenue": (M.daily_revenue, MS.DAILY_REVENUE_SQL),
    "channel_month_pivot": (M.channel_month_pivot, MS.CHANNEL_MONTH_PIVOT_SQL),
    "monthly_segment_trend": (M.monthly_segment_trend, MS.MONTHLY_SEGMENT_TREND_SQL),
    "cohort_retention": (M.cohort_retention, MS.COHORT_RETENTION_SQL),
    "cohort_ltv": (M.cohort_ltv, MS.COHORT_LTV_SQL),
    "order_value_by_segment": (M.order_value_by_segment, MS.ORDER_VALUE_BY_SEGMENT_SQL),
    "coupon_performance": (M.coupon_performance, MS.COUPON_PERFORMANCE_SQL),
    "refund_rate_by_channel": (M.refund_rate_by_channel, MS.REFUND_RATE_BY_CHANNEL_SQL),
    "guest_vs_member_sales": (M.guest_vs_member_sales, MS.GUEST_VS_MEMBER_SALES_SQL),
    "payment_method_mix": (M.payment_method_mix, MS.PAYMENT_METHOD_MIX_SQL),
    "payment_failure_report": (M.payment_failure_report, MS.PAYMENT_FAILURE_REPORT_SQL),
    "fulfilment_lead_time": (M.fulfilment_lead_time, MS.FULFILMENT_LEAD_TIME_SQL),
    "fulfilment_sla_report": (M.fulfilment_sla_report, MS.FULFILMENT_SLA_REPORT_SQL),
    "revenue_anomalies": (M.revenue_anomalies, MS.REVENUE_ANOMALIES_SQL),
    "shopper_rfm": (M.shopper_rfm, MS.SHOPPER_RFM_SQL),
    "repeat_purchase_gap": (M.repeat_purchase_gap, MS.REPEAT_PURCHASE_GAP_SQL),
    "time_to_first_purchase": (M.time_to_first_purchase, MS.TIME_TO_FIRST_PURCHASE_SQL),
    "category_paths": (C.category_paths, CS.CATEGORY_PATHS_SQL),
    "product_catalog": (C.product_catalog, CS.PRODUCT_CATALOG_SQL),
    "category_revenue_rollup": (C.category_revenue_rollup, CS.CATEGORY_REVENUE_ROLLUP_SQL),
    "top_products_by_category": (C.top_products_by_category, CS.TOP_PRODUCTS_BY_CATEGORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = CASES[name]
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0


def test_payment_failure_report_edge_cases(spark):
    # Made-up payment attempts: recovery at the same instant, a failure after the last capture,
    # a failure without a purchase, a refund (not an attempt) and an exact repeated row.
    import datetime as dt
    from decimal import Decimal

    t = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [
        (1, 10, t, "card", "failed"), (2, 10, t, "wallet", "captured"),
        (3, 11, t, "card", "captured"), (4, 11, t + dt.timedelta(hours=1), "card", "failed"),
        (5, None, t, "card", "failed"), (5, None, t, "card", "failed"),
        (6, 12, t, "card", "refunded"),
        (7, 13, dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), "card", "failed"),
        (8, 13, dt.datetime(2025, 4, 2, tzinfo=dt.timezone.utc), "card", "captured"),
    ]
    df = spark.createDataFrame(
        [(pid, pur, ts, Decimal("1.00"), "EUR", m, st) for pid, pur, ts, m, st in rows],
        "payment_id long, purchase_id long, paid_at timestamp, amount decimal(12,2), currency string, "
        "method string, status string")
    got = {(str(r.month), r.method): (r.n_attempts, r.n_failed, r.n_recovered, r.recovery_rate)
           for r in M.payment_failure_report_from(df).collect()}
    assert got == {
        ("2025-03-01", "card"): (4, 3, 1, 1 / 3),
        ("2025-03-01", "wallet"): (1, 0, 0, None),
        ("2025-04-01", "card"): (2, 1, 1, 1.0),
    }


def test_fulfilment_sla_edge_cases(spark):
    # Made-up status changes: shipped before paid, exactly at the limits, paid but never shipped,
    # shipped but never paid, paid twice, and no ship country.
    import datetime as dt

    t = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    hours = [-2, 5, 10, 20, 24, 30, 47, 48, 60, 100]
    history, current = [], []
    for pid, h in enumerate(hours, start=1):
        history += [(pid, "paid", t), (pid, "shipped", t + dt.timedelta(hours=h))]
        current.append((pid, "web", "DE"))
    history += [(11, "paid", t), (12, "shipped", t)]
    current += [(11, "web", "DE"), (12, "web", "DE"), (13, "app", None)]
    history += [(13, "paid", t + dt.timedelta(hours=5)), (13, "paid", t), (13, "shipped", t + dt.timedelta(hours=30))]
    h = spark.createDataFrame(history, "purchase_id long, status string, updated_at timestamp")
    c = spark.createDataFrame(current, "purchase_id long, channel string, ship_country string")
    got = {(r.channel, r.ship_country): (r.n_paid, r.n_shipped, r.share_24h, r.share_48h, r.p90_h, r.worst_h)
           for r in M.fulfilment_sla_from(h, c).collect()}
    assert got == {
        ("web", "DE"): (11, 10, 5 / 11, 8 / 11, 60.0, 100.0),
        ("app", "none"): (1, 1, 0.0, 1.0, 30.0, 30.0),
    }
