"""Quality reports (exact, against SQL) and approximate reports (against their tolerances)."""

import bisect
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tillroll.plans import approx as A
from tillroll.plans import clickstream_sql as KS
from tillroll.plans import purchases_sql as PS
from tillroll.plans import quality as Q
from tests.oracle import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["column_profile", "key_audit", "market_basket_pairs"])
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = {"column_profile": (Q.column_profile, Q.COLUMN_PROFILE_SQL),
                "key_audit": (Q.key_audit, Q.KEY_AUDIT_SQL),
                "market_basket_pairs": (A.market_basket_pairs, A.MARKET_BASKET_PAIRS_SQL)}[name]
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0 or name == "market_basket_pairs"


def _within(est, exact, tol=0.05):
    return abs(est - exact) <= tol * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_visitors_within_tolerance(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = {r[0]: r[1:] for r in duck(base).sql(
        f"SELECT event_date, count(*), count(DISTINCT device_id), count(DISTINCT shopper_id) "
        f"FROM ({KS.CLEAN_EVENTS_SQL}) GROUP BY 1").fetchall()}
    got = A.approx_daily_visitors(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d, s = exact[r.event_date]
        assert r.n_events == n and _within(r.n_devices, d) and _within(r.n_shoppers, s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_search_terms_within_tolerance(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = {r[0]: r[1:] for r in duck(base).sql(
        f"SELECT CAST(date_trunc('week', CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE), count(*), "
        f"count(DISTINCT term), count(DISTINCT device_id) FROM ({KS.SEARCHES_SQL}) WHERE term IS NOT NULL "
        f"GROUP BY 1").fetchall()}
    got = A.approx_distinct_search_terms(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n, t, d = exact[r.week]
        assert r.n_searches == n and _within(r.n_terms, t) and _within(r.n_devices, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_rank_check(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    values = defaultdict(list)
    for ch, v in duck(base).sql(f"SELECT channel, CAST(total_usd AS DOUBLE) FROM ({PS.COMPLETED_FACTS_SQL})").fetchall():
        values[ch].append(v)
    got = A.approx_order_value_quantiles(spark, base).collect()
    assert {r.channel for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.channel])
        n = len(vs)
        assert r.n_purchases == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vs, est) + 1, bisect.bisect_right(vs, est)
            assert lo <= hi, "estimate is not one of the values"
            assert (lo / n) - 0.01 - 1 / n <= q <= (hi / n) + 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_viewed_products_exact(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    counts = duck(base).sql(
        f"SELECT CAST(date_trunc('month', event_date) AS DATE) m, product_id, count(*) c FROM ({KS.CLEAN_EVENTS_SQL}) "
        f"WHERE event_type = 'product_view' AND product_id IS NOT NULL GROUP BY 1, 2").fetchall()
    per = defaultdict(list)
    for m, p, c in counts:
        per[m].append((-c, p))
    expected = {(m, i + 1, p, -c) for m, lst in per.items() for i, (c, p) in enumerate(sorted(lst)[:20])}
    got = {(r.month, r.rank, r.product_id, r.est_views) for r in A.approx_top_viewed_products(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    first = A.stratified_event_sample(spark, base)
    rows = first.collect()
    again = A.stratified_event_sample(spark, base).collect()
    assert sorted(rows) == sorted(again), "a rerun returns the same rows"
    per_type = dict(duck(base).sql(f"SELECT event_type, count(*) FROM ({KS.CLEAN_EVENTS_SQL}) GROUP BY 1").fetchall())
    kept = Counter(r.event_type for r in rows)
    ids = [r.event_id for r in rows]
    assert len(ids) == len(set(ids))
    for t, n in per_type.items():
        p = 0.2 if n < 10_000 else 0.01
        assert abs(kept[t] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1e-9
    assert all(r.sample_weight == (5.0 if per_type[r.event_type] < 10_000 else 100.0) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_similar_products_recall_and_precision(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pairs = duck(base).sql(
        f"SELECT DISTINCT lc.product_id, f.shopper_id FROM ({PS.PURCHASE_LINES_CLEAN_SQL}) lc "
        f"JOIN ({PS.COMPLETED_FACTS_SQL}) f USING (purchase_id) WHERE lc.quantity > 0 AND f.shopper_id IS NOT NULL"
    ).fetchall()
    buyers = defaultdict(set)
    for p, s in pairs:
        buyers[p].add(s)
    buyers = {p: s for p, s in buyers.items() if len(s) >= 5}
    by_shopper = defaultdict(set)
    for p, ss in buyers.items():
        for s in ss:
            by_shopper[s].add(p)
    cand = set()
    for ps in by_shopper.values():
        cand.update(combinations(sorted(ps), 2))
    exact = {c: len(buyers[c[0]] & buyers[c[1]]) / len(buyers[c[0]] | buyers[c[1]]) for c in cand}
    strong = {c for c, j in exact.items() if j >= 0.5}
    got = {(r.product_a, r.product_b): r.est_jaccard for r in A.similar_products_by_buyers(spark, base).collect()}
    for c, est in got.items():
        assert exact.get(c, 0.0) >= 0.3 and abs(est - exact[c]) <= 0.1
    assert len(strong & set(got)) >= 0.9 * len(strong)
