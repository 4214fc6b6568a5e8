"""Operators on small hand-built inputs, against brute force."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators.graph import connected_components
from tillroll.operators.quantiles import ceil_rank, count_strictly_less, median_rank_low, medians, values_at_ranks
from tillroll.operators.scans import sessionize


def test_count_strictly_less_with_ties_nulls_and_many_bands(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1.0, 2.5, 2.5, 7.0]) if i % 7 == 0 else float(rng.randint(0, 40)) for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.x: (r.below, r.n_all) for r in count_strictly_less(df, "x", "below", bands=8).collect()}
    present = [v for v in values if v is not None]
    assert set(got) == set(present)
    for v, (below, n_all) in got.items():
        assert below == sum(1 for u in present if u < v) and n_all == len(present)
    single = {r.x: (r.below, r.n_all) for r in count_strictly_less(df, "x", "below").collect()}
    assert single == got


def test_medians_even_and_odd_groups(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 4.0), ("b", 1.0), ("b", 1.0), ("b", 10.0), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in medians(df, ["k"], "v").collect()}
    assert got == {"a": 2.0, "b": 2.5}


def _brute_median(vals):
    v = sorted(vals)
    return (v[(len(v) + 1) // 2 - 1] + v[len(v) // 2]) / 2


def test_banded_ranks_match_brute_force_with_hot_and_null_groups(spark):
    rng = random.Random(11)
    rows = []
    # A hot group with many ties and a long tail, small groups, a null group and null values.
    for _ in range(3000):
        rows.append(("hot", rng.choice([rng.randint(0, 20), rng.expovariate(0.01), 5.0])))
    for g in ("a", "b", None):
        for _ in range(rng.randint(1, 40)):
            rows.append((g, float(rng.randint(-5, 5))))
    rows += [("hot", None), ("only_null", None), ("one", 7.5)]
    df = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in rows], "k string, v double")
    got = {r.k: (r.n, r.median, r.p90)
           for r in medians(df, ["k"], "v", extra={"p90": ceil_rank(9)}).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(float(v))
    assert set(got) == set(groups)
    for k, vals in groups.items():
        s = sorted(vals)
        p90 = s[-(-len(s) * 9 // 10) - 1]
        assert got[k] == (len(s), _brute_median(s), p90), k
    few = {r.k: (r.n, r.lo, r.hi) for r in values_at_ranks(
        df, ["k"], "v", {"lo": lambda n: n - n + 1, "hi": lambda n: n}, bands=4).collect()}
    assert few == {k: (len(v), min(v), max(v)) for k, v in groups.items()}
    whole = values_at_ranks(df, [], "v", {"lo": lambda n: n - n + 1}, bands=8).collect()
    every = [v for vals in groups.values() for v in vals]
    assert [(r.n, r.lo) for r in whole] == [(len(every), min(every))]


def test_sessionize_matches_brute_force_across_chunks(spark):
    # Made-up device events: several devices, one much busier, gaps around the 30-minute limit.
    rng = random.Random(5)
    rows, eid = [], 0
    for dev, n in (("hot", 400), ("d1", 30), ("d2", 5)):
        t = 1_700_000_000_000_000
        for _ in range(n):
            t += rng.choice([0, 60, 1799, 1800, 1801, 4000]) * 1_000_000
            eid += 1
            rows.append((eid, dev, t))
    df = spark.createDataFrame(rows, "event_id long, device_id string, us long").selectExpr(
        "event_id", "device_id", "timestamp_micros(us) AS ts")
    got = {r.event_id: (r.session_no, r.event_seq)
           for r in sessionize(df, "device_id", "ts", "event_id", 1800, chunk_seconds=900).collect()}
    expected = {}
    for dev in {r[1] for r in rows}:
        evs = sorted((us, e) for e, d, us in rows if d == dev)
        sess, seq, prev = 0, 0, None
        for us, e in evs:
            if prev is None or us - prev > 1800 * 1_000_000:
                sess, seq = sess + 1, 0
            seq += 1
            prev = us
            expected[e] = (sess, seq)
    assert got == expected


def _union_find_components(device_ids, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, a in edges:
        parent[find(("d", d))] = find(("a", a))
    groups = {}
    for d, a in edges:
        groups.setdefault(find(("a", a)), []).append(a)
    return {d: min(groups[find(("d", d))]) if find(("d", d)) in groups else None for d in device_ids}


def test_connected_components_on_a_long_chain(spark):
    # Made-up identity links: a 400-step chain (device i shares account i with device i + 1), a star,
    # and devices never signed in.
    rng = random.Random(29)
    edges = [(f"c{i}", 10_000 - i) for i in range(400)] + [(f"c{i + 1}", 10_000 - i) for i in range(400)]
    edges += [(f"s{rng.randint(0, 5)}", 50_000 + a) for a in range(30)] + [("s0", 50_000)]
    edges = sorted(set(edges))
    device_ids = sorted({d for d, _ in edges} | {"lonely1", "lonely2"})
    e = spark.createDataFrame(edges, "device_id string, shopper_id long")
    d = spark.createDataFrame([(x,) for x in device_ids], "device_id string")
    got = {r.device_id: r.person_id for r in connected_components(d, e).collect()}
    assert got == _union_find_components(device_ids, edges)


def test_sessionize_keeps_rows_with_a_null_key(spark):
    # Made-up events, some without a device.
    rows = [(1, None, 0), (2, None, 600), (3, None, 7200), (4, "d", 0), (5, "d", 60)]
    df = spark.createDataFrame(rows, "event_id long, device_id string, s long").selectExpr(
        "event_id", "device_id", "timestamp_seconds(s) AS ts")
    got = {r.event_id: r.session_no for r in sessionize(df, "device_id", "ts", "event_id", 1800, 3600).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                               st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=60),
       bands=st.integers(1, 9))
def test_values_at_ranks_property(spark, rows, bands):
    df = spark.createDataFrame(rows, "k string, v int")
    ranks = {"lo": lambda n: n - n + 1, "mid": median_rank_low, "top": lambda n: n}
    got = {r.k: (r.n, r.lo, r.mid, r.top) for r in values_at_ranks(df, ["k"], "v", ranks, bands=bands).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    want = {k: (len(vs), min(vs), sorted(vs)[(len(vs) + 1) // 2 - 1], max(vs)) for k, vs in groups.items()}
    assert got == want
