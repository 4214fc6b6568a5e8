"""Salted top-N per group against brute force."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tillroll.operators.topn import top_n_per_group


def test_top_n_per_group_with_a_hot_group_and_ties(spark):
    rng = random.Random(23)
    rows = [("hot", i, rng.randint(0, 30)) for i in range(2000)]
    rows += [(g, 10_000 + i, rng.randint(0, 3)) for g in ("a", "b") for i in range(rng.randint(1, 12))]
    rows += [(None, 20_000 + i, i % 2) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, item long, score int")
    n = 9
    got = {}
    for r in top_n_per_group(df, ["g"], [F.desc("score"), F.asc("item")], n, "rank", ["item"], buckets=5).collect():
        got.setdefault(r.g, []).append((r.rank, r.item))
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:n]
        want[g] = [(i + 1, r[1]) for i, r in enumerate(members)]
    assert {g: sorted(v) for g, v in got.items()} == want


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(scores=st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 5)), min_size=1, max_size=50),
       n=st.integers(1, 6), buckets=st.integers(1, 7))
def test_top_n_per_group_property(spark, scores, n, buckets):
    rows = [(g, i, s) for i, (g, s) in enumerate(scores)]
    df = spark.createDataFrame(rows, "g string, item long, score int")
    got = sorted((r.g or "", r.rank, r.item) for r in top_n_per_group(
        df, ["g"], [F.desc("score"), F.asc("item")], n, "rank", ["item"], buckets=buckets).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:n]
        want += [(g or "", i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)
