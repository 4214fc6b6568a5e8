"""Shopper timelines and purchase documents against reference SQL and brute force."""

import datetime as dt
import os
import random

import pytest

from tests.oracle import assert_same, duck, norm
from tillroll.plans import timeline
from tillroll.plans.timeline_sql import PURCHASE_DOCUMENTS_SQL, SHOPPER_TIMELINE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert assert_same(timeline.shopper_timeline(spark, base), duck(base), SHOPPER_TIMELINE_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r["purchase_id"]: norm(r.asDict(recursive=True)) for r in timeline.purchase_documents(spark, base).collect()}
    wanted = duck(base).sql(PURCHASE_DOCUMENTS_SQL)
    names, rows = wanted.columns, wanted.fetchall()
    assert len(got) == len(rows) > 0
    for row in rows:
        assert got[row[0]] == norm(dict(zip(names, row)))


def test_numbers_have_no_gaps_for_a_very_active_shopper(spark):
    draw = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = [(draw.choice([1] * 9 + [2, 3]), start + dt.timedelta(minutes=draw.randrange(3000)), draw.choice(["web", "payment"]),
             draw.choice(["a", "b"]), draw.randrange(5)) for _ in range(4000)]
    table = spark.createDataFrame(rows, "shopper_id long, activity_at timestamp, source string, activity string, ref_id long")
    got = sorted(tuple(r) for r in timeline.numbered(table.repartition(7)).collect())
    wanted, last = [], {}
    for shopper, at, source, activity, ref in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[4], r[3])):
        last[shopper] = last.get(shopper, 0) + 1
        wanted.append((shopper, last[shopper], at, source, activity, ref))
    assert got == wanted
    assert timeline.numbered(table.limit(0)).count() == 0
