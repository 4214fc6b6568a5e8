"""Category sequences against a search that extends every shown sequence by one category at a time."""

import random

import pytest

from tests.oracle import duck
from tillroll.plans import category_sequences
from tillroll.plans.purchases_sql import PURCHASE_CURRENT_STATE_SQL

HISTORY = "shopper_id long, sequence array<array<int>>"


def shows(history, steps):
    at = 0
    for step in steps:
        while at < len(history) and step not in history[at]:
            at += 1
        if at == len(history):
            return False
        at += 1
    return True


def brute_force(histories):
    total, counts, open_list = len(histories), {}, [()]
    categories = {c for history in histories for moment in history for c in moment}
    while open_list:
        start = open_list.pop()
        for steps in (start + (c,) for c in categories):
            n = sum(shows(history, steps) for history in histories)
            if n >= 5 and 50 * n >= total:
                counts[steps] = n
                open_list.append(steps)
    return {">".join(map(str, s)): (len(s), n, pytest.approx(n / total), pytest.approx(n / counts[s[:-1]]))
            for s, n in counts.items() if len(s) > 1}


def found(rows):
    return {r["sequence"]: tuple(r)[1:] for r in rows.collect()}


@pytest.mark.parametrize("shoppers", [0, 4, 5, 60, 300])
def test_sequences_equal_brute_force(spark, shoppers):
    draw = random.Random(shoppers)
    histories = [[sorted(draw.sample(range(1, 7), draw.choice([1, 1, 2]))) for _ in range(draw.choice([1, 2, 3, 4]))] for _ in range(shoppers)]
    table = spark.createDataFrame(list(enumerate(histories)), HISTORY)
    assert found(category_sequences.sequences_from(table)) == brute_force(histories)


def test_feeds_give_the_same_sequences(spark, sf01):
    moments = duck(sf01).sql(f"""
        SELECT shopper_id, placed_at, list(DISTINCT category_id)
        FROM ({PURCHASE_CURRENT_STATE_SQL}) JOIN purchase_lines USING (purchase_id) JOIN products USING (product_id)
        WHERE status IN ('paid', 'shipped') AND shopper_id IS NOT NULL AND quantity > 0
          AND category_id IN (SELECT category_id FROM categories)
        GROUP BY ALL ORDER BY shopper_id, placed_at""").fetchall()
    histories = {}
    for shopper, _, categories in moments:
        histories.setdefault(shopper, []).append(categories)
    assert found(category_sequences.category_purchase_sequences(spark, sf01)) == brute_force(list(histories.values()))
