"""Price and discount effects are recovered from made-up sales, and real feeds give sound rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import price_response
from tillroll.sources import ShopTables

SALES = "category_id int, product_id long, month double, log_units double, log_price double, discount double"


def made_up_sales(category, elasticity, effect, products=150, seed=1):
    """Sales made up for the test: dear products sell more, so that only changes within a product show the elasticity."""
    draw, rows = random.Random(seed), []
    for product in range(products):
        usual = draw.gauss(3, 1)
        for month in range(8):
            price, discount = usual + draw.gauss(0, 0.2), draw.choice([0.0, 0.0, 0.1, 0.3])
            units = 2 + 1.5 * usual + elasticity * price + effect * discount + 0.05 * month + draw.gauss(0, 0.2)
            rows.append((category, 1000 * category + product, float(month), units, price, discount))
    return rows


def test_known_effects_are_recovered(spark):
    truth = {1: (-1.8, 2.0), 2: (-0.4, 0.0), 3: (0.0, 3.5)}
    rows = [row for category, (e, d) in truth.items() for row in made_up_sales(category, e, d, seed=category)]
    got = {r["category_id"]: r for r in price_response.response_from(spark.createDataFrame(rows, SALES).repartition(5)).collect()}
    assert set(got) == set(truth)
    for category, (elasticity, effect) in truth.items():
        r = got[category]
        assert abs(r["price_elasticity"] - elasticity) < 0.1 and abs(r["discount_effect"] - effect) < 0.2
        assert r["price_low"] < r["price_elasticity"] < r["price_high"] < r["price_low"] + 0.2
        # The same regression with a column for every product.
        own = [row for row in rows if row[0] == category]
        levels = np.eye(150)[[row[1] % 1000 for row in own]]
        table = np.column_stack([levels, [[row[4], row[5], row[2]] for row in own]])
        slopes = np.linalg.lstsq(table, np.array([row[3] for row in own]), rcond=None)[0][-3:]
        assert r["price_elasticity"] == pytest.approx(slopes[0]) and r["discount_effect"] == pytest.approx(slopes[1])


def test_sales_that_tell_nothing_give_nulls(spark):
    few = made_up_sales(1, -1.0, 1.0, products=3)
    fixed_price = [(2, *row[1:4], 1.0, row[5]) for row in made_up_sales(2, -1.0, 1.0)]
    got = price_response.response_from(spark.createDataFrame(few + fixed_price, SALES)).collect()
    assert len(got) == 2 and all(r["price_elasticity"] is None and r["discount_high"] is None for r in got)
    assert price_response.response_from(spark.createDataFrame([], SALES)).count() == 0


def test_every_category_with_sales_has_a_row(spark, sf01):
    t = ShopTables(spark, sf01)
    sales = price_response.monthly_sales_from(**price_response.sales_inputs(t), products=t.products)
    rows = price_response.price_response_model(spark, sf01).collect()
    assert {r["category_id"] for r in rows} == {r[0] for r in sales.select("category_id").distinct().collect()} != set()
    assert sum(r["n_observations"] for r in rows) == sales.count()
    assert sales.where(~F.col("discount").between(0, 1) | (F.col("log_units") < 0)).count() == 0
    found = [r for r in rows if r["price_elasticity"] is not None]
    assert found and all(math.isfinite(r["price_low"]) and r["price_low"] <= r["price_high"] for r in found)
