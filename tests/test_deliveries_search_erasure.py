"""Deliveries, restated revenue, product search and data erasure against reference SQL, brute force and their own laws."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillroll.plans import deliveries, erasure, restatement, search
from tillroll.plans.deliveries_sql import DELIVERY_PERFORMANCE_SQL, PURCHASE_DELIVERIES_SQL
from tillroll.plans.erasure_sql import SHOPPER_DATA_ERASURE_SQL
from tillroll.plans.restatement_sql import REVENUE_RESTATEMENT_SQL
from tillroll.plans.search_sql import PRODUCT_SEARCH_SQL
from tillroll.sources import ShopTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (deliveries.purchase_deliveries, PURCHASE_DELIVERIES_SQL), (deliveries.delivery_performance, DELIVERY_PERFORMANCE_SQL),
    (restatement.revenue_restatement, REVENUE_RESTATEMENT_SQL), (search.product_search, PRODUCT_SEARCH_SQL),
    (erasure.shopper_data_erasure, SHOPPER_DATA_ERASURE_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert assert_same(job(spark, base), duck(base), sql) > 0


def test_parcels_are_delivered_or_set_aside_once(spark, sf001, tmp_path):
    t = ShopTables(spark, sf001)
    parcels = deliveries.checked_parcels(t.shipments, deliveries.current_state_from(t.purchases))
    tables = []
    for _ in range(2):  # a rerun leaves the same tables
        deliveries.write_deliveries(parcels, str(tmp_path / "table"), str(tmp_path / "aside"))
        tables.append([sorted(map(str, spark.read.parquet(str(tmp_path / name)).collect())) for name in ("table", "aside")])
    assert tables[0] == tables[1]
    good = spark.read.parquet(str(tmp_path / "table")).agg(F.sum("n_parcels")).first()[0]
    assert good + len(tables[0][1]) == t.shipments.select("shipment_id").distinct().count()


def test_skipped_words_change_no_rank(spark):
    # Made-up titles of frequent and rare words, so that most terms have words that are left out of the search.
    draw = random.Random(4)
    vocabulary = [f"w{k}" for k in range(40)]
    titles = {k: draw.choices(vocabulary, weights=[1 / (j + 1) for j in range(40)], k=draw.randint(0, 9)) for k in range(600)}
    terms = {" ".join(draw.choices(vocabulary, k=draw.randint(1, 4))) for _ in range(60)} | {"absent", "?!"}
    average = sum(map(len, titles.values())) / len(titles)
    holders = Counter(word for words in titles.values() for word in set(words))

    def score(term, words):
        return sum(math.log(1 + (len(titles) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * words.count(w)
                   / (words.count(w) + 1.2 * (0.25 + 0.75 * len(words) / average)) for w in set(term.split()) & set(words))

    expected = {}
    for term in terms:
        found = sorted((-round(score(term, words), 9), k) for k, words in titles.items() if set(term.split()) & set(words))
        expected |= {(term, rank): k for rank, (_, k) in enumerate(found[:10], 1)}
    products = spark.createDataFrame([(k, " ".join(words)) for k, words in titles.items()], "product_id long, title string")
    best = search.best_products(search.word_index(products), spark.createDataFrame([(term,) for term in terms], "term string"))
    assert {(row["term"], row["rank"]): row["product_id"] for row in best.collect()} == expected


def test_second_erasure_finds_nobody(spark, data_root, tmp_path):
    tables = ShopTables(spark, os.path.join(data_root, "sf0.01"))
    assert erasure.erase_shoppers(tables, str(tmp_path / "first")).count() > 0
    cleaned = ShopTables(spark, str(tmp_path / "first"))
    assert erasure.erase_shoppers(cleaned, str(tmp_path / "second")).count() == 0
    again = ShopTables(spark, str(tmp_path / "second"))
    for name in erasure.COUNTED:
        assert again.read(name).exceptAll(cleaned.read(name)).isEmpty() and again.read(name).count() == cleaned.read(name).count()
    assert cleaned.purchases.count() == tables.purchases.count()
