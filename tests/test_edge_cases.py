"""Inputs that once slipped through, and tables that must not change when a job runs again. All rows are made up."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions import jsonprops
from tillroll.functions.stats import student_t_sf2
from tillroll.plans import approx, clickstream, shoppers


def test_text_after_an_object_is_malformed(spark):
    cases = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, '{"a":1} junk': False, '{"a":1}] junk': False, '{"a":1}} junk}': False,
             '{"a":1},{"b":2}': False, '{"a":1},"w":2': False, "[1]": False, "": False, '{"a":': False, None: False}
    table = spark.createDataFrame([(t,) for t in cases], "props string")
    got = table.select("props", jsonprops.is_object(jsonprops.parsed()).alias("ok")).collect()
    assert {r["props"]: r["ok"] for r in got} == cases


def test_country_code_with_line_break_is_bad(spark):
    now = dt.datetime(2025, 1, 1)
    rows = [(1, "a@x.org", "DE", 1980, now, now), (2, "b@x.org", "DE\n", 1980, now, now)]
    table = spark.createDataFrame(rows, "shopper_id long, email string, country_code string, birth_year int, signup_ts timestamp, updated_at timestamp")
    assert [(r["shopper_id"], r["issues"]) for r in shoppers.validation_from(table).collect()] == [(2, ["bad_country"])]


def test_active_days_span_signed_in_events_only(spark):
    days = [dt.date(2025, 1, d) for d in (1, 3, 4, 9)]
    table = spark.createDataFrame([(None, days[0]), (7, days[1]), (7, days[2]), (None, days[3])], "shopper_id long, event_date date")
    assert sorted(r["event_date"] for r in clickstream.active_users_from(table).collect()) == days[1:3]


def test_large_equal_baskets_give_each_pair_once(spark):
    lines = spark.range(10).select(F.col("id").alias("purchase_id"), F.explode(F.sequence(F.lit(1).cast("long"), F.lit(60).cast("long"))).alias("product_id"), F.lit(1).alias("quantity"))
    facts = spark.range(10).select(F.col("id").alias("purchase_id"), F.lit(True).alias("is_completed"))
    pairs = approx.market_basket_pairs_from(facts, lines).collect()
    assert len(pairs) == 60 * 59 // 2 and {(r["n_ab"], r["support"], r["lift"]) for r in pairs} == {(10, 1.0, 1.0)}


def test_t_tail_matches_closed_forms():
    for t in (0.0, 0.3, 1.0, 4.0, 30.0):
        assert student_t_sf2(t, 1) == pytest.approx(1 - 2 / math.pi * math.atan(t), rel=1e-9)
        assert student_t_sf2(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-9, abs=1e-12)
    assert student_t_sf2(1.96, 1e7) == pytest.approx(math.erfc(1.96 / math.sqrt(2)), rel=1e-5)


def test_written_clean_events_are_the_same_after_a_rerun(spark, data_root, tmp_path):
    clean = clickstream.clean_events(clickstream.ShopTables(spark, os.path.join(data_root, "sf0.001")))
    counts = []
    for _ in range(2):
        clickstream.write_clean_events(clean, str(tmp_path / "events"))
        table = spark.read.parquet(str(tmp_path / "events"))
        counts.append(table.agg(F.count("*"), F.sum(F.xxhash64("event_id", "event_ts", "props").cast("decimal(38,0)"))).first())
    assert counts[0] == counts[1] and counts[0][0] == clean.count()
