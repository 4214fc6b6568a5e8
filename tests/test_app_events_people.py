"""App events, master profiles and the anonymous release against reference SQL and their own laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillroll.plans import app_events, people
from tillroll.plans.app_events_sql import APP_EVENT_INGEST_SQL
from tillroll.plans.people_sql import ANONYMOUS_TRAITS_SQL, SHOPPER_GOLDEN_RECORDS_SQL
from tillroll.plans.shoppers import cdc_merge_from
from tillroll.sources import ShopTables
from tillroll.sources.schemas import SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (app_events.app_event_ingest, APP_EVENT_INGEST_SQL), (people.shopper_golden_records, SHOPPER_GOLDEN_RECORDS_SQL),
    (lambda spark, base: people.shopper_anonymous_release(spark, base).drop("alias"), ANONYMOUS_TRAITS_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert assert_same(job(spark, base), duck(base), sql) > 0


def test_events_count_as_first_uploaded(spark, tmp_path):
    def at(minute):
        return dt.datetime(2025, 3, 1, 12, minute)

    # Made-up uploads of a phone whose clock is an hour behind; the second repeats an event, with other content.
    hour = dt.timedelta(hours=1)
    uploads = [
        (2, "a", 7, at(20) - hour, at(20), "ios", [(1, at(1), "login", None, None, None), (2, at(9), " SEARCH\t", None, None, "x")]),
        (1, "a", 7, at(10) - hour, at(10), "ios", [(1, at(1), "Page_View ", None, None, None), (None, at(2), "login", None, None, None),
                                                   (3, None, "heartbeat", None, None, None), None]),
        (3, "b", None, at(5), at(5), "ios", []),
    ]
    rows = spark.createDataFrame(uploads + uploads[1:2], SCHEMAS["app_uploads"])
    for order in (rows, rows.orderBy(F.desc("upload_id"))):
        app_events.write_app_events(order, str(tmp_path / "events"), str(tmp_path / "aside"))
        events = {(r["install_id"], r["seq"]): (r["event_ts"], r["event_type"], r["upload_id"])
                  for r in spark.read.parquet(str(tmp_path / "events")).collect()}
        assert events == {("a", 1): (at(1) + hour, "page_view", 1), ("a", 2): (at(9) + hour, "search", 2)}
        aside = {r["place"]: r["reasons"] for r in spark.read.parquet(str(tmp_path / "aside")).collect()}
        assert aside == {1: ["missing_number"], 2: ["missing_time", "unknown_event_type"],
                         3: ["missing_number", "missing_time", "unknown_event_type"]}


def test_no_uploads_give_no_events(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["app_uploads"]).write.parquet(str(tmp_path / "app_uploads.parquet"))
    assert app_events.app_event_ingest(spark, str(tmp_path)).collect() == []


def test_every_account_has_one_master(spark, sf001, tmp_path):
    t = ShopTables(spark, sf001)
    accounts = cdc_merge_from(t.shoppers, t.shopper_updates)
    people.write_golden_records(accounts, str(tmp_path / "profiles"), str(tmp_path / "members"))
    members = spark.read.parquet(str(tmp_path / "members")).collect()
    assert sorted(r["shopper_id"] for r in members) == sorted(r["shopper_id"] for r in accounts.select("shopper_id").collect())
    assert {r["master_id"] for r in members} == {r["master_id"] for r in spark.read.parquet(str(tmp_path / "profiles")).collect()}


def test_release_singles_nobody_out(spark, sf01, tmp_path):
    release = people.shopper_anonymous_release(spark, sf01)
    assert release.groupBy("detail", *people.TRAITS).count().agg(F.min("count")).first()[0] >= people.GROUP_SIZE
    assert release.select("alias").distinct().count() == release.count()
    again = people.shopper_anonymous_release(spark, sf01)
    assert release.join(again, "alias", "left_semi").isEmpty()
    with pytest.raises(RuntimeError):
        people.publish_release(release.limit(people.GROUP_SIZE - 1), str(tmp_path / "staged"), str(tmp_path / "published"))
    assert not (tmp_path / "published").exists()
