"""The merged shopper table equals the feed applied at once, however its changes arrive."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans.shopper_table import merge_changes, read_shoppers
from tillroll.plans.shoppers import cdc_merge_from
from tillroll.sources import ShopTables
from tillroll.sources.schemas import SCHEMAS


def rows(df):
    return sorted(map(str, df.collect()))


def test_batches_in_any_order_and_again(spark, sf001, tmp_path):
    t = ShopTables(spark, sf001)
    expected = rows(cdc_merge_from(t.shoppers, t.shopper_updates))
    part = F.pmod(F.xxhash64("change_id"), F.lit(3))
    for batch in (2, 0, 0, 1, 2):
        merge_changes(t.shoppers, t.shopper_updates.where(part == batch), str(tmp_path))
    assert rows(read_shoppers(spark, str(tmp_path))) == expected
    merge_changes(t.shoppers, t.shopper_updates, str(tmp_path))
    assert rows(read_shoppers(spark, str(tmp_path))) == expected


def test_late_changes_and_deletions(spark, tmp_path):
    # Made-up changes: shopper 1 is deleted and its insert arrives again; the insert of shopper 2 arrives after its update.
    def change(number, shopper, op, day, email=None):
        return number, shopper, op, dt.datetime(2025, 1, day), email, None, None, "web"

    def live(*changes):
        merge_changes(nobody, spark.createDataFrame(list(changes), SCHEMAS["shopper_updates"]), str(tmp_path))
        return {r["shopper_id"]: r["email"] for r in read_shoppers(spark, str(tmp_path)).collect()}

    nobody = spark.createDataFrame([], SCHEMAS["shoppers"])
    insert = change(10, 1, "insert", 1, "a@example.com")
    assert live(insert) == {1: "a@example.com"}
    assert live(change(11, 1, "delete", 5), change(12, 2, "update", 4, "new@example.com")) == {}
    assert live(insert) == {}
    assert live(change(13, 2, "insert", 2, "old@example.com")) == {2: "new@example.com"}
    assert live() == {2: "new@example.com"}
