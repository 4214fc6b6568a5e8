"""Payment reminders: any order of the two streams, restarts and replays give the same table."""

import os

import pytest

from tests.oracle import assert_same, duck
from tillroll.streaming import reminders as R
from tillroll.streaming.reminders_sql import STREAM_UNPAID_PURCHASES_SQL


def test_one_pass_matches_reference_sql(spark, data_root):
    for name in ("sf0.01", "odd"):
        base = os.path.join(data_root, name)
        assert assert_same(R.stream_unpaid_purchases(spark, base), duck(base), STREAM_UNPAID_PURCHASES_SQL) > 0


def test_late_payment_settles_nothing_but_is_noted(spark, tmp_path):
    # Made-up purchases: paid in time, paid late after a failure, cancelled late, unknown to the purchase feed.
    purchases = spark.sql("""SELECT id AS purchase_id, 9L AS shopper_id, TIMESTAMP '2025-01-01 10:00:00' AS placed_at, status,
        updated_at, updated_at AS ingested_at FROM VALUES (1L, 'placed', TIMESTAMP '2025-01-01 10:00:00'),
        (2L, 'placed', TIMESTAMP '2025-01-01 10:00:00'), (3L, 'placed', TIMESTAMP '2025-01-01 10:00:00'),
        (3L, 'cancelled', TIMESTAMP '2025-01-01 11:00:01') AS t(id, status, updated_at)""")
    payments = spark.sql("""SELECT * FROM VALUES (1L, 1L, TIMESTAMP '2025-01-01 11:00:00', 'captured'),
        (2L, 2L, TIMESTAMP '2025-01-01 10:30:00', 'failed'), (3L, 2L, TIMESTAMP '2025-01-01 12:00:00', 'captured'),
        (4L, 7L, TIMESTAMP '2025-01-01 12:00:00', 'failed') AS t(payment_id, purchase_id, paid_at, status)""")
    progress = R.purchase_progress(purchases.union(purchases), payments.union(payments))
    write = R.reminder_writer(str(tmp_path))
    for batch in (0, 0, 1):
        write(progress, batch)
    rows = R.open_reminders(spark, str(tmp_path)).selectExpr("purchase_id", "n_failed", "hour(paid_late_at) AS hour").collect()
    assert sorted(map(tuple, rows)) == [(2, 1, 12), (3, 0, None)]
