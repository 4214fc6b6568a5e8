"""Purchase tables against their reference SQL, on generated and odd data."""

import os

import pytest

from tillroll.plans import purchases as P
from tillroll.plans import purchases_sql as S
from tests.oracle import assert_same, duck

CASES = {
    "daily_usd_rates": (P.daily_usd_rates, S.DAILY_USD_RATES_SQL),
    "purchase_current_state": (P.purchase_current_state, S.PURCHASE_CURRENT_STATE_SQL),
    "purchase_status_history": (P.purchase_status_history, S.PURCHASE_STATUS_HISTORY_SQL),
    "purchase_lines_clean": (P.purchase_lines_clean, S.PURCHASE_LINES_CLEAN_SQL),
    "purchase_facts": (P.purchase_facts, S.PURCHASE_FACTS_SQL),
    "purchase_lifecycle_check": (P.purchase_lifecycle_check, S.PURCHASE_LIFECYCLE_CHECK_SQL),
    "payment_reconciliation": (P.payment_reconciliation, S.PAYMENT_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = CASES[name]
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0
