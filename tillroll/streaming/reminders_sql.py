"""Reference SQL (DuckDB dialect) for payment reminders, used by the tests."""

from ..plans.purchases_sql import PURCHASE_CURRENT_STATE_SQL

STREAM_UNPAID_PURCHASES_SQL = f"""
WITH s AS (SELECT purchase_id, shopper_id, placed_at, placed_at + INTERVAL 1 HOUR AS due_at FROM ({PURCHASE_CURRENT_STATE_SQL}))
SELECT purchase_id, shopper_id, placed_at, due_at,
  (SELECT CAST(count(*) AS INTEGER) FROM payments p
   WHERE p.purchase_id = s.purchase_id AND status = 'failed' AND paid_at <= due_at) AS n_failed,
  (SELECT min(paid_at) FROM payments p
   WHERE p.purchase_id = s.purchase_id AND status = 'captured' AND paid_at > due_at) AS paid_late_at
FROM s
WHERE NOT EXISTS (SELECT 1 FROM payments p
                  WHERE p.purchase_id = s.purchase_id AND p.status = 'captured' AND p.paid_at <= due_at)
  AND NOT EXISTS (SELECT 1 FROM purchases c
                  WHERE c.purchase_id = s.purchase_id AND c.status = 'cancelled' AND c.updated_at <= due_at)
"""
