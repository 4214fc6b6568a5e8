"""Reference SQL (DuckDB dialect) for timelines and purchase documents, used by the tests."""

from .clickstream_sql import CLEAN_EVENTS_SQL
from .purchases_sql import PURCHASE_CURRENT_STATE_SQL, PURCHASE_LINES_CLEAN_SQL, PURCHASE_STATUS_HISTORY_SQL

SHOPPER_TIMELINE_SQL = f"""
WITH buyer AS (SELECT purchase_id, shopper_id FROM ({PURCHASE_CURRENT_STATE_SQL})),
done AS (
  SELECT shopper_id, signup_ts AS activity_at, 'account' AS source, 'signup' AS activity, shopper_id AS ref_id FROM shoppers
  UNION ALL SELECT shopper_id, changed_at, 'change', op, change_id FROM (SELECT DISTINCT * FROM shopper_updates)
  UNION ALL SELECT shopper_id, updated_at, 'purchase', status, purchase_id
    FROM ({PURCHASE_STATUS_HISTORY_SQL}) JOIN buyer USING (purchase_id)
  UNION ALL SELECT shopper_id, paid_at, 'payment', status, payment_id FROM payments JOIN buyer USING (purchase_id)
  UNION ALL SELECT shopper_id, delivered_at, 'delivery', 'delivered', shipment_id
    FROM (SELECT DISTINCT * FROM shipments) JOIN buyer USING (purchase_id) WHERE delivered_at IS NOT NULL
  UNION ALL SELECT shopper_id, assigned_at, 'experiment', experiment_key, assignment_id FROM ab_assignments
  UNION ALL SELECT shopper_id, event_ts, 'web', event_type, event_id FROM ({CLEAN_EVENTS_SQL})
)
SELECT shopper_id, row_number() OVER (PARTITION BY shopper_id ORDER BY activity_at, source, ref_id, activity) AS seq,
  activity_at, source, activity, ref_id
FROM done WHERE shopper_id IS NOT NULL
"""

PURCHASE_DOCUMENTS_SQL = f"""
WITH history AS (
  SELECT purchase_id, list(struct_pack(seq, status, updated_at) ORDER BY seq) AS history
  FROM ({PURCHASE_STATUS_HISTORY_SQL}) GROUP BY purchase_id
), lines AS (
  SELECT purchase_id, list(struct_pack(line_no, product_id, title, quantity, unit_price, discount_pct, line_amount)
    ORDER BY line_no, product_id, quantity, unit_price, discount_pct NULLS FIRST) AS lines
  FROM ({PURCHASE_LINES_CLEAN_SQL}) LEFT JOIN (SELECT product_id, title FROM products) USING (product_id) GROUP BY purchase_id
), paid AS (
  SELECT purchase_id, list(struct_pack(payment_id, paid_at, method, status, amount, currency) ORDER BY paid_at, payment_id) AS payments
  FROM payments GROUP BY purchase_id
), parcels AS (
  SELECT purchase_id, list(struct_pack(shipment_id, carrier, shipped_at, delivered_at) ORDER BY shipped_at, shipment_id) AS parcels
  FROM (SELECT DISTINCT * FROM shipments) GROUP BY purchase_id
)
SELECT purchase_id, shopper_id, placed_at, status, history, coalesce(lines, []) AS lines, coalesce(payments, []) AS payments,
  coalesce(parcels, []) AS parcels
FROM ({PURCHASE_CURRENT_STATE_SQL}) JOIN history USING (purchase_id) LEFT JOIN lines USING (purchase_id)
LEFT JOIN paid USING (purchase_id) LEFT JOIN parcels USING (purchase_id)
"""
