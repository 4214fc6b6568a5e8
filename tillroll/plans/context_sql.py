"""Reference SQL (DuckDB dialect) for the shopper context of purchases, used by the tests."""

from .clickstream_sql import CLEAN_EVENTS_SQL
from .purchases_sql import PURCHASE_CURRENT_STATE_SQL, PURCHASE_STATUS_HISTORY_SQL
from .shoppers_sql import SHOPPER_HISTORY_SCD2_SQL

PURCHASE_SHOPPER_CONTEXT_SQL = f"""
WITH p AS MATERIALIZED (SELECT purchase_id, shopper_id, placed_at FROM ({PURCHASE_CURRENT_STATE_SQL}) WHERE shopper_id IS NOT NULL),
v AS MATERIALIZED ({SHOPPER_HISTORY_SCD2_SQL}),
paid AS MATERIALIZED (SELECT purchase_id, min(updated_at) AS at FROM ({PURCHASE_STATUS_HISTORY_SQL})
                      WHERE status IN ('paid', 'shipped') GROUP BY 1),
failed AS (SELECT p.shopper_id, p.placed_at, y.paid_at FROM payments y JOIN p USING (purchase_id) WHERE y.status = 'failed'),
e AS MATERIALIZED (SELECT shopper_id, event_ts FROM ({CLEAN_EVENTS_SQL}) WHERE shopper_id IS NOT NULL),
earlier AS (
  SELECT p.purchase_id, count(*) AS n, count(*) FILTER (WHERE paid.at < p.placed_at) AS n_paid, max(q.placed_at) AS last_at
  FROM p JOIN p q ON q.shopper_id = p.shopper_id AND q.placed_at < p.placed_at LEFT JOIN paid ON paid.purchase_id = q.purchase_id
  GROUP BY 1
), f AS (
  SELECT p.purchase_id, count(*) AS n FROM p JOIN failed ON failed.shopper_id = p.shopper_id
    AND failed.placed_at < p.placed_at AND failed.paid_at < p.placed_at GROUP BY 1
), w AS (
  SELECT p.purchase_id, count(*) AS n FROM p JOIN e ON e.shopper_id = p.shopper_id AND e.event_ts < p.placed_at
    AND e.event_ts >= p.placed_at - INTERVAL 7 DAY GROUP BY 1
)
SELECT p.purchase_id, p.shopper_id, p.placed_at, v.segment, v.country_code, coalesce(earlier.n, 0) AS n_earlier,
  coalesce(earlier.n_paid, 0) AS n_earlier_paid, coalesce(f.n, 0) AS n_earlier_failed,
  (epoch_us(p.placed_at) - epoch_us(earlier.last_at)) / 3.6e9 AS hours_since_last, coalesce(w.n, 0) AS n_events_7d
FROM p LEFT JOIN v ON v.shopper_id = p.shopper_id AND v.valid_from <= p.placed_at AND (v.valid_to IS NULL OR v.valid_to > p.placed_at)
LEFT JOIN earlier USING (purchase_id) LEFT JOIN f USING (purchase_id) LEFT JOIN w USING (purchase_id)
"""
