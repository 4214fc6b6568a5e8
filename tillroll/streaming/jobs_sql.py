"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs, used by the tests."""

from ..plans.clickstream_sql import CLEAN_EVENTS_SQL, KNOWN_TYPES, NORM_TYPE
from ..plans.purchases_sql import PURCHASE_CURRENT_STATE_SQL

COUNTED_EVENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn
  FROM (SELECT * REPLACE ({NORM_TYPE} AS event_type) FROM web_events
        WHERE {NORM_TYPE} IN ({KNOWN_TYPES}) AND event_ts <= received_ts
          AND epoch_us(received_ts) - epoch_us(event_ts) <= 7200000000)
) WHERE rn = 1
"""

STREAM_EVENT_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE AS window_end, event_type,
  count(*) AS n_events, count(DISTINCT shopper_id) AS n_shoppers
FROM ({COUNTED_EVENTS_SQL}) GROUP BY ALL
"""

STREAM_ACTIVE_SHOPPERS_SQL = f"""
WITH e AS (SELECT * FROM ({COUNTED_EVENTS_SQL}) WHERE shopper_id IS NOT NULL),
w AS (SELECT e.*, time_bucket(INTERVAL 15 MINUTE, event_ts) - k * INTERVAL 15 MINUTE AS window_start
      FROM e, range(4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT shopper_id) AS n_shoppers,
  count(*) AS n_events
FROM w GROUP BY 1
"""

STREAM_SESSIONS_SQL = f"""
WITH l AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS prev FROM ({COUNTED_EVENTS_SQL})
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY device_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sn
  FROM l
)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_events,
  arg_min(shopper_id, {{'t': event_ts, 'i': event_id}}) FILTER (WHERE shopper_id IS NOT NULL) AS shopper_id,
  bool_or(event_type = 'purchase') AS converted
FROM s GROUP BY device_id, sn
"""

STREAM_CART_ALERTS_SQL = f"""
WITH c AS ({COUNTED_EVENTS_SQL})
SELECT a.event_id, a.device_id, a.shopper_id, a.product_id, a.event_ts AS added_at,
  a.event_ts + INTERVAL 60 MINUTE AS alert_at
FROM c a
WHERE a.event_type = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM c p WHERE p.event_type = 'purchase' AND p.device_id = a.device_id AND p.event_ts > a.event_ts
    AND p.event_ts <= a.event_ts + INTERVAL 60 MINUTE)
"""

STREAM_PURCHASE_STATE_SQL = PURCHASE_CURRENT_STATE_SQL

STREAM_HOURLY_ORDERS_SQL = f"""
SELECT date_trunc('hour', placed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, channel, count(*) AS n_placed,
  count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled, count(*) FILTER (WHERE status = 'shipped') AS n_shipped
FROM ({PURCHASE_CURRENT_STATE_SQL}) GROUP BY ALL
"""

STREAM_PAYMENT_FAILURES_SQL = """
WITH p AS (SELECT DISTINCT payment_id, purchase_id, paid_at, status FROM payments),
f AS (
  SELECT purchase_id, count(*) FILTER (WHERE status = 'failed') AS n_failed,
    min(paid_at) FILTER (WHERE status = 'failed') AS first_failed_at
  FROM p GROUP BY 1
), q AS (
  SELECT DISTINCT x.purchase_id, (y.paid_at <= x.paid_at + INTERVAL 5 MINUTE) AS quick
  FROM p x JOIN p y ON x.purchase_id = y.purchase_id AND x.status = 'failed' AND y.status = 'captured'
    AND y.paid_at >= x.paid_at
), r AS (SELECT purchase_id, bool_or(quick) AS quick, true AS recovered FROM q GROUP BY 1)
SELECT f.purchase_id, f.n_failed, f.first_failed_at, coalesce(r.recovered, false) AS recovered
FROM f LEFT JOIN r USING (purchase_id)
WHERE f.n_failed >= 2 OR coalesce(r.quick, false)
"""

INCREMENTAL_EVENT_INGEST_SQL = CLEAN_EVENTS_SQL
