"""Reference SQL (DuckDB dialect) for deliveries, used by the tests."""

from .purchases_sql import PURCHASE_CURRENT_STATE_SQL

GOOD_PARCELS_SQL = f"""
SELECT s.*, c.placed_at, c.ship_country, CAST(s.delivered_at AT TIME ZONE 'UTC' AS DATE) > s.promised_on AS missed
FROM (SELECT DISTINCT * FROM shipments) s JOIN ({PURCHASE_CURRENT_STATE_SQL}) c USING (purchase_id)
WHERE s.delivered_at IS NULL OR s.delivered_at >= s.shipped_at
"""

PURCHASE_DELIVERIES_SQL = f"""
SELECT purchase_id, CAST(count(*) AS INTEGER) AS n_parcels, CAST(count(delivered_at) AS INTEGER) AS n_delivered,
  min(shipped_at) AS first_shipped_at, CASE WHEN count(delivered_at) = count(*) THEN max(delivered_at) END AS delivered_at,
  CASE WHEN count(delivered_at) = count(*) THEN (epoch_us(max(delivered_at)) - epoch_us(any_value(placed_at))) / 3.6e9 END AS door_h,
  coalesce(bool_or(missed), false) AS is_late
FROM ({GOOD_PARCELS_SQL}) GROUP BY purchase_id
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT *, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 AS h,
    upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) AS c, coalesce(upper(ship_country), 'none') AS country
  FROM ({GOOD_PARCELS_SQL})
)
SELECT c AS carrier, country AS ship_country, count(*) AS n_parcels, count(delivered_at) AS n_delivered, median(h) AS median_h,
  quantile_disc(h, 0.9) AS p90_h, avg(CAST(missed AS INTEGER)) AS late_share
FROM g GROUP BY 1, 2
"""
