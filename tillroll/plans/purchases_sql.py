"""Reference SQL (DuckDB dialect) for the purchase tables, used by the tests.

Each constant computes the same table as the job of the same name, written
independently in plain SQL over the raw tables registered as views. Shared
inputs are defined once and embedded as subqueries.
"""

DAILY_USD_RATES_SQL = """
WITH f AS (SELECT DISTINCT currency, rate_date, usd_per_unit FROM currency_rates),
b AS (SELECT currency, min(rate_date) AS first_day FROM f GROUP BY currency),
l AS (SELECT max(rate_date) AS last_day FROM f),
days AS (
  SELECT b.currency, CAST(d.day AS DATE) AS rate_day
  FROM b CROSS JOIN l, LATERAL (SELECT unnest(generate_series(b.first_day, l.last_day, INTERVAL 1 DAY)) AS day) d
)
SELECT d.currency, d.rate_day,
  last_value(f.usd_per_unit IGNORE NULLS) OVER (
    PARTITION BY d.currency ORDER BY d.rate_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS usd_per_unit,
  f.usd_per_unit IS NULL AS is_carried
FROM days d LEFT JOIN f ON f.currency = d.currency AND f.rate_date = d.rate_day
"""

PURCHASE_CURRENT_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id ORDER BY updated_at DESC, ingested_at DESC, status DESC,
      shopper_id DESC NULLS LAST, placed_at DESC NULLS LAST, channel DESC NULLS LAST, currency DESC NULLS LAST,
      coupon_code DESC NULLS LAST, shipping_fee DESC NULLS LAST, ship_to DESC NULLS LAST) AS rn
  FROM purchases
), versions AS (
  SELECT purchase_id, count(DISTINCT (status, updated_at)) AS n_versions FROM purchases GROUP BY purchase_id
)
SELECT r.purchase_id, r.shopper_id, r.placed_at, r.status, r.updated_at AS status_at, r.channel, r.currency,
  nullif(upper(regexp_replace(r.coupon_code, '^\\s+|\\s+$', '', 'g')), '') AS coupon_code,
  r.shipping_fee, r.ship_to.country AS ship_country, CAST(v.n_versions AS INTEGER) AS n_versions
FROM ranked r JOIN versions v USING (purchase_id)
WHERE r.rn = 1
"""

PURCHASE_STATUS_HISTORY_SQL = """
WITH d AS (
  SELECT purchase_id, status, updated_at, min(ingested_at) AS first_ing FROM purchases GROUP BY ALL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at, first_ing, status) AS seq FROM d
)
SELECT purchase_id, CAST(seq AS INTEGER) AS seq, status, updated_at,
  lag(status) OVER w AS prev_status,
  CAST(floor((epoch_us(updated_at) - epoch_us(lag(updated_at) OVER w)) / 1000000) AS BIGINT) AS secs_in_prev
FROM s
WINDOW w AS (PARTITION BY purchase_id ORDER BY seq)
"""

PURCHASE_LINES_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_lines),
p AS (SELECT DISTINCT product_id FROM products),
u AS (SELECT DISTINCT purchase_id FROM purchases)
SELECT d.purchase_id, d.line_no, d.product_id, d.quantity, d.unit_price, d.discount_pct,
  CASE WHEN d.quantity <= 0 THEN CAST(0 AS DECIMAL(14,2))
       ELSE CAST(round(CAST(d.quantity AS DECIMAL(10,0)) * d.unit_price
                       * (CAST(100 AS DECIMAL(5,2)) - coalesce(d.discount_pct, CAST(0 AS DECIMAL(5,2))))
                       * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(14,2)) END AS line_amount,
  d.quantity <= 0 AS bad_quantity,
  p.product_id IS NULL AS unknown_product,
  u.purchase_id IS NULL AS unknown_purchase,
  NOT (d.quantity <= 0 OR p.product_id IS NULL OR u.purchase_id IS NULL) AS is_valid
FROM d LEFT JOIN p ON d.product_id = p.product_id
LEFT JOIN u ON d.purchase_id = u.purchase_id
"""

PURCHASE_FACTS_SQL = f"""
WITH cs AS ({PURCHASE_CURRENT_STATE_SQL}),
lc AS ({PURCHASE_LINES_CLEAN_SQL}),
agg AS (
  SELECT purchase_id, count(*) AS n_lines, sum(quantity) AS n_units, sum(line_amount) AS goods_amount
  FROM lc WHERE quantity > 0 GROUP BY purchase_id
),
base AS (
  SELECT cs.*, CAST(cs.placed_at AT TIME ZONE 'UTC' AS DATE) AS placed_date,
    agg.n_lines, agg.n_units, CAST(coalesce(agg.goods_amount, 0) AS DECIMAL(14,2)) AS goods
  FROM cs LEFT JOIN agg USING (purchase_id)
),
fx AS (SELECT DISTINCT currency, rate_date, usd_per_unit FROM currency_rates),
rated AS (
  SELECT base.*, fx.usd_per_unit AS usd_rate
  FROM base ASOF LEFT JOIN fx ON base.currency = fx.currency AND base.placed_date >= fx.rate_date
)
SELECT purchase_id, shopper_id, placed_at, placed_date, status, status IN ('paid', 'shipped') AS is_completed,
  channel, currency, CAST(coalesce(n_lines, 0) AS INTEGER) AS n_lines, CAST(coalesce(n_units, 0) AS BIGINT) AS n_units,
  goods AS goods_amount, shipping_fee, CAST(goods + shipping_fee AS DECIMAL(14,2)) AS total_amount,
  CAST(usd_rate AS DECIMAL(18,8)) AS usd_rate,
  CAST(round(goods * usd_rate, 2) AS DECIMAL(18,2)) AS goods_usd,
  CAST(round(CAST(goods + shipping_fee AS DECIMAL(14,2)) * usd_rate, 2) AS DECIMAL(18,2)) AS total_usd
FROM rated
"""

PURCHASE_LIFECYCLE_CHECK_SQL = f"""
WITH h AS ({PURCHASE_STATUS_HISTORY_SQL}),
per AS (
  SELECT purchase_id, CAST(count(*) AS INTEGER) AS n_versions, count(DISTINCT updated_at) AS n_instants,
    min(updated_at) FILTER (WHERE status = 'placed') AS placed_at,
    min(updated_at) FILTER (WHERE status = 'paid') AS paid_at,
    min(updated_at) FILTER (WHERE status = 'shipped') AS shipped_at,
    min(updated_at) FILTER (WHERE status = 'cancelled') AS cancelled_at,
    max(updated_at) AS last_at
  FROM h GROUP BY purchase_id
), flagged AS (
  SELECT purchase_id, n_versions, list_filter([
    CASE WHEN placed_at IS NULL THEN 'missing_placed' END,
    CASE WHEN shipped_at IS NOT NULL AND paid_at IS NULL THEN 'shipped_unpaid' END,
    CASE WHEN cancelled_at IS NOT NULL AND last_at > cancelled_at THEN 'change_after_cancel' END,
    CASE WHEN n_versions > n_instants THEN 'conflicting_status' END,
    CASE WHEN coalesce(paid_at < placed_at OR shipped_at < placed_at, false)
           OR coalesce(shipped_at < paid_at, false) THEN 'out_of_order' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM per
)
SELECT * FROM flagged WHERE len(issues) > 0
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH cs AS ({PURCHASE_CURRENT_STATE_SQL}),
lc AS ({PURCHASE_LINES_CLEAN_SQL}),
goods AS (SELECT purchase_id, sum(line_amount) AS goods FROM lc WHERE quantity > 0 GROUP BY purchase_id),
pay AS (
  SELECT purchase_id,
    sum(amount) FILTER (WHERE status = 'captured') AS captured,
    sum(amount) FILTER (WHERE status = 'refunded') AS refunded,
    count(*) FILTER (WHERE status = 'failed') AS n_failed,
    count(*) FILTER (WHERE status = 'captured') AS n_captured
  FROM payments GROUP BY purchase_id
), j AS (
  SELECT coalesce(cs.purchase_id, pay.purchase_id) AS purchase_id, cs.status AS current_status,
    CASE WHEN cs.purchase_id IS NOT NULL THEN CAST(coalesce(goods.goods, 0) + cs.shipping_fee AS DECIMAL(14,2)) END
      AS expected_amount,
    CAST(coalesce(pay.captured, 0) AS DECIMAL(14,2)) AS captured_amount,
    CAST(-coalesce(pay.refunded, 0) AS DECIMAL(14,2)) AS refunded_amount,
    CAST(coalesce(pay.n_failed, 0) AS INTEGER) AS n_failed,
    cs.purchase_id IS NULL AS orphan, coalesce(pay.n_captured, 0) AS n_captured,
    pay.purchase_id IS NOT NULL AS has_payment
  FROM cs LEFT JOIN goods ON cs.purchase_id = goods.purchase_id
  FULL OUTER JOIN pay ON cs.purchase_id = pay.purchase_id
)
SELECT purchase_id, current_status, expected_amount, captured_amount, refunded_amount, n_failed,
  CASE WHEN orphan THEN 'orphan_payment' WHEN n_captured = 0 THEN 'unpaid'
       WHEN captured_amount = expected_amount THEN 'match' ELSE 'mismatch' END AS recon_status
FROM j
WHERE current_status IN ('paid', 'shipped') OR has_payment
"""

# Completed purchases of the fact table, for the marts' reference SQL.
COMPLETED_FACTS_SQL = f"SELECT * FROM ({PURCHASE_FACTS_SQL}) WHERE is_completed"
