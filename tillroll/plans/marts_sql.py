"""Reference SQL (DuckDB dialect) for the sales marts, used by the tests."""

from .purchases_sql import (COMPLETED_FACTS_SQL, PURCHASE_CURRENT_STATE_SQL, PURCHASE_FACTS_SQL,
                            PURCHASE_STATUS_HISTORY_SQL)

SEGMENTED_SQL = f"""
SELECT f.*, CASE WHEN f.shopper_id IS NULL THEN 'guest' WHEN s.shopper_id IS NULL THEN 'unknown'
                 ELSE s.segment END AS segment
FROM ({COMPLETED_FACTS_SQL}) f LEFT JOIN shoppers s ON f.shopper_id = s.shopper_id
"""

DAILY_REVENUE_SQL = f"""
SELECT placed_date, channel, count(*) AS n_purchases, count(DISTINCT shopper_id) AS n_buyers,
  CAST(sum(goods_usd) AS DECIMAL(28,2)) AS revenue_usd, CAST(sum(total_usd) AS DOUBLE) / count(*) AS avg_order_usd
FROM ({COMPLETED_FACTS_SQL}) GROUP BY ALL
"""

CHANNEL_MONTH_PIVOT_SQL = f"""
SELECT CAST(date_trunc('month', placed_date) AS DATE) AS month,
  CAST(coalesce(sum(goods_usd) FILTER (WHERE channel = 'web'), 0) AS DECIMAL(28,2)) AS web,
  CAST(coalesce(sum(goods_usd) FILTER (WHERE channel = 'app'), 0) AS DECIMAL(28,2)) AS app,
  CAST(coalesce(sum(goods_usd) FILTER (WHERE channel = 'marketplace'), 0) AS DECIMAL(28,2)) AS marketplace,
  CAST(coalesce(sum(goods_usd) FILTER (WHERE channel = 'phone'), 0) AS DECIMAL(28,2)) AS phone,
  CAST(sum(goods_usd) AS DECIMAL(28,2)) AS total
FROM ({COMPLETED_FACTS_SQL}) GROUP BY 1
"""

MONTHLY_SEGMENT_TREND_SQL = f"""
WITH c AS (SELECT segment, CAST(date_trunc('month', placed_date) AS DATE) AS month, goods_usd FROM ({SEGMENTED_SQL})),
m AS (SELECT segment, month, sum(goods_usd) AS rev FROM c GROUP BY ALL),
sp AS (SELECT segment, min(month) AS first_month FROM m GROUP BY segment HAVING min(month) <= DATE '2025-06-01'),
g AS (
  SELECT segment, CAST(unnest(generate_series(first_month, DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sp
),
fl AS (
  SELECT g.segment, g.month, CAST(coalesce(m.rev, 0) AS DECIMAL(28,2)) AS revenue_usd
  FROM g LEFT JOIN m ON g.segment = m.segment AND g.month = m.month
)
SELECT segment, month, revenue_usd,
  CAST(sum(revenue_usd) OVER (PARTITION BY segment ORDER BY month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_usd,
  CAST(revenue_usd - lag(revenue_usd) OVER (PARTITION BY segment ORDER BY month) AS DECIMAL(28,2)) AS change_usd
FROM fl
"""

COHORT_BASE_SQL = f"""
WITH f AS (
  SELECT shopper_id, CAST(date_trunc('month', placed_date) AS DATE) AS month, goods_usd
  FROM ({COMPLETED_FACTS_SQL}) WHERE shopper_id IS NOT NULL
), first AS (SELECT shopper_id, min(month) AS cohort_month FROM f GROUP BY 1),
act AS (
  SELECT f.shopper_id, first.cohort_month, CAST(date_diff('month', first.cohort_month, f.month) AS INTEGER) AS month_offset,
    f.goods_usd
  FROM f JOIN first USING (shopper_id) WHERE f.month <= DATE '2025-06-01'
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1),
grid AS (
  SELECT cohort_month, cohort_size,
    CAST(unnest(range(0, date_diff('month', cohort_month, DATE '2025-06-01') + 1)) AS INTEGER) AS month_offset
  FROM sizes WHERE cohort_month <= DATE '2025-06-01'
)
"""

COHORT_RETENTION_SQL = COHORT_BASE_SQL + """,
a AS (SELECT cohort_month, month_offset, count(DISTINCT shopper_id) AS n_active FROM act GROUP BY ALL)
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(a.n_active, 0) AS n_active,
  coalesce(a.n_active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN a ON g.cohort_month = a.cohort_month AND g.month_offset = a.month_offset
"""

COHORT_LTV_SQL = COHORT_BASE_SQL + """,
a AS (SELECT cohort_month, month_offset, sum(goods_usd) AS rev FROM act GROUP BY ALL),
j AS (
  SELECT g.cohort_month, g.month_offset, g.cohort_size, CAST(coalesce(a.rev, 0) AS DECIMAL(28,2)) AS revenue_usd
  FROM grid g LEFT JOIN a ON g.cohort_month = a.cohort_month AND g.month_offset = a.month_offset
), c AS (
  SELECT *, CAST(sum(revenue_usd) OVER (PARTITION BY cohort_month ORDER BY month_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cum_revenue_usd
  FROM j
)
SELECT cohort_month, month_offset, cohort_size, revenue_usd, cum_revenue_usd,
  CAST(cum_revenue_usd AS DOUBLE) / cohort_size AS ltv_usd
FROM c
"""

ORDER_VALUE_BY_SEGMENT_SQL = f"""
WITH r AS (
  SELECT segment, total_usd, row_number() OVER (PARTITION BY segment ORDER BY total_usd) AS rn,
    count(*) OVER (PARTITION BY segment) AS n
  FROM ({SEGMENTED_SQL})
)
SELECT segment, count(*) AS n_purchases, CAST(sum(total_usd) AS DOUBLE) / count(*) AS mean_usd,
  (CAST(max(total_usd) FILTER (WHERE rn = (n + 1) // 2) AS DOUBLE)
   + CAST(max(total_usd) FILTER (WHERE rn = n // 2 + 1) AS DOUBLE)) / 2 AS median_usd,
  CAST(max(total_usd) FILTER (WHERE rn = (9 * n + 9) // 10) AS DOUBLE) AS p90_usd
FROM r GROUP BY segment
"""

COUPON_PERFORMANCE_SQL = f"""
SELECT coalesce(cs.coupon_code, 'NONE') AS coupon, count(*) AS n_purchases,
  count(*) FILTER (WHERE f.is_completed) AS n_completed,
  count(*) FILTER (WHERE f.status = 'cancelled') AS n_cancelled,
  (count(*) FILTER (WHERE f.status = 'cancelled')) / count(*) AS cancel_share,
  CAST(coalesce(sum(f.goods_usd) FILTER (WHERE f.is_completed), 0) AS DECIMAL(28,2)) AS revenue_usd
FROM ({PURCHASE_FACTS_SQL}) f JOIN ({PURCHASE_CURRENT_STATE_SQL}) cs USING (purchase_id)
GROUP BY 1
"""

REFUND_RATE_BY_CHANNEL_SQL = f"""
WITH r AS (SELECT purchase_id, sum(amount) AS ra FROM payments WHERE status = 'refunded' GROUP BY 1)
SELECT channel, count(*) AS n_completed, count(r.ra) AS n_refunded, count(r.ra) / count(*) AS refund_rate,
  CAST(coalesce(round(sum(-r.ra * f.usd_rate), 2), 0) AS DECIMAL(28,2)) AS refunded_usd
FROM ({COMPLETED_FACTS_SQL}) f LEFT JOIN r USING (purchase_id)
GROUP BY channel
"""

GUEST_VS_MEMBER_SALES_SQL = f"""
SELECT coalesce(upper(cs.ship_country), 'none') AS ship_country,
  CASE WHEN f.shopper_id IS NULL THEN 'guest' ELSE 'member' END AS buyer_type,
  count(*) AS n_purchases, CAST(sum(f.goods_usd) AS DECIMAL(28,2)) AS revenue_usd,
  CAST(sum(f.n_units) AS DOUBLE) / count(*) AS avg_basket_units
FROM ({COMPLETED_FACTS_SQL}) f JOIN ({PURCHASE_CURRENT_STATE_SQL}) cs USING (purchase_id)
GROUP BY ALL
"""

PAYMENT_METHOD_MIX_SQL = """
WITH fx AS (SELECT DISTINCT currency, rate_date, usd_per_unit FROM currency_rates),
p AS (SELECT *, CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS paid_date FROM payments WHERE status = 'captured'),
r AS (SELECT p.*, fx.usd_per_unit AS rate FROM p ASOF LEFT JOIN fx ON p.currency = fx.currency AND p.paid_date >= fx.rate_date),
g AS (
  SELECT CAST(date_trunc('month', paid_date) AS DATE) AS month, method, count(*) AS n_payments,
    CAST(round(sum(amount * rate), 2) AS DECIMAL(28,2)) AS amount_usd
  FROM r GROUP BY ALL
)
SELECT month, method, n_payments, amount_usd, n_payments / sum(n_payments) OVER (PARTITION BY month) AS share FROM g
"""

PAYMENT_FAILURE_REPORT_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE status IN ('captured', 'failed')),
lc AS (SELECT purchase_id, max(paid_at) AS last_cap FROM p WHERE status = 'captured' GROUP BY 1),
a AS (
  SELECT CAST(date_trunc('month', CAST(p.paid_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, p.method,
    p.status = 'failed' AS failed, p.status = 'failed' AND coalesce(lc.last_cap >= p.paid_at, false) AS rec
  FROM p LEFT JOIN lc USING (purchase_id)
)
SELECT month, method, count(*) AS n_attempts, count(*) FILTER (WHERE failed) AS n_failed,
  count(*) FILTER (WHERE failed) / count(*) AS failure_rate, count(*) FILTER (WHERE rec) AS n_recovered,
  CASE WHEN count(*) FILTER (WHERE failed) > 0
    THEN count(*) FILTER (WHERE rec) / count(*) FILTER (WHERE failed) END AS recovery_rate
FROM a GROUP BY ALL
"""

FULFILMENT_LEAD_TIME_SQL = f"""
WITH x AS (
  SELECT purchase_id, min(updated_at) FILTER (WHERE status = 'paid') AS pa,
    min(updated_at) FILTER (WHERE status = 'shipped') AS sa
  FROM ({PURCHASE_STATUS_HISTORY_SQL}) GROUP BY 1
), l AS (
  SELECT (epoch_us(x.sa) - epoch_us(x.pa)) / 3.6e9 AS lead_h, cs.channel, coalesce(cs.ship_country, 'none') AS ship_country
  FROM x JOIN ({PURCHASE_CURRENT_STATE_SQL}) cs USING (purchase_id)
  WHERE x.pa IS NOT NULL AND x.sa IS NOT NULL
)
SELECT channel, ship_country, count(*) AS n_purchases, avg(lead_h) AS mean_h, median(lead_h) AS median_h,
  max(lead_h) AS max_h
FROM l GROUP BY ALL
"""

FULFILMENT_SLA_REPORT_SQL = f"""
WITH x AS (
  SELECT purchase_id, min(updated_at) FILTER (WHERE status = 'paid') AS pa,
    min(updated_at) FILTER (WHERE status = 'shipped') AS sa
  FROM ({PURCHASE_STATUS_HISTORY_SQL}) GROUP BY 1
), l AS (
  SELECT CASE WHEN x.sa IS NOT NULL THEN (epoch_us(x.sa) - epoch_us(x.pa)) / 3.6e9 END AS lead_h, cs.channel,
    coalesce(cs.ship_country, 'none') AS ship_country
  FROM x JOIN ({PURCHASE_CURRENT_STATE_SQL}) cs USING (purchase_id)
  WHERE x.pa IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY channel, ship_country ORDER BY lead_h NULLS LAST) AS rn,
    count(lead_h) OVER (PARTITION BY channel, ship_country) AS ns
  FROM l
)
SELECT channel, ship_country, count(*) AS n_paid, count(lead_h) AS n_shipped,
  count(*) FILTER (WHERE lead_h <= 24) / count(*) AS share_24h,
  count(*) FILTER (WHERE lead_h <= 48) / count(*) AS share_48h,
  max(lead_h) FILTER (WHERE rn = (ns * 9 + 9) // 10) AS p90_h, max(lead_h) AS worst_h
FROM r GROUP BY ALL
"""

REVENUE_ANOMALIES_SQL = f"""
WITH pd AS (SELECT placed_date AS day, sum(revenue_usd) AS rev FROM ({DAILY_REVENUE_SQL}) GROUP BY 1),
sp AS (SELECT min(day) AS d0, max(day) AS d1 FROM pd),
days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM sp),
s AS (SELECT days.day, coalesce(CAST(pd.rev AS DOUBLE), 0.0) AS revenue_usd FROM days LEFT JOIN pd USING (day)),
w AS (
  SELECT day, revenue_usd, row_number() OVER (ORDER BY day) AS i,
    avg(revenue_usd) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28,
    stddev_samp(revenue_usd) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd_28
  FROM s
), z AS (SELECT *, CASE WHEN sd_28 <> 0 THEN (revenue_usd - mean_28) / sd_28 END AS z FROM w WHERE i > 28)
SELECT day, revenue_usd, mean_28, sd_28, z, coalesce(abs(z) > 3, false) AS is_anomaly FROM z
"""

SHOPPER_RFM_SQL = f"""
WITH b AS (
  SELECT shopper_id, CAST(date_diff('day', max(placed_date), DATE '2025-07-01') AS INTEGER) AS recency_days,
    count(*) AS frequency, CAST(sum(goods_usd) AS DECIMAL(28,2)) AS monetary_usd
  FROM ({COMPLETED_FACTS_SQL}) WHERE shopper_id IS NOT NULL GROUP BY 1
), s AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS sr, rank() OVER (ORDER BY frequency) - 1 AS sf,
    rank() OVER (ORDER BY monetary_usd) - 1 AS sm, count(*) OVER () AS n
  FROM b
)
SELECT shopper_id, recency_days, frequency, monetary_usd,
  CAST(1 + (5 * sr) // n AS INTEGER) AS r_score, CAST(1 + (5 * sf) // n AS INTEGER) AS f_score,
  CAST(1 + (5 * sm) // n AS INTEGER) AS m_score,
  CAST(1 + (5 * sr) // n AS VARCHAR) || CAST(1 + (5 * sf) // n AS VARCHAR) || CAST(1 + (5 * sm) // n AS VARCHAR)
    AS rfm_code
FROM s
"""

REPEAT_PURCHASE_GAP_SQL = f"""
WITH c AS (SELECT * FROM ({SEGMENTED_SQL}) WHERE shopper_id IS NOT NULL),
g AS (
  SELECT segment, (epoch_us(placed_at) - epoch_us(lag(placed_at) OVER (
    PARTITION BY shopper_id ORDER BY placed_at, purchase_id))) / 86400e6 AS gap
  FROM c
), gs AS (
  SELECT segment, count(*) AS n_gaps, avg(gap) AS mean_days, median(gap) AS median_days
  FROM g WHERE gap IS NOT NULL GROUP BY 1
), ps AS (SELECT segment, shopper_id, count(*) AS k FROM c GROUP BY ALL),
sh AS (
  SELECT segment, count(*) FILTER (WHERE k >= 2) AS n_shoppers,
    (count(*) FILTER (WHERE k >= 2)) / count(*) AS repeat_share
  FROM ps GROUP BY 1
)
SELECT segment, n_shoppers, n_gaps, mean_days, median_days, repeat_share FROM gs JOIN sh USING (segment)
"""

TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH f AS (SELECT shopper_id, placed_at FROM ({COMPLETED_FACTS_SQL}) WHERE shopper_id IS NOT NULL),
s AS (SELECT shopper_id, signup_ts FROM shoppers WHERE signup_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
j AS (
  SELECT s.shopper_id, s.signup_ts, min(f.placed_at) AS first_purchase_at
  FROM s LEFT JOIN f ON f.shopper_id = s.shopper_id AND f.placed_at >= s.signup_ts GROUP BY ALL
)
SELECT shopper_id, CAST(date_trunc('week', CAST(signup_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS signup_week,
  first_purchase_at, (epoch_us(first_purchase_at) - epoch_us(signup_ts)) / 86400e6 AS days_to_first,
  coalesce((epoch_us(first_purchase_at) - epoch_us(signup_ts)) / 86400e6 <= 7, false) AS bought_7d
FROM j
"""
