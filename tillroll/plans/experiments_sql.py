"""Reference SQL (DuckDB dialect) for the experiment read-outs, used by the tests.

DuckDB has no normal or Student-t distribution functions, so the SQL for the
tests stops at the test statistics; the tests derive p-values from them in
Python and compare.
"""

from .purchases_sql import COMPLETED_FACTS_SQL, PURCHASE_FACTS_SQL

AB_ASSIGNMENTS_CLEAN_SQL = """
WITH a AS (SELECT *, lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS v FROM ab_assignments)
SELECT experiment_key, shopper_id, arg_min(v, {'a': assigned_at, 'i': assignment_id}) AS variant,
  min(assigned_at) AS assigned_at, CAST(count(*) AS INTEGER) AS n_assignments, count(DISTINCT v) > 1 AS switched
FROM a GROUP BY ALL
"""

STABLE_SQL = f"SELECT * FROM ({AB_ASSIGNMENTS_CLEAN_SQL}) WHERE NOT switched"

OUTCOMES_SQL = f"""
WITH s AS ({STABLE_SQL}),
wp AS (
  SELECT s.experiment_key, s.shopper_id, min(f.placed_at) AS first_purchase_at, sum(f.goods_usd) AS revenue
  FROM s JOIN ({COMPLETED_FACTS_SQL}) f ON f.shopper_id = s.shopper_id AND f.placed_at >= s.assigned_at
    AND f.placed_at < s.assigned_at + INTERVAL 14 DAY
  GROUP BY ALL
)
SELECT s.*, wp.first_purchase_at, wp.first_purchase_at IS NOT NULL AS converted,
  coalesce(CAST(wp.revenue AS DOUBLE), 0.0) AS revenue
FROM s LEFT JOIN wp USING (experiment_key, shopper_id)
"""

AB_CONVERSION_STATS_SQL = f"""
WITH g AS (
  SELECT experiment_key, count(*) FILTER (WHERE variant = 'control') AS n_c,
    count(*) FILTER (WHERE variant = 'treatment') AS n_t,
    count(*) FILTER (WHERE variant = 'control' AND converted) AS x_c,
    count(*) FILTER (WHERE variant = 'treatment' AND converted) AS x_t
  FROM ({OUTCOMES_SQL}) GROUP BY 1
), p AS (SELECT *, x_c / n_c AS p_c, x_t / n_t AS p_t, (x_c + x_t) / (n_c + n_t) AS pool FROM g),
d AS (SELECT *, p_t - p_c AS diff, sqrt(p_c * (1 - p_c) / n_c + p_t * (1 - p_t) / n_t) AS se,
        sqrt(pool * (1 - pool) * (1 / n_c + 1 / n_t)) AS den FROM p)
SELECT experiment_key, n_c, n_t, x_c, x_t, p_c, p_t, diff, diff - 1.959964 * se AS ci_low,
  diff + 1.959964 * se AS ci_high, CASE WHEN den > 0 THEN diff / den END AS z
FROM d
"""

AB_REVENUE_STATS_SQL = f"""
WITH g AS (
  SELECT experiment_key, count(*) FILTER (WHERE variant = 'control') AS n_c,
    count(*) FILTER (WHERE variant = 'treatment') AS n_t,
    avg(revenue) FILTER (WHERE variant = 'control') AS mean_c, avg(revenue) FILTER (WHERE variant = 'treatment') AS mean_t,
    stddev_samp(revenue) FILTER (WHERE variant = 'control') AS sd_c,
    stddev_samp(revenue) FILTER (WHERE variant = 'treatment') AS sd_t
  FROM ({OUTCOMES_SQL}) GROUP BY 1
), v AS (SELECT *, sd_c * sd_c / n_c AS vc, sd_t * sd_t / n_t AS vt FROM g)
SELECT experiment_key, n_c, n_t, mean_c, mean_t, sd_c, sd_t, mean_t - mean_c AS diff,
  CASE WHEN n_c >= 2 AND n_t >= 2 AND vc + vt > 0 THEN (mean_t - mean_c) / sqrt(vc + vt) END AS t,
  CASE WHEN n_c >= 2 AND n_t >= 2 AND vc + vt > 0
       THEN (vc + vt) * (vc + vt) / (vc * vc / (n_c - 1) + vt * vt / (n_t - 1)) END AS df
FROM v
"""

AB_SAMPLE_RATIO_STATS_SQL = f"""
WITH g AS (
  SELECT experiment_key, count(*) FILTER (WHERE variant = 'control') AS n_c,
    count(*) FILTER (WHERE variant = 'treatment') AS n_t, count(*) FILTER (WHERE switched) AS n_switched
  FROM ({AB_ASSIGNMENTS_CLEAN_SQL}) WHERE variant IN ('control', 'treatment') GROUP BY 1
)
SELECT *, (power(n_c - (n_c + n_t) / 2.0, 2) + power(n_t - (n_c + n_t) / 2.0, 2)) / ((n_c + n_t) / 2.0) AS chi2 FROM g
"""

AB_DAILY_CUMULATIVE_SQL = f"""
WITH o AS ({OUTCOMES_SQL}),
st AS (SELECT experiment_key, min(CAST(assigned_at AT TIME ZONE 'UTC' AS DATE)) AS d0 FROM o GROUP BY 1),
vs AS (SELECT DISTINCT experiment_key, variant FROM o),
g AS (
  SELECT vs.experiment_key, vs.variant,
    CAST(unnest(generate_series(st.d0, DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day
  FROM vs JOIN st USING (experiment_key) WHERE st.d0 <= DATE '2025-06-30'
), c AS (
  SELECT g.experiment_key, g.variant, g.day,
    (SELECT count(*) FROM o WHERE o.experiment_key = g.experiment_key AND o.variant = g.variant
       AND CAST(o.assigned_at AT TIME ZONE 'UTC' AS DATE) <= g.day) AS cum_assigned,
    (SELECT count(*) FROM o WHERE o.experiment_key = g.experiment_key AND o.variant = g.variant AND o.converted
       AND CAST(o.first_purchase_at AT TIME ZONE 'UTC' AS DATE) <= g.day) AS cum_converted
  FROM g
)
SELECT *, CASE WHEN cum_assigned > 0 THEN cum_converted / cum_assigned END AS cum_rate FROM c
"""

AB_GUARDRAILS_SQL = f"""
WITH s AS ({STABLE_SQL}),
r AS (SELECT DISTINCT purchase_id FROM payments WHERE status = 'refunded'),
p AS (
  SELECT s.experiment_key, s.variant, f.status, f.is_completed, f.total_usd, r.purchase_id IS NOT NULL AS refunded
  FROM s JOIN ({PURCHASE_FACTS_SQL}) f ON f.shopper_id = s.shopper_id AND f.placed_at >= s.assigned_at
    AND f.placed_at < s.assigned_at + INTERVAL 14 DAY
  LEFT JOIN r ON r.purchase_id = f.purchase_id
), g AS (
  SELECT experiment_key, variant, count(*) AS n_purchases,
    (count(*) FILTER (WHERE status = 'cancelled')) / count(*) AS cancel_rate,
    (count(*) FILTER (WHERE is_completed AND refunded)) / nullif(count(*) FILTER (WHERE is_completed), 0) AS refund_rate,
    avg(CAST(total_usd AS DOUBLE)) FILTER (WHERE is_completed) AS aov_usd
  FROM p GROUP BY ALL
)
SELECT v.experiment_key, v.variant, coalesce(g.n_purchases, 0) AS n_purchases, g.cancel_rate, g.refund_rate, g.aov_usd
FROM (SELECT DISTINCT experiment_key, variant FROM s) v LEFT JOIN g USING (experiment_key, variant)
"""

AB_SEGMENT_BREAKDOWN_SQL = f"""
WITH o AS ({OUTCOMES_SQL}),
j AS (
  SELECT o.experiment_key, coalesce(sh.segment, 'unknown') AS segment,
    coalesce(upper(regexp_replace(sh.country_code, '^\\s+|\\s+$', '', 'g')), 'unknown') AS country_code,
    o.variant, o.converted
  FROM o LEFT JOIN shoppers sh ON sh.shopper_id = o.shopper_id
)
SELECT experiment_key, segment, country_code, variant, count(*) AS n_assigned,
  count(*) FILTER (WHERE converted) AS n_converted, (count(*) FILTER (WHERE converted)) / count(*) AS rate
FROM j GROUP BY ALL
"""
