"""Reference SQL (DuckDB dialect) for restated revenue, used by the tests: each report is drawn up by itself."""

from .purchases_sql import PURCHASE_FACTS_SQL

REVENUE_RESTATEMENT_SQL = f"""
WITH f AS MATERIALIZED (SELECT purchase_id, placed_date, goods_usd, is_completed FROM ({PURCHASE_FACTS_SQL})),
k AS (SELECT unnest([0, 1, 3, 7]) AS days_after),
known AS (
  SELECT f.purchase_id, k.days_after, arg_max(p.status, {{'u': p.updated_at, 'i': p.ingested_at, 's': p.status}}) AS status
  FROM f JOIN purchases p USING (purchase_id), k
  WHERE p.ingested_at AT TIME ZONE 'UTC' < f.placed_date + to_days(k.days_after + 1) GROUP BY 1, 2
), j AS (
  SELECT f.*, k.days_after, coalesce(known.status IN ('paid', 'shipped'), false) AS was
  FROM f CROSS JOIN k LEFT JOIN known ON known.purchase_id = f.purchase_id AND known.days_after = k.days_after
)
SELECT placed_date, days_after, CAST(coalesce(sum(goods_usd) FILTER (WHERE was), 0) AS DECIMAL(28,2)) AS known_usd,
  CAST(coalesce(sum(goods_usd) FILTER (WHERE is_completed), 0) AS DECIMAL(28,2)) AS final_usd,
  count(*) FILTER (WHERE was <> is_completed) AS n_changed
FROM j GROUP BY 1, 2
"""
