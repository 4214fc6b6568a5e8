"""Reference SQL (DuckDB dialect) for the catalog jobs, used by the tests."""

from .purchases_sql import COMPLETED_FACTS_SQL, PURCHASE_LINES_CLEAN_SQL

CATEGORY_NAMES_SQL = """
WITH RECURSIVE c AS (
  SELECT category_id, parent_id, name, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS tname FROM categories
), walk AS (
  SELECT category_id, category_id AS node, parent_id AS up, [tname] AS names FROM c
  UNION ALL
  SELECT w.category_id, p.category_id, p.parent_id, list_prepend(p.tname, w.names)
  FROM walk w JOIN c p ON w.up = p.category_id
), fin AS (
  SELECT category_id, arg_max(node, len(names)) AS root_id, arg_max(names, len(names)) AS names
  FROM walk GROUP BY category_id
)
SELECT fin.category_id, fin.root_id, c.name, fin.names FROM fin JOIN c USING (category_id)
"""

CATEGORY_PATHS_SQL = f"""
SELECT category_id, root_id, CAST(len(names) AS INTEGER) AS depth, name, array_to_string(names, ' > ') AS path
FROM ({CATEGORY_NAMES_SQL})
"""

PRODUCT_CATALOG_SQL = f"""
WITH cn AS ({CATEGORY_NAMES_SQL}),
r AS (
  SELECT currency, arg_max(usd_per_unit, rate_date) AS rate FROM currency_rates
  WHERE rate_date <= DATE '2025-06-30' GROUP BY currency
)
SELECT p.product_id, p.sku, p.title, p.brand, array_to_string(cn.names, ' > ') AS category_path,
  cn.names[1] AS top_category, CAST(round(p.list_price * r.rate, 2) AS DECIMAL(18,2)) AS list_price_usd,
  CAST(len(list_distinct(p.tags)) AS INTEGER) AS n_tags, list_sort(list_distinct(p.tags)) AS tags_sorted,
  p.is_active
FROM products p LEFT JOIN cn ON p.category_id = cn.category_id LEFT JOIN r ON p.currency = r.currency
"""

VALUED_LINES_SQL = f"""
SELECT lc.purchase_id, lc.product_id, lc.quantity, lc.line_amount * f.usd_rate AS v
FROM ({PURCHASE_LINES_CLEAN_SQL}) lc JOIN ({COMPLETED_FACTS_SQL}) f USING (purchase_id)
WHERE lc.quantity > 0
"""

CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH cn AS ({CATEGORY_NAMES_SQL}),
l AS ({VALUED_LINES_SQL}),
t AS (
  SELECT l.*, CASE WHEN cn.names IS NULL THEN 'unknown' ELSE cn.names[1] END AS top_category,
    cn.names[2] AS mid_category, cn.names[3] AS leaf_category
  FROM l LEFT JOIN products p ON l.product_id = p.product_id LEFT JOIN cn ON p.category_id = cn.category_id
)
SELECT CAST(3 - bit_count(grouping(top_category, mid_category, leaf_category)) AS INTEGER) AS grouping_level,
  top_category, mid_category, leaf_category, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT purchase_id) AS n_purchases, CAST(round(sum(v), 2) AS DECIMAL(28,2)) AS revenue_usd
FROM t GROUP BY ROLLUP (top_category, mid_category, leaf_category)
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH l AS ({VALUED_LINES_SQL}),
per AS (
  SELECT p.category_id, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units,
    CAST(round(sum(l.v), 2) AS DECIMAL(28,2)) AS revenue_usd
  FROM l JOIN products p ON l.product_id = p.product_id
  WHERE p.category_id IN (SELECT category_id FROM categories)
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY units DESC, revenue_usd DESC, product_id) AS rk
  FROM per
)
SELECT category_id, CAST(rk AS INTEGER) AS rank, product_id, units, revenue_usd FROM r WHERE rk <= 5
"""
