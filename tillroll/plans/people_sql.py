"""Reference SQL (DuckDB dialect) for master profiles and the anonymous release, used by the tests."""

from .purchases_sql import PURCHASE_FACTS_SQL
from .shoppers_sql import NORM_EMAIL, SHOPPER_CDC_MERGE_SQL


def _latest(field: str) -> str:
    return (f"arg_max({field}, {{'t': updated_at, 'i': -shopper_id}}) "
            f"FILTER (regexp_replace({field}, '^\\s+|\\s+$', '', 'g') <> '') AS {field}")


SHOPPER_GOLDEN_RECORDS_SQL = f"""
WITH a AS (SELECT * REPLACE (nullif({NORM_EMAIL}, '') AS email) FROM ({SHOPPER_CDC_MERGE_SQL}))
SELECT min(shopper_id) AS master_id, list(shopper_id ORDER BY shopper_id) AS account_ids, any_value(email) AS email,
  {_latest('full_name')}, {_latest('country_code')}, {_latest('city')}, {_latest('segment')}, min(signup_ts) AS signup_ts
FROM a GROUP BY coalesce(email, 'account ' || shopper_id)
"""

# Without the aliases, which are random.
ANONYMOUS_TRAITS_SQL = f"""
WITH t AS (
  SELECT a.shopper_id, a.segment, a.country_code, CAST(floor(s.birth_year / 10) * 10 AS INTEGER) AS birth_decade
  FROM ({SHOPPER_CDC_MERGE_SQL}) a LEFT JOIN shoppers s USING (shopper_id)
), three AS (SELECT *, count(*) OVER (PARTITION BY segment, country_code, birth_decade) AS n3 FROM t),
two AS (SELECT *, count(*) OVER (PARTITION BY segment, country_code) AS n2 FROM three WHERE n3 < 20),
one AS (SELECT *, count(*) OVER (PARTITION BY segment) AS n1 FROM two WHERE n2 < 20),
released AS (
  SELECT shopper_id, 3 AS detail, segment, country_code, birth_decade FROM three WHERE n3 >= 20
  UNION ALL SELECT shopper_id, 2, segment, country_code, NULL FROM two WHERE n2 >= 20
  UNION ALL SELECT shopper_id, 1, segment, NULL, NULL FROM one WHERE n1 >= 20
), spent AS (SELECT shopper_id, sum(goods_usd) AS usd FROM ({PURCHASE_FACTS_SQL}) WHERE is_completed GROUP BY 1)
SELECT detail, segment, country_code, birth_decade,
  CASE WHEN usd >= 1000 THEN 1000 WHEN usd >= 500 THEN 500 WHEN usd >= 100 THEN 100 ELSE 0 END AS spend_band
FROM released LEFT JOIN spent USING (shopper_id)
"""
