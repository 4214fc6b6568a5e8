"""Reference SQL (DuckDB dialect) for the shopper jobs, used by the tests."""

NORM_EMAIL = "lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))"

SHOPPER_EMAIL_DUPLICATES_SQL = f"""
WITH s AS (SELECT shopper_id, {NORM_EMAIL} AS norm_email FROM shoppers WHERE coalesce({NORM_EMAIL}, '') <> ''),
g AS (SELECT norm_email, count(*) AS group_size, min(shopper_id) AS canonical_shopper_id FROM s GROUP BY 1
      HAVING count(*) >= 2)
SELECT s.shopper_id, s.norm_email, g.group_size, g.canonical_shopper_id FROM s JOIN g USING (norm_email)
"""

SHOPPER_VALIDATION_SQL = f"""
WITH d AS (SELECT shopper_id FROM ({SHOPPER_EMAIL_DUPLICATES_SQL})),
f AS (
  SELECT s.shopper_id, list_filter([
    CASE WHEN s.email IS NULL OR regexp_replace(s.email, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_email' END,
    CASE WHEN d.shopper_id IS NOT NULL THEN 'duplicate_email' END,
    CASE WHEN s.country_code IS NULL OR NOT regexp_full_match(s.country_code, '[A-Z]{{2}}') THEN 'bad_country' END,
    CASE WHEN s.birth_year IS NOT NULL AND NOT (s.birth_year BETWEEN 1905 AND 2012) THEN 'bad_birth_year' END,
    CASE WHEN s.signup_ts > s.updated_at THEN 'signup_after_update' END], lambda x: x IS NOT NULL) AS issues
  FROM shoppers s LEFT JOIN d ON d.shopper_id = s.shopper_id
)
SELECT * FROM f WHERE len(issues) > 0
"""

# The change feed applied with window functions: existence from the latest insert/delete, field values
# from the latest applied change that set the field or deleted the shopper.
APPLIED_CHANGES_SQL = """
WITH feed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY changed_at DESC, shopper_id DESC NULLS LAST,
      op DESC NULLS LAST, email DESC NULLS LAST, country_code DESC NULLS LAST, segment DESC NULLS LAST,
      source DESC NULLS LAST) AS rn
    FROM shopper_updates) WHERE rn = 1
), ch AS (
  SELECT f.*, s.shopper_id IS NOT NULL AS in_snap, s.email AS s_email, s.country_code AS s_cc, s.segment AS s_seg
  FROM feed f LEFT JOIN shoppers s USING (shopper_id)
  WHERE NOT (s.shopper_id IS NOT NULL AND f.changed_at <= s.updated_at)
), e AS (
  SELECT *, coalesce(last_value(CASE WHEN op = 'insert' THEN true WHEN op = 'delete' THEN false END IGNORE NULLS)
    OVER (PARTITION BY shopper_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    in_snap) AS exists_before
  FROM ch
), a AS (
  SELECT *, op = 'insert' OR exists_before AS applied,
    CASE WHEN op = 'insert' THEN true WHEN op = 'delete' THEN false ELSE exists_before END AS exists_after
  FROM e
), v AS (
  SELECT *,
    last_value(CASE WHEN applied AND (op = 'delete' OR email IS NOT NULL)
                    THEN {'gone': op = 'delete', 'v': email} END IGNORE NULLS) OVER w AS le,
    last_value(CASE WHEN applied AND (op = 'delete' OR country_code IS NOT NULL)
                    THEN {'gone': op = 'delete', 'v': country_code} END IGNORE NULLS) OVER w AS lc,
    last_value(CASE WHEN applied AND (op = 'delete' OR segment IS NOT NULL)
                    THEN {'gone': op = 'delete', 'v': segment} END IGNORE NULLS) OVER w AS ls
  FROM a
  WINDOW w AS (PARTITION BY shopper_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *,
  CASE WHEN le IS NULL THEN s_email WHEN le.gone THEN NULL ELSE le.v END AS after_email,
  CASE WHEN lc IS NULL THEN s_cc WHEN lc.gone THEN NULL ELSE lc.v END AS after_country_code,
  CASE WHEN ls IS NULL THEN s_seg WHEN ls.gone THEN NULL ELSE ls.v END AS after_segment
FROM v
"""

SHOPPER_CDC_MERGE_SQL = f"""
WITH c AS ({APPLIED_CHANGES_SQL}),
l AS (
  SELECT shopper_id,
    arg_max({{'x': exists_after, 'e': after_email, 'c': after_country_code, 's': after_segment}},
            {{'t': changed_at, 'i': change_id}}) AS last, max(changed_at) AS last_at,
    bool_or(op = 'delete') AS recreated
  FROM c WHERE applied GROUP BY 1
), j AS (
  SELECT coalesce(s.shopper_id, l.shopper_id) AS shopper_id, s.shopper_id IS NOT NULL AS in_snap, l.last,
    l.last_at, coalesce(l.recreated, false) AS recreated, s.email, s.full_name, s.country_code, s.city, s.segment,
    s.signup_ts, s.updated_at
  FROM shoppers s FULL OUTER JOIN l ON s.shopper_id = l.shopper_id
)
SELECT shopper_id,
  CASE WHEN last IS NULL THEN email ELSE last.e END AS email,
  CASE WHEN last IS NOT NULL AND recreated THEN NULL ELSE full_name END AS full_name,
  upper(regexp_replace(CASE WHEN last IS NULL THEN country_code ELSE last.c END, '^\\s+|\\s+$', '', 'g'))
    AS country_code,
  CASE WHEN last IS NOT NULL AND recreated THEN NULL ELSE city END AS city,
  CASE WHEN last IS NULL THEN segment ELSE last.s END AS segment,
  CASE WHEN last IS NOT NULL AND recreated THEN NULL ELSE signup_ts END AS signup_ts,
  coalesce(last_at, updated_at) AS updated_at
FROM j
WHERE CASE WHEN last IS NULL THEN in_snap ELSE last.x END
"""

SHOPPER_HISTORY_SCD2_SQL = f"""
WITH c AS (SELECT * FROM ({APPLIED_CHANGES_SQL}) WHERE applied),
inst AS (
  SELECT shopper_id, changed_at AS vf,
    arg_max({{'x': exists_after, 'e': after_email, 'c': after_country_code, 's': after_segment}}, change_id) AS st
  FROM c GROUP BY 1, 2
), tl AS (
  SELECT shopper_id, updated_at AS vf, true AS open, email, country_code, segment FROM shoppers
  UNION ALL
  SELECT shopper_id, vf, st.x, st.e, st.c, st.s FROM inst
), w AS (SELECT *, lead(vf) OVER (PARTITION BY shopper_id ORDER BY vf) AS valid_to FROM tl)
SELECT shopper_id, CAST(row_number() OVER (PARTITION BY shopper_id ORDER BY vf) AS INTEGER) AS version, email,
  upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')) AS country_code, segment, vf AS valid_from, valid_to,
  valid_to IS NULL AS is_current
FROM w WHERE open
"""


def _shopper_360_sql() -> str:
    from .clickstream_sql import CLEAN_EVENTS_SQL
    from .experiments_sql import AB_ASSIGNMENTS_CLEAN_SQL
    from .purchases_sql import COMPLETED_FACTS_SQL
    return f"""
WITH cur AS ({SHOPPER_CDC_MERGE_SQL}),
b AS (SELECT shopper_id, count(*) AS n, sum(goods_usd) AS rev, max(placed_at) AS lp
      FROM ({COMPLETED_FACTS_SQL}) WHERE shopper_id IS NOT NULL GROUP BY 1),
e AS (SELECT shopper_id, count(*) AS n, max(event_ts) AS ls, count(DISTINCT device_id) AS nd
      FROM ({CLEAN_EVENTS_SQL}) WHERE shopper_id IS NOT NULL GROUP BY 1),
x AS (SELECT shopper_id, list_sort(list(experiment_key || ':' || variant)) AS ex
      FROM ({AB_ASSIGNMENTS_CLEAN_SQL}) GROUP BY 1)
SELECT cur.shopper_id, cur.segment, cur.country_code, coalesce(b.n, 0) AS n_purchases,
  CAST(coalesce(b.rev, 0) AS DECIMAL(28,2)) AS revenue_usd, b.lp AS last_purchase_at, coalesce(e.n, 0) AS n_events,
  e.ls AS last_seen_at, coalesce(e.nd, 0) AS n_devices, coalesce(x.ex, CAST([] AS VARCHAR[])) AS experiments
FROM cur LEFT JOIN b USING (shopper_id) LEFT JOIN e USING (shopper_id) LEFT JOIN x USING (shopper_id)
"""


SHOPPER_360_SQL = _shopper_360_sql()
