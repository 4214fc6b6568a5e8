"""Reference SQL (DuckDB dialect) for the clickstream jobs, used by the tests."""

from .catalog_sql import VALUED_LINES_SQL

KNOWN_TYPES = ("'page_view', 'search', 'product_view', 'add_to_cart', 'remove_from_cart', "
               "'begin_checkout', 'purchase', 'signup', 'login'")
NORM_TYPE = "lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'))"
IS_OBJECT = "(CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END)"

DISTINCT_EVENTS_SQL = f"""
WITH r AS (
  SELECT *, ({NORM_TYPE} IN ({KNOWN_TYPES}) AND event_ts <= received_ts) AS is_valid FROM web_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY is_valid DESC, event_ts DESC NULLS LAST,
    received_ts DESC NULLS LAST, shopper_id DESC NULLS LAST, device_id DESC NULLS LAST, event_type DESC NULLS LAST,
    page_url DESC NULLS LAST, referrer DESC NULLS LAST, product_id DESC NULLS LAST, purchase_id DESC NULLS LAST,
    props DESC NULLS LAST) AS rn
  FROM r
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

CLEAN_EVENTS_SQL = f"""
SELECT event_id, event_ts, received_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, shopper_id,
  device_id, {NORM_TYPE} AS event_type, page_url, referrer, product_id, purchase_id, props, {IS_OBJECT} AS props_valid
FROM ({DISTINCT_EVENTS_SQL}) WHERE is_valid
"""

INGEST_WEB_EVENTS_SQL = CLEAN_EVENTS_SQL

QUARANTINE_WEB_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT event_id, event_type AS raw_event_type, event_ts, received_ts, props, list_filter([
    CASE WHEN NOT ({NORM_TYPE} IN ({KNOWN_TYPES})) THEN 'unknown_event_type' END,
    CASE WHEN event_ts > received_ts THEN 'event_after_receipt' END,
    CASE WHEN props IS NOT NULL AND NOT {IS_OBJECT} THEN 'malformed_props' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({DISTINCT_EVENTS_SQL})
) WHERE len(reasons) > 0
"""


def _typed(key: str, types: str, value: str) -> str:
    return (f"CASE WHEN {IS_OBJECT} THEN CASE WHEN json_type(props, '$.{key}') IN ({types}) "
            f"THEN {value} END END")


_INT = "'BIGINT', 'UBIGINT'"
_NUM = "'BIGINT', 'UBIGINT', 'DOUBLE'"


def _int(key: str) -> str:
    return _typed(key, _INT, f"TRY_CAST(json_extract_string(props, '$.{key}') AS INTEGER)")


def _str(key: str) -> str:
    return _typed(key, "'VARCHAR'", f"json_extract_string(props, '$.{key}')")


PROPS_SQL_TEMPLATE = """
SELECT event_id, {norm} AS event_type, {query} AS search_query, {results} AS search_results,
  {qty} AS cart_qty, {price} AS cart_price, {items} AS purchase_items, {payment} AS payment_method,
  NOT {obj} AS is_malformed
FROM ({src}) WHERE props IS NOT NULL
"""


def props_sql(src: str) -> str:
    return PROPS_SQL_TEMPLATE.format(
        norm=NORM_TYPE, query=_str("query"), results=_int("results"), qty=_int("qty"),
        price=_typed("price", _NUM, "CAST(json_extract_string(props, '$.price') AS DECIMAL(10,2))"),
        items=_int("items"), payment=_str("payment"), obj=IS_OBJECT, src=src)


EVENT_PROPS_EXTRACT_SQL = props_sql(DISTINCT_EVENTS_SQL)


def _param(name: str) -> str:
    first = f"list_filter(pairs, lambda x: split_part(x, '=', 1) = '{name}')[1]"
    raw = (f"CASE WHEN {first} IS NULL THEN NULL WHEN contains({first}, '=') "
           f"THEN substr({first}, {len(name) + 2}) ELSE '' END")
    return f"url_decode(replace({raw}, '+', '%2B'))"


def url_parameters_sql(src: str) -> str:
    return f"""
WITH q AS (
  SELECT event_id, page_url,
    list_filter(string_split(regexp_extract(page_url, '^[^?]*\\?(.*)$', 1), '&'), lambda x: x <> '') AS pairs
  FROM ({src})
)
SELECT event_id, regexp_extract(page_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?]*)', 1) AS url_path,
  {_param('utm_source')} AS utm_source, {_param('utm_medium')} AS utm_medium,
  {_param('utm_campaign')} AS utm_campaign, {_param('ref')} AS ref,
  len(list_filter(pairs, lambda x: split_part(x, '=', 1) = 'gclid')) > 0 AS has_gclid
FROM q
"""


URL_PARAMETERS_SQL = url_parameters_sql(DISTINCT_EVENTS_SQL)

LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n_events,
  count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000) AS n_late,
  (count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000)) / count(*) AS late_share,
  CAST(max(floor((epoch_us(received_ts) - epoch_us(event_ts)) / 1000000)) AS BIGINT) AS max_delay_s
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY 1
"""

SESSIONIZED_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
l AS (SELECT *, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS prev FROM c),
s AS (SELECT *, (prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800000000) AS is_start FROM l),
n AS (
  SELECT *, CAST(sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY device_id ORDER BY event_ts, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
  FROM s
)
SELECT * EXCLUDE (prev, is_start), device_id || '#' || CAST(session_no AS VARCHAR) AS session_id,
  CAST(row_number() OVER (PARTITION BY device_id, session_no ORDER BY event_ts, event_id) AS INTEGER) AS event_seq
FROM n
"""

SESSIONIZE_EVENTS_SQL = f"""
SELECT event_id, device_id, event_ts, session_no, session_id, event_seq FROM ({SESSIONIZED_SQL})
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, device_id,
  arg_min(shopper_id, {{'t': event_ts, 'i': event_id}}) FILTER (WHERE shopper_id IS NOT NULL) AS shopper_id,
  min(event_ts) AS start_ts, max(event_ts) AS end_ts,
  CAST(floor((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000) AS BIGINT) AS duration_s,
  count(*) AS n_events, count(*) FILTER (WHERE event_type = 'product_view') AS n_product_views,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS n_cart_adds, bool_or(event_type = 'purchase') AS converted,
  arg_min_null(referrer, {{'t': event_ts, 'i': event_id}}) AS entry_referrer
FROM ({SESSIONIZED_SQL}) GROUP BY session_id, device_id
"""

CONVERSION_FUNNEL_SQL = f"""
WITH e AS (
  SELECT CASE WHEN shopper_id IS NOT NULL THEN 's:' || CAST(shopper_id AS VARCHAR) ELSE 'd:' || device_id END AS v,
    event_type, event_ts
  FROM ({CLEAN_EVENTS_SQL}) WHERE event_type IN ('product_view', 'add_to_cart', 'begin_checkout', 'purchase')
), s1 AS (SELECT v, min(event_ts) AS t1 FROM e WHERE event_type = 'product_view' GROUP BY v),
s2 AS (
  SELECT s1.v, s1.t1, min(e.event_ts) AS t FROM s1 JOIN e ON e.v = s1.v AND e.event_type = 'add_to_cart'
    AND e.event_ts > s1.t1 AND e.event_ts <= s1.t1 + INTERVAL 7 DAY GROUP BY ALL
), s3 AS (
  SELECT s2.v, s2.t1, min(e.event_ts) AS t FROM s2 JOIN e ON e.v = s2.v AND e.event_type = 'begin_checkout'
    AND e.event_ts > s2.t AND e.event_ts <= s2.t1 + INTERVAL 7 DAY GROUP BY ALL
), s4 AS (
  SELECT s3.v, s3.t1, min(e.event_ts) AS t FROM s3 JOIN e ON e.v = s3.v AND e.event_type = 'purchase'
    AND e.event_ts > s3.t AND e.event_ts <= s3.t1 + INTERVAL 7 DAY GROUP BY ALL
), c AS (
  SELECT 1 AS step, 'product_view' AS event_type, (SELECT count(*) FROM s1) AS n
  UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'begin_checkout', (SELECT count(*) FROM s3)
  UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)
)
SELECT CAST(step AS INTEGER) AS step, event_type, n AS n_visitors,
  CASE WHEN step = 1 THEN 1.0 ELSE n / lag(n) OVER (ORDER BY step) END AS rate_prev,
  n / first_value(n) OVER (ORDER BY step) AS rate_first
FROM c
"""

HOST = "lower(nullif(regexp_extract({0}, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1), ''))"

LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
p AS (
  SELECT event_id, purchase_id, shopper_id, event_ts FROM c
  WHERE event_type = 'purchase' AND shopper_id IS NOT NULL AND purchase_id IS NOT NULL
), t AS (
  SELECT event_id, shopper_id, event_ts, referrer FROM c
  WHERE shopper_id IS NOT NULL AND referrer IS NOT NULL AND NOT starts_with(referrer, 'https://shop.example.com')
), m AS (
  SELECT p.event_id AS pe, max({{'ts': t.event_ts, 'id': t.event_id}}) AS best
  FROM p JOIN t ON t.shopper_id = p.shopper_id AND t.event_ts < p.event_ts GROUP BY p.event_id
), j AS (
  SELECT p.*, tt.event_id AS tid, tt.event_ts AS tts, tt.referrer AS tref
  FROM p LEFT JOIN m ON m.pe = p.event_id
  LEFT JOIN t tt ON tt.event_id = m.best.id AND m.best.ts >= p.event_ts - INTERVAL 30 DAY
)
SELECT event_id AS purchase_event_id, purchase_id, shopper_id, tid AS touch_event_id, tts AS touch_ts,
  tref AS touch_referrer,
  CASE WHEN tid IS NULL THEN 'direct' ELSE coalesce({HOST.format('tref')}, 'direct') END AS source
FROM j
"""

CAMPAIGN_REPORT_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
u AS ({url_parameters_sql(CLEAN_EVENTS_SQL)})
SELECT u.utm_source, u.utm_medium, u.utm_campaign, count(*) AS n_events, count(DISTINCT c.device_id) AS n_devices,
  count(DISTINCT c.shopper_id) AS n_shoppers, min(c.event_ts) AS first_ts, max(c.event_ts) AS last_ts
FROM c JOIN u USING (event_id) WHERE u.utm_source IS NOT NULL
GROUP BY ALL
"""

SEARCHES_SQL = f"""
SELECT c.event_id, c.device_id, c.event_ts, p.search_results,
  nullif(lower(regexp_replace(regexp_replace(nfc_normalize(p.search_query), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')),
         '') AS term
FROM ({CLEAN_EVENTS_SQL}) c JOIN ({props_sql(CLEAN_EVENTS_SQL)}) p USING (event_id)
WHERE c.event_type = 'search' AND p.search_query IS NOT NULL
"""

SEARCH_TERMS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
s AS (SELECT * FROM ({SEARCHES_SQL}) WHERE term IS NOT NULL),
f AS (
  SELECT s.event_id, EXISTS (
    SELECT 1 FROM c v WHERE v.event_type = 'product_view' AND v.device_id = s.device_id
      AND v.event_ts > s.event_ts AND v.event_ts <= s.event_ts + INTERVAL 10 MINUTE) AS followed
  FROM s
)
SELECT term, count(*) AS n_searches, count(DISTINCT device_id) AS n_devices, avg(search_results) AS avg_results,
  (count(*) FILTER (WHERE followed)) / count(*) AS view_share
FROM s JOIN f USING (event_id) GROUP BY term
"""

PRODUCT_ENGAGEMENT_SQL = f"""
WITH e AS (
  SELECT product_id, count(*) FILTER (WHERE event_type = 'product_view') AS v,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS a, count(*) FILTER (WHERE event_type = 'remove_from_cart') AS r
  FROM ({CLEAN_EVENTS_SQL}) WHERE product_id IS NOT NULL GROUP BY 1
), s AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS u FROM ({VALUED_LINES_SQL}) GROUP BY 1),
b AS (SELECT coalesce(e.product_id, s.product_id) AS product_id, e.v, e.a, e.r, s.u FROM e FULL OUTER JOIN s
      ON e.product_id = s.product_id)
SELECT b.product_id, coalesce(v, 0) AS n_views, coalesce(a, 0) AS n_cart_adds, coalesce(r, 0) AS n_cart_removes,
  coalesce(u, 0) AS units_sold, CASE WHEN coalesce(v, 0) > 0 THEN coalesce(a, 0) / v END AS cart_rate,
  b.product_id IN (SELECT product_id FROM products) AS in_catalog
FROM b
"""

BOT_DETECTION_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
per AS (
  SELECT device_id, count(*) AS n_events,
    CAST(count(DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS active_days
  FROM c GROUP BY 1
), tot AS (SELECT count(*) AS n FROM c),
f AS (SELECT per.*, n_events / tot.n AS share FROM per, tot WHERE n_events / tot.n >= 0.005 AND active_days >= 30),
ns AS (SELECT device_id, CAST(max(session_no) AS BIGINT) AS n_sessions FROM ({SESSIONIZED_SQL}) GROUP BY 1),
ids AS (SELECT device_id, list_sort(list(DISTINCT shopper_id)) AS ids FROM c WHERE shopper_id IS NOT NULL GROUP BY 1)
SELECT f.device_id, f.n_events, f.share, f.active_days, ns.n_sessions,
  coalesce(ids.ids, CAST([] AS BIGINT[])) AS shopper_ids
FROM f LEFT JOIN ns USING (device_id) LEFT JOIN ids USING (device_id)
"""

ACTIVE_USERS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
a AS (SELECT DISTINCT shopper_id, event_date FROM c WHERE shopper_id IS NOT NULL),
sp AS (SELECT min(event_date) AS d0, max(event_date) AS d1 FROM a),
cal AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS d FROM sp),
g AS (
  SELECT cal.d AS event_date, count(DISTINCT a.shopper_id) FILTER (WHERE a.event_date = cal.d) AS dau,
    count(DISTINCT a.shopper_id) FILTER (WHERE a.event_date >= cal.d - 6) AS wau, count(DISTINCT a.shopper_id) AS mau
  FROM cal LEFT JOIN a ON a.event_date BETWEEN cal.d - 27 AND cal.d GROUP BY cal.d
)
SELECT event_date, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS stickiness FROM g
"""

ABANDONED_CARTS_SQL = f"""
WITH s AS ({SESSIONIZED_SQL}),
sm AS ({SESSION_SUMMARY_SQL}),
p AS ({props_sql(CLEAN_EVENTS_SQL)}),
cart AS (
  SELECT s.session_id, s.event_type, s.product_id, p.cart_qty, p.cart_price
  FROM s LEFT JOIN p USING (event_id) WHERE s.event_type IN ('add_to_cart', 'remove_from_cart')
), per AS (
  SELECT session_id,
    CAST(coalesce(sum(CASE WHEN event_type = 'add_to_cart' THEN CAST(cart_qty AS DECIMAL(10,0)) * cart_price
                           ELSE -(CAST(cart_qty AS DECIMAL(10,0)) * cart_price) END), 0) AS DECIMAL(18,2)) AS cart_value,
    count(DISTINCT product_id) FILTER (WHERE event_type = 'add_to_cart') AS n_products
  FROM cart GROUP BY 1
), ck AS (SELECT DISTINCT session_id FROM s WHERE event_type = 'begin_checkout')
SELECT sm.session_id, sm.shopper_id, sm.start_ts, sm.n_cart_adds, coalesce(per.n_products, 0) AS n_products,
  coalesce(per.cart_value, CAST(0 AS DECIMAL(18,2))) AS cart_value, ck.session_id IS NOT NULL AS reached_checkout
FROM sm LEFT JOIN per USING (session_id) LEFT JOIN ck USING (session_id)
WHERE sm.n_cart_adds >= 1 AND NOT sm.converted
"""
