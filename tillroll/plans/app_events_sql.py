"""Reference SQL (DuckDB dialect) for the phone app's events, used by the tests."""

APP_EVENT_INGEST_SQL = """
WITH uploads AS (SELECT * FROM app_uploads QUALIFY row_number() OVER (PARTITION BY upload_id) = 1),
places AS (SELECT *, unnest(range(1, len(events) + 1)) AS place FROM uploads),
rows AS (
  SELECT * EXCLUDE (events), events[place] AS e, lower(regexp_replace(events[place].type, '^\\s+|\\s+$', '', 'g')) AS event_type
  FROM places
)
SELECT install_id, e.seq AS seq, e.at + (received_at - sent_at) AS event_ts, event_type, shopper_id, e.product_id AS product_id,
  e.purchase_id AS purchase_id, e.search_text AS search_text, upload_id
FROM rows
WHERE e.seq IS NOT NULL AND e.at IS NOT NULL AND event_type IN ('page_view', 'search', 'product_view', 'add_to_cart',
  'remove_from_cart', 'begin_checkout', 'purchase', 'signup', 'login')
QUALIFY row_number() OVER (PARTITION BY install_id, e.seq ORDER BY received_at, upload_id, place) = 1
"""
