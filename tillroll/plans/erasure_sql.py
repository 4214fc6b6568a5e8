"""Reference SQL (DuckDB dialect) for the log of erased shoppers, used by the tests."""

from .shoppers_sql import SHOPPER_CDC_MERGE_SQL


def _count(table: str, label: str) -> str:
    return f"(SELECT count(*) FROM {table} t WHERE t.shopper_id = d.shopper_id) AS {label}"


SHOPPER_DATA_ERASURE_SQL = f"""
WITH d AS (SELECT shopper_id, max(changed_at) AS deleted_at FROM shopper_updates WHERE op = 'delete' GROUP BY 1),
live AS MATERIALIZED ({SHOPPER_CDC_MERGE_SQL})
SELECT d.shopper_id, d.deleted_at, {_count('shoppers', 'n_profiles')}, {_count('shopper_updates', 'n_changes')},
  {_count('ab_assignments', 'n_assignments')}, {_count('web_events', 'n_events')}, {_count('purchases', 'n_purchase_rows')}
FROM d WHERE d.shopper_id NOT IN (SELECT shopper_id FROM live)
"""
