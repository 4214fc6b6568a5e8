"""Reference SQL (DuckDB dialect) for product search, used by the tests: every matching product is scored."""

from .clickstream_sql import SEARCHES_SQL

WORDS = "regexp_extract_all(lower(nfc_normalize({text})), '[\\p{{L}}\\p{{N}}]+')"

PRODUCT_SEARCH_SQL = f"""
WITH d AS (SELECT product_id, {WORDS.format(text='title')} AS words FROM products WHERE is_active),
n AS (SELECT count(*) AS n, avg(len(words)) AS avg FROM d),
w AS (SELECT product_id, len(words) AS len, unnest(words) AS word FROM d),
tf AS (SELECT word, product_id, len, count(*) AS tf FROM w GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY 1),
q AS (SELECT DISTINCT term, unnest(list_distinct({WORDS.format(text='term')})) AS word FROM ({SEARCHES_SQL}) WHERE term IS NOT NULL),
s AS (
  SELECT q.term, tf.product_id,
    sum(ln(1 + (n.n - df.df + 0.5) / (df.df + 0.5)) * 2.2 * tf.tf / (tf.tf + 1.2 * (0.25 + 0.75 * tf.len / n.avg))) AS score
  FROM q JOIN tf USING (word) JOIN df USING (word), n GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY round(score, 9) DESC, product_id) AS rank FROM s)
SELECT term, CAST(rank AS INTEGER) AS rank, product_id, score FROM r WHERE rank <= 10
"""
