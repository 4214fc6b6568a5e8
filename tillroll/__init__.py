"""tillroll: batch and streaming data jobs for an online shop, written on PySpark.

The package turns the shop's raw feeds (clickstream, purchase status feed,
purchase lines, payments, shopper snapshot and change feed, experiment
assignments, catalog and currency fixings) into clean tables, marts,
experiment read-outs, data-quality reports and simple models.

Layout:

* ``sources``   - declared schemas and readers for the raw tables.
* ``functions`` - column-expression helpers (money, text, JSON, URLs, statistics).
* ``operators`` - reusable DataFrame operators (latest row per key, as-of rate
  lookup, gap sessions, calendar spines, connected components).
* ``plans``     - the jobs themselves, one function per published table or report.
* ``streaming`` - Structured Streaming versions of the live jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
