"""Data-quality reports over the raw shop tables: column profiles and key audits.

Each table is profiled in a single pass: the rows of every distinct value of
every column are counted, and all statistics follow from these counts.
Key audits are keyed aggregations and left joins against distinct key sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import SCHEMAS, SHOP_TABLES, ShopTables

DUPLICATE_CHECKS = [
    ("shoppers", "shopper_id"), ("products", "product_id"), ("products", "sku"), ("payments", "payment_id"),
    ("ab_assignments", "assignment_id"), ("web_events", "event_id"), ("shopper_updates", "change_id"),
]
# (table, column, referenced table, referenced column)
ORPHAN_CHECKS = [
    ("purchase_lines", "purchase_id", "purchases", "purchase_id"),
    ("payments", "purchase_id", "purchases", "purchase_id"),
    ("web_events", "purchase_id", "purchases", "purchase_id"),
    ("purchase_lines", "product_id", "products", "product_id"),
    ("web_events", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("categories", "parent_id", "categories", "category_id"),
    ("purchases", "shopper_id", "shoppers", "shopper_id"),
    ("ab_assignments", "shopper_id", "shoppers", "shopper_id"),
    ("web_events", "shopper_id", "shoppers", "shopper_id"),
]

def distinct_values(df: DataFrame, table: str) -> DataFrame:
    """One row per column position and distinct value of ``df``, null among them, with its number of rows and its text.

    Columns become rows that have one place for each type, not one for each column, so that the tasks that
    count values hold few bytes for each of them.
    """
    fields = df.schema.fields
    types = list(dict.fromkeys([T.StringType(), *(f.dataType for f in fields)]))
    places = ["text", *(f"value{k}" for k in range(1, len(types)))]
    cells = [cell for position, f in enumerate(fields) for cell in (
        F.lit(position), *(F.col(f.name) if f.dataType == kind else F.lit(None).cast(kind) for kind in types))]
    values = df.select(F.stack(F.lit(len(fields)), *cells).alias("position", *places))
    is_null = reduce(Column.__and__, [F.col(place).isNull() for place in places])
    return values.groupBy("position", *places).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), "position", "n", is_null.alias("is_null"), "text")


def column_profile_from(t: ShopTables, tables=SHOP_TABLES) -> DataFrame:
    """One row per top-level column with null, distinct, blank and length statistics."""
    frames = {name: t.read(name) for name in tables}
    values = reduce(DataFrame.unionByName, [distinct_values(df, name) for name, df in frames.items()])
    found = values.groupBy("table_name", "position").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("is_null"), F.col("n"))).alias("n_null"),
        F.count(F.when(~F.col("is_null"), 1)).alias("n_distinct"),
        F.sum(F.when(F.col("text").rlike(r"^\s*$"), F.col("n"))).alias("n_blank"),
        F.min(F.length("text")).alias("min_len"), F.max(F.length("text")).alias("max_len"))
    columns = t.spark.createDataFrame(
        [(name, position, f.name, f.dataType.simpleString()) for name, df in frames.items() for position, f in enumerate(df.schema.fields)],
        "table_name string, position int, column_name string, data_type string")
    # Tables without rows have no values, but their columns are listed, too.
    zero = F.lit(0).cast("bigint")
    return columns.join(F.broadcast(found), ["table_name", "position"], "left").select(
        "table_name", "column_name", "data_type", *(F.coalesce(c, zero).alias(c) for c in ("n_rows", "n_null", "n_distinct")),
        F.when(F.col("data_type") == "string", F.coalesce("n_blank", zero)).alias("n_blank"), "min_len", "max_len")


def _duplicate(t: ShopTables, table: str, col: str) -> DataFrame:
    per = t.read(table).where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("k"))
    return per.agg(F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_checked"),
                   F.count(F.when(F.col("k") > 1, 1)).alias("n_bad")) \
              .select(F.lit("duplicate").alias("check_type"), F.lit(table).alias("table_name"),
                      F.lit(col).alias("column_name"), "n_checked", "n_bad")


def _known_shoppers(t: ShopTables) -> DataFrame:
    inserted = t.shopper_updates.where(F.col("op") == "insert").select("shopper_id")
    return t.shoppers.select("shopper_id").unionByName(inserted).distinct()


def _orphan(t: ShopTables, table: str, col: str, ref_table: str, ref_col: str) -> DataFrame:
    if ref_table == "shoppers":
        keys = _known_shoppers(t).select(F.col("shopper_id").alias("__k"))
    else:
        keys = t.read(ref_table).select(F.col(ref_col).alias("__k")).distinct()
    rows = t.read(table).select(F.col(col).alias("__v")).where(F.col("__v").isNotNull())
    j = rows.join(keys.withColumn("__hit", F.lit(True)), F.col("__v") == F.col("__k"), "left")
    return j.agg(F.count(F.lit(1)).alias("n_checked"), F.count(F.when(F.col("__hit").isNull(), 1)).alias("n_bad")) \
            .select(F.lit("orphan").alias("check_type"), F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"), "n_checked", "n_bad")


def key_audit_from(t: ShopTables) -> DataFrame:
    parts = [_duplicate(t, tb, c) for tb, c in DUPLICATE_CHECKS]
    parts += [_orphan(t, *check) for check in ORPHAN_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls, distinct values and string lengths of every column of every shop table."""
    return column_profile_from(ShopTables(spark, base))


def key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repeated keys and dangling references across the shop tables."""
    return key_audit_from(ShopTables(spark, base))


def _profile_sql(table: str) -> str:
    parts = []
    for f in SCHEMAS[table].fields:
        c = f'"{f.name}"'
        is_str = isinstance(f.dataType, T.StringType)
        blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if is_str else "NULL"
        lo = f"min(length({c}))" if is_str else "NULL"
        hi = f"max(length({c}))" if is_str else "NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(DISTINCT {c}) AS n_distinct, "
            f"CAST({blank} AS BIGINT) AS n_blank, CAST({lo} AS INTEGER) AS min_len, CAST({hi} AS INTEGER) AS max_len "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect) for the tests, generated from the declared schemas.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(name) for name in SHOP_TABLES)

KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'duplicate' AS check_type, '{tb}' AS table_name, '{c}' AS column_name, "
     f"CAST(coalesce(sum(k), 0) AS BIGINT) AS n_checked, count(*) FILTER (WHERE k > 1) AS n_bad "
     f"FROM (SELECT {c}, count(*) AS k FROM {tb} WHERE {c} IS NOT NULL GROUP BY 1)" for tb, c in DUPLICATE_CHECKS]
    + [f"SELECT 'orphan', '{tb}', '{c}', count(*), count(*) FILTER (WHERE NOT hit) FROM "
       f"(SELECT x.{c} IN (SELECT {rc} FROM {rt}"
       + (" UNION SELECT shopper_id FROM shopper_updates WHERE op = 'insert'" if rt == "shoppers" else "")
       + f") AS hit FROM {tb} x WHERE x.{c} IS NOT NULL)" for tb, c, rt, rc in ORPHAN_CHECKS])
