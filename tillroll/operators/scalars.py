"""Attach a table-wide aggregate (a total, a maximum) to every row; join on keys that may be null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Join the one-row result of a global aggregation onto every row of ``df``.

    ``total`` must be an aggregation without grouping keys, which always has
    exactly one row, so broadcasting it is bounded by construction. This keeps
    the rows of ``df`` where they are instead of pulling them into a single
    partition, as a window without a partition would.
    """
    return (df.withColumn("__one", F.lit(1))
            .join(F.broadcast(total.withColumn("__one", F.lit(1))), "__one").drop("__one"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null group is a group)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
