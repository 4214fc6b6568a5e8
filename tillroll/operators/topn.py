"""Exact top-N rows per group that stays parallel when one group is huge.

A plain ``row_number()`` window over a group sorts every row of the group in
one task. Here rows are first ranked inside (group, salt) slices, where the
salt is a hash of columns that make the order total, and only each slice's
first N rows go on to the final per-group ranking. Every row of a group's
true top N is also in the top N of its own slice, so the result is exact, and
the final window sees at most ``buckets`` x N rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str,
                    salt_cols: Sequence[str], buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..``n`` (no gaps, no shared ranks) per group of ``keys`` by ``order``.

    ``order`` must be a total order within a group, ending in ``salt_cols``
    (or columns that determine them), so equal rows cannot straddle slices.
    """
    keys = list(keys)
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    in_slice = Window.partitionBy(*keys, "__salt").orderBy(*order)
    kept = salted.withColumn("__r", F.row_number().over(in_slice)).where(F.col("__r") <= F.lit(n))
    whole = Window.partitionBy(*keys).orderBy(*order)
    return (kept.withColumn(rank, F.row_number().over(whole).cast("int")).where(F.col(rank) <= F.lit(n))
            .drop("__salt", "__r"))
