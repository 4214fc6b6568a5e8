"""Exact order statistics (medians, percentiles, ranks) per group.

Values are first counted per (group, value) with a hash aggregate, so repeated
values and hot groups are combined map-side before any shuffle. Each group's
distinct values are then cut into bands at approximate quantiles (a mergeable
sketch per group), so the bands of one group hold about equally many distinct
values. Counting rows per band and summing over the (few) bands of a group
tells which band holds each wanted rank; only those bands are ordered, each
in its own window partition. A group holding a third of all rows is thus
ordered in many small tasks, never one, and the result is exact whatever the
cut points are: the band is a monotone function of the value, so ties stay
together and bands never interleave.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scalars import join_null_safe, with_total

RANK_BANDS = 256
CUT_ACCURACY = 10_000


def values_at_ranks(df: DataFrame, keys: Sequence[str], value: str,
                    ranks: dict[str, Callable[[Column], Column]],
                    bands: int = RANK_BANDS) -> DataFrame:
    """Per group: ``n`` and, for each name in ``ranks``, the value at that 1-based rank.

    ``ranks`` maps an output name to a function of the group size ``n``
    returning the rank (ascending order of ``value``). Null values are ignored.
    """
    keys, whole = list(keys), not keys
    if whole:
        df, keys = df.withColumn("__all", F.lit(0)), ["__all"]
    non_null = df.where(F.col(value).isNotNull())
    counts = non_null.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    fractions = [i / bands for i in range(1, bands)]
    # One row per group: the sketch is built map-side and merged, never a group's raw values.
    cuts = counts.groupBy(*keys).agg(F.percentile_approx(value, fractions, CUT_ACCURACY).alias("__cuts"))
    band = F.size(F.filter(F.col("__cuts"), lambda c: c < F.col(value))).cast("int")
    banded = join_null_safe(counts, cuts, keys).withColumn("__b", band).drop("__cuts")
    per_band = banded.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    # At most ``bands`` rows per group: the ordered pass here is over bands, not values.
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_band
               .withColumn("__off", F.coalesce(F.sum("__bc").over(before), F.lit(0)))
               .withColumn("n", F.sum("__bc").over(Window.partitionBy(*keys))))
    holds = [(F.col("__off") < rank_of(F.col("n"))) & (rank_of(F.col("n")) <= F.col("__off") + F.col("__bc"))
             for rank_of in ranks.values()]
    hit = F.lit(False)
    for h in holds:
        hit = hit | h
    targets = offsets.where(hit).select(*keys, "__b", "__off", "n")
    # Only the bands that hold a wanted rank are ordered, one window partition per (group, band).
    inside = Window.partitionBy(*keys, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (join_null_safe(banded, targets, keys + ["__b"])
              .withColumn("__hi", F.col("__off") + F.sum("__c").over(inside))
              .withColumn("__lo", F.col("__hi") - F.col("__c")))
    picks = []
    for name, rank_of in ranks.items():
        k = rank_of(F.col("n"))
        picks.append(F.max(F.when((F.col("__lo") < k) & (k <= F.col("__hi")), F.col(value))).alias(name))
    got = ranked.groupBy(*keys).agg(F.first("n").alias("n"), *picks)
    return got.drop("__all") if whole else got


def median_rank_low(n: Column) -> Column:
    return F.floor((n + 1) / 2).cast("long")


def median_rank_high(n: Column) -> Column:
    return (F.floor(n / 2) + 1).cast("long")


def ceil_rank(fraction_tenths: int) -> Callable[[Column], Column]:
    """Rank of the smallest value with at least ``fraction_tenths``/10 of values at or below it."""
    return lambda n: F.floor((n * fraction_tenths + 9) / 10).cast("long")


def medians(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
            extra: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per group, as double."""
    ranks = {"__m1": median_rank_low, "__m2": median_rank_high, **(extra or {})}
    got = values_at_ranks(df, keys, value, ranks)
    mid = (F.col("__m1").cast("double") + F.col("__m2").cast("double")) / 2
    return got.withColumn(out, mid).drop("__m1", "__m2")


def count_strictly_less(df: DataFrame, value: str, out: str, total: str = "n_all", bands: int = RANK_BANDS) -> DataFrame:
    """For every distinct value: rows with a strictly smaller value, and all rows.

    A parallel prefix sum: distinct values are cut into ``bands`` at
    approximate quantiles, so outliers don't crowd one band; each band's count
    is summed over the bands below it, and inside a band values are ordered in
    a window of their own. The result is exact whatever the cut points are.
    """
    non_null = df.where(F.col(value).isNotNull())
    counts = non_null.groupBy(value).agg(F.count(F.lit(1)).alias("__c"))
    fractions = [i / bands for i in range(1, bands)]
    cuts = counts.agg(F.percentile_approx(value, fractions, CUT_ACCURACY).alias("__cuts"))
    band = F.size(F.filter(F.col("__cuts"), lambda c: c < F.col(value))).cast("int")
    banded = with_total(counts, cuts).withColumn("__b", band).drop("__cuts")
    per_band = banded.groupBy("__b").agg(F.sum("__c").alias("__bc"))
    # One row per band: the ordered pass is over bands only.
    offsets = per_band.select("__b", F.coalesce(F.sum("__bc").over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    inside = Window.partitionBy("__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (banded.join(F.broadcast(offsets), "__b")
              .select(value, (F.col("__off") + F.coalesce(F.sum("__c").over(inside), F.lit(0))).alias(out)))
    return with_total(ranked, non_null.agg(F.count(F.lit(1)).alias(total)))
