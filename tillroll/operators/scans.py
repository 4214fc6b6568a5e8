"""Ordered scans per key that stay parallel when one key is huge.

A per-key window (``Window.partitionBy(key).orderBy(ts)``) sends every row of
a key to one task: a scripted device with a tenth of all clickstream rows
would make one task sort a tenth of the data. These scans split each key's
rows into time chunks (one hour by default) and run the window per
(key, chunk). What crosses a chunk boundary (the previous row's value, a
running count, the last marker seen) is carried by a small table with one row
per (key, chunk), scanned per key and joined back on (key, chunk), null keys
matching each other as a window's partitions treat them, so no row is
dropped. The row-level work is partitioned by (key, chunk), so a hot key is
spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SECONDS = 3600


def time_chunk(ts_col: str, seconds: int = CHUNK_SECONDS) -> Column:
    """Chunk number of an instant: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("long")


#: Column that names a row's key and chunk. As a struct it is never null, so null keys meet, and the windows, the
#: per-chunk totals and the join on it all use the rows as one shuffle dealt them.
AT = "__at"


def _place(key: str, chunk: Column) -> Column:
    return F.struct(F.col(key).alias("key"), chunk.alias("chunk"))


def _chunks():
    return Window.partitionBy(F.col(f"{AT}.key")).orderBy(F.col(f"{AT}.chunk"))


def sessionize(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int,
               chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Gap-based sessions per ``key``.

    Rows are ordered by (ts, tiebreak). A session starts at the key's first
    row and at every row more than ``gap_seconds`` after the previous row.
    Adds ``session_no`` (1, 2, ... per key), ``event_seq`` (position within
    its session) and ``is_start``.

    Inside a chunk, all starts but the first row's are known from the chunk
    alone; whether the first row starts a session follows from the chunks' first
    and last instants.
    """
    def starts(at: Column, previous: Column) -> Column:
        return previous.isNull() | (F.unix_micros(at) - F.unix_micros(previous) > F.lit(gap_seconds * 1_000_000))

    inside = Window.partitionBy(AT).orderBy(ts, tiebreak)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn(AT, _place(key, time_chunk(ts, chunk_seconds)))
    d = d.select("*", F.row_number().over(inside).alias("__li"), F.lag(ts).over(inside).alias("__prev"))
    d = d.withColumn("__start", (F.col("__li") > 1) & starts(F.col(ts), F.col("__prev")))
    started = F.when(F.col("__start"), F.col("__li"))
    d = d.select("*", F.sum(F.col("__start").cast("long")).over(so_far).alias("__run_starts"),
                 F.max(started).over(so_far).alias("__run_start_li"))

    per_chunk = d.groupBy(AT).agg(F.count(F.lit(1)).alias("__n"), F.min(ts).alias("__first_ts"), F.max(ts).alias("__last_ts"),
                                  F.count(started).alias("__ns"), F.max(started).alias("__ls")).select("*", f"{AT}.*")
    chunks = Window.partitionBy("key").orderBy("chunk")
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    opened = per_chunk.select("*", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
                              starts(F.col("__first_ts"), F.lag("__last_ts").over(chunks)).alias("__opens"))
    first_start = F.when(F.col("__opens"), F.col("__offset") + 1)
    carry = opened.select(AT, "__offset", "__opens",
                          F.coalesce(F.sum(F.col("__ns") + F.col("__opens").cast("long")).over(before), F.lit(0)).alias("__starts_before"),
                          F.max(F.coalesce(F.col("__offset") + F.col("__ls"), first_start)).over(before).alias("__carry_start"))
    start = F.coalesce(F.col("__offset") + F.col("__run_start_li"), first_start, F.col("__carry_start"))
    return d.join(carry, AT).select(
        *df.columns, F.when(F.col("__li") == 1, F.col("__opens")).otherwise(F.col("__start")).alias("is_start"),
        (F.col("__starts_before") + F.col("__opens").cast("long") + F.col("__run_starts")).cast("int").alias("session_no"),
        (F.col("__offset") + F.col("__li") - start + 1).cast("int").alias("event_seq"))


def last_markers_before(df: DataFrame, key: str, order: Sequence[Column], chunk: Column,
                        specs: Sequence[tuple[Column, Column, str]]) -> DataFrame:
    """Several "latest marker strictly before" lookups in one chunked scan.

    ``specs`` holds (marker, value, out) triples; for every row and triple,
    ``out`` is the ``value`` of the latest row strictly before it within
    ``key`` whose ``marker`` is true. ``order`` must be a total order within
    the key (compared as a struct); ``chunk`` must be non-decreasing along it.
    All lookups share one window per (key, chunk) and one carry table.
    """
    ordered = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order)])
    d = df.withColumn(AT, _place(key, chunk)).withColumn("__ord", ordered)
    for n, (marker, value, _) in enumerate(specs):
        d = d.withColumn(f"__m{n}", marker).withColumn(f"__v{n}", value)
    lw = Window.partitionBy(AT).orderBy("__ord").rowsBetween(Window.unboundedPreceding, -1)
    locals_ = [F.last(F.when(F.col(f"__m{n}"), F.col(f"__v{n}")), ignorenulls=True).over(lw).alias(f"__l{n}")
               for n in range(len(specs))]
    # Per chunk: the last marker of each kind; every chunk then takes the last one of earlier chunks.
    per_chunk = d.groupBy(AT).agg(
        *[F.max(F.when(F.col(f"__m{n}"), F.struct("__ord", F.col(f"__v{n}").alias("v")))).alias(f"__p{n}")
          for n in range(len(specs))])
    cw = _chunks().rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(AT, *[F.last(f"__p{n}", ignorenulls=True).over(cw).alias(f"__c{n}")
                                   for n in range(len(specs))])
    joined = d.select("*", *locals_).join(carry, AT)
    for n, (_, _, out) in enumerate(specs):
        joined = joined.withColumn(out, F.coalesce(F.col(f"__l{n}"), F.col(f"__c{n}.v")))
    drop = [AT, "__ord"] + [f"__{x}{n}" for n in range(len(specs)) for x in ("m", "v", "l", "c")]
    return joined.drop(*drop)


def last_marker_before(df: DataFrame, key: str, order: Sequence[Column], chunk: Column, marker: Column,
                       value: Column, out: str) -> DataFrame:
    """For every row: ``value`` of the latest marker row strictly before it within ``key``."""
    return last_markers_before(df, key, order, chunk, [(marker, value, out)])


def running_sums(df: DataFrame, key: str, order: Sequence[Column], chunk: Column, sums: dict[str, Column]) -> DataFrame:
    """Running sums within ``key`` in ``order``, up to and including each row, one for each name in ``sums``.

    ``chunk`` must be non-decreasing along ``order``. Sums inside a chunk are
    a window per (key, chunk); earlier chunks contribute their totals through
    a small per-(key, chunk) table.
    """
    names = list(sums)
    ordered = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order)])
    d = df.withColumns({AT: _place(key, chunk), "__ord": ordered} | {f"__val{k}": sums[name] for k, name in enumerate(names)})
    lw = Window.partitionBy(AT).orderBy("__ord").rowsBetween(Window.unboundedPreceding, 0)
    totals = d.groupBy(AT).agg(*(F.sum(f"__val{k}").alias(f"__tot{k}") for k in range(len(names))))
    cw = _chunks().rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(AT, *(F.coalesce(F.sum(f"__tot{k}").over(cw), F.lit(0)).alias(f"__before{k}")
                                for k in range(len(names))))
    local = d.select("*", *(F.sum(f"__val{k}").over(lw).alias(f"__local{k}") for k in range(len(names))))
    joined = local.join(carry, AT)
    added = {name: F.col(f"__before{k}") + F.col(f"__local{k}") for k, name in enumerate(names)}
    return joined.withColumns(added).drop(AT, "__ord", *(f"__{part}{k}" for part in ("val", "local", "before")
                                                         for k in range(len(names))))


def running_sum(df: DataFrame, key: str, order: Sequence[Column], chunk: Column, value: Column, out: str) -> DataFrame:
    """One running sum; see ``running_sums``."""
    return running_sums(df, key, order, chunk, {out: value})
