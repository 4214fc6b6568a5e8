"""Pick one row per key by a total ordering, as an aggregation.

``max(struct(order..., payload...))`` is evaluated as a hash aggregate with a
map-side partial step, so a hot key is pre-combined in every task before the
shuffle instead of being sorted whole inside one task (as a
``row_number`` window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              payload: Sequence[str], extra_aggs: Sequence[Column] = (), earliest: bool = False) -> DataFrame:
    """One row per ``keys``: the payload of the row with the largest ``order``.

    ``order`` entries are column names or Column expressions. Ties on the
    whole ``order`` are broken by the payload columns in the given order, so
    the result is deterministic. ``earliest=True`` picks the smallest instead.
    """
    order_cols = [F.col(c).alias(f"__o{i}") if isinstance(c, str) else c.alias(f"__o{i}")
                  for i, c in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(p).alias(p) for p in payload])
    pick = F.min(packed) if earliest else F.max(packed)
    out = df.groupBy(*keys).agg(pick.alias("__pick"), *extra_aggs)
    return out.select(*keys, *[F.col(f"__pick.{p}").alias(p) for p in payload],
                      *[a for a in out.columns if a not in set(keys) | {"__pick"}])
