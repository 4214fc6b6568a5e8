"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir`` and return the written table.

    Later steps read the table instead of repeating the work, and a lost
    executor costs nothing but its running tasks.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
