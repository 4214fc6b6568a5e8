"""Readers for the raw shop tables kept as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import apply_job_conf
from .schemas import SCHEMAS


class ShopTables:
    """Access to the raw tables under one folder: ``<base>/<table>.parquet``.

    Every read uses the declared schema, so Parquet column pruning and filter
    pushdown apply and no schema inference pass is needed.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        apply_job_conf(spark)

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a raw table folder (or file glob) as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
