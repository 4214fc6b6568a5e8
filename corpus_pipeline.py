"""From raw documents to a training mix: quality rules, repeated passages, near-duplicates, benchmark leaks, source weights.

Each stage works on all documents that the one before it kept and is written
before the next one starts, so a failed run loses one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontaminate import without_leaks
from tillroll.llm.fertility import good_documents, vocabulary_path
from tillroll.llm.lines import cleaned_documents
from tillroll.llm.mixing import cycling_weights, mixed_documents
from tillroll.llm.simhash import one_of_each_group
from tillroll.llm.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the surface rules and their language's token bands."""
    return good_documents(docs, vocabulary_path())


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere; exact and near copies stay whole, for the next stage."""
    return cleaned_documents(docs, whole_copies=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, repeated so that sources meet their weights."""
    return mixed_documents(docs, cycling_weights(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
