"""Mixing sources to target weights by weighted fair queueing.

Every source's documents are shuffled and queued. A document leaves at its
virtual finish time: the words its source has sent up to its end, divided by
the source's weight. Taking documents in that order until the budget is spent
gives each source its share at every moment, not only in total. A source may
be repeated a few times; once it has nothing left, the others share the rest by
weight.

The time at which the budget is spent follows from one row per source, so
documents aren't counted one after the other: running sums are taken within
hashed slices of a source, over slice totals, and a source with most of the
rows is spread over thousands of slices.

Null and empty texts have no words and are never taken. A null source is a
source of its own, ordered last. Repeated rows are separate documents; rows
with equal ids are ordered by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import word_count

#: Slices of a source's queue; their number bounds the rows that one slice has to sort.
SLICES = 4096
MAX_REPEATS = 3
SEED = 2024


def cycling_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source`` and ``weight``: the given weights in turn, by the sources' order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.lit([float(w) for w in weights])
    return docs.select("source").distinct().select("source", F.get(listed, place % len(weights)).alias("weight"))


def source_targets(sized: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_size``, ``weight`` and ``target`` words of each source.

    The budget is ``share`` of all words. ``sized`` has source and size. Sources
    run out in the order of their last finish time; the budget is spent at the
    first time that suits the sources still sending.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = totals.join(weights.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of"))).drop("__of")
    ends = known.withColumn("ends", max_repeats * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("ends", F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum(max_repeats * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sending = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = share * F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    timed = ends.withColumn("closes", (budget - spent) / sending).withColumn("turn", F.row_number().over(order))
    suits = F.when(F.col("closes") <= F.col("ends"), F.struct("turn", "closes"))
    closing = F.min(suits).over(Window.partitionBy())["closes"]
    last = F.max("ends").over(Window.partitionBy())
    target = F.least(max_repeats * F.col("source_size"), F.col("weight") * F.coalesce(closing, last))
    return timed.select("source", "source_size", "weight", target.cast("double").alias("target"))


def fair_queue(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each document's copies in the mix.

    ``docs``: doc_id, source, text. Returns doc_id, text_hash (with doc_id the
    key of a row), size, source, source_size, target and ``copies``: an array
    of (finish, epoch, words), where the copy at the end of the budget has
    fewer words than the document. Documents outside the mix have none.
    """
    place = F.xxhash64("doc_id", F.lit(SEED))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(F.col("text")).alias("size"),
                       place.alias("place"), F.pmod(place, F.lit(SLICES)).alias("slice"))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.select("source", F.col("slice_size").alias("size")), weights, share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begun = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    begun = begun.join(targets.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of"))).drop("__of")
    begun = begun.withColumnsRenamed({"source": "__source", "slice": "__slice"})
    queue = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    queued = rows.withColumn("ahead", F.coalesce(F.sum("size").over(queue), F.lit(0))).join(
        begun, F.col("source").eqNullSafe(F.col("__source")) & (F.col("slice") == F.col("__slice")))
    queued = queued.withColumn("ahead", F.col("ahead") + F.col("before"))

    def copy(epoch):
        start = F.col("ahead") + epoch * F.col("source_size")
        left = F.round("target").cast("long") - start
        return F.struct(((start + F.col("size")) / F.col("weight")).alias("finish"), epoch.cast("int").alias("epoch"),
                        F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long").alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda c: c["words"] > 0)
    return queued.select("doc_id", "text_hash", "size", "source", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix in training order: ``docs``, repeated as often as taken, sorted by virtual finish time.

    Adds ``finish``, ``epoch`` and ``words``, the words to read of that copy.
    """
    added = ["finish", "epoch", "words"]
    kept = [c for c in docs.columns if c not in added]
    queue = fair_queue(docs, weights, share, max_repeats).where(F.size("copies") > 0)
    queue = queue.groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(
        F.flatten(F.collect_list("copies")).alias("copies"))  # repeated rows share a key
    first = docs.select(*kept, F.xxhash64("text").alias("__text")).dropDuplicates(["doc_id", "__text"])
    same = first["doc_id"].eqNullSafe(queue["__id"]) & (first["__text"] == queue["__hash"])
    return first.join(queue, same).select(*kept, F.inline("copies")).orderBy("finish", "doc_id")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, beside its source's target."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return fair_queue(docs, cycling_weights(docs)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", F.get("copies", F.lit(0))["finish"].alias("finish"),
    ).orderBy(F.col("finish").asc_nulls_last(), "doc_id")
