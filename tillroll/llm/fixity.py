"""Fixity audit of WARC replicas with Merkle trees.

Each record of a WARC file is hashed once. Hashes of records in the same range
of offsets are hashed together, ranges into wider ranges, and those into one
root per file. The ranges are fixed, so the trees of two replicas line up even
where records are missing. The audit compares roots and goes down only below
those that differ, so that sound files cost one row each after hashing.

Records are given by file, offset and bytes, as an index of the archive lists
them. Null bytes count as an empty record. Of repeated rows for one offset the
tree holds the distinct hashes. An archive without records has no trees, and a
file that only one replica has is reported record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import materialize

#: Bytes of a file covered by one node, from the lowest level up: at most 64 children each.
RANGES = (1 << 22, 1 << 28)


def record_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``length`` and ``hash`` of each record (file, offset, content)."""
    content = F.coalesce("content", F.lit(b""))
    hashed = records.select("file", F.col("offset").cast("long").alias("offset"), F.length(content).cast("long").alias("length"),
                            F.sha2(content, 256).alias("hash")).distinct()
    return hashed.groupBy("file", "offset").agg(F.max("length").alias("length"), F.array_join(F.sort_array(F.collect_list("hash")), "").alias("hash"))


def _parents(nodes: DataFrame, width: int | None) -> DataFrame:
    """Nodes of the next level: hashes of their children's offsets and hashes, in order."""
    start = F.lit(0).cast("long") if width is None else F.col("offset") - F.pmod("offset", F.lit(width))
    children = F.sort_array(F.collect_list(F.struct("offset", "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat(c["offset"].cast("string"), F.lit(":"), c["hash"])), ";")
    return nodes.select("file", start.alias("parent"), "offset", "hash").groupBy("file", "parent").agg(
        F.sha2(joined, 256).alias("hash")).withColumnRenamed("parent", "offset")


def merkle_levels(hashes: DataFrame) -> list[DataFrame]:
    """The tree's levels from the roots (offset 0) down to the records."""
    levels = [hashes]
    for width in (*RANGES, None):
        levels.append(_parents(levels[-1], width))
    return levels[::-1]


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """File and offset of nodes that are not the same on both sides."""
    theirs = right.select(F.col("file").alias("file"), "offset", F.col("hash").alias("theirs"))
    return left.join(theirs, ["file", "offset"], "full").where(~F.col("hash").eqNullSafe(F.col("theirs"))).select("file", "offset")


def _below(nodes: DataFrame, damaged: DataFrame, width: int | None) -> DataFrame:
    start = F.lit(0).cast("long") if width is None else F.col("offset") - F.pmod("offset", F.lit(width))
    return nodes.withColumn("parent", start).join(damaged.withColumnRenamed("offset", "parent"), ["file", "parent"], "left_semi").drop("parent")


def audit(master: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas.

    Returns file, offset, ``damage`` (changed, missing or added, as seen from
    ``master``), both lengths and both hashes.
    """
    ours, theirs = (materialize(record_hashes(side), "record-hashes") for side in (master, replica))
    tree, other = merkle_levels(ours), merkle_levels(theirs)
    damaged = _differing(tree[0], other[0])
    widths = (None, *RANGES[::-1])
    for level, width in enumerate(widths, start=1):
        left, right = _below(tree[level], damaged, width), _below(other[level], damaged, width)
        if level < len(widths):
            damaged = _differing(left, right)
    found = left.join(right.withColumnsRenamed({"length": "replica_length", "hash": "replica_hash"}), ["file", "offset"], "full")
    damage = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return found.where(~F.col("hash").eqNullSafe(F.col("replica_hash"))).select(
        "file", "offset", damage.alias("damage"), "length", "replica_length", "hash", "replica_hash")
