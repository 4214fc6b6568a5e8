"""Merkle manifest of a dataset: proof that no document has changed.

Documents are the leaves of one hash tree per language, ordered by id; the
languages' roots, ordered by language, are the leaves of the dataset's tree.
Every ``FANOUT`` neighbours hash to their parent, the rest at the end too, and
so on until one node remains.

The ordered leaves are cut into blocks that are whole subtrees, and each block
is hashed in one task. Then the blocks exchange what they know like a butterfly:
in each round, groups of ``FANOUT`` blocks swap the roots of the ever larger
subtrees that they are in, and every member works out the parent by itself.
After as many rounds as the tree has levels above the blocks, each block has the
upper part of its documents' proofs, and nothing is sent down again. Places that
the last blocks leave free take part without a root, so that no group misses a
partner.

A proof is a list of steps, each with the digests to the left and right of the
node; a document's leaf, folded over its steps, gives the dataset's root.

Any column may be null; a null id comes first, a null language is one of its
own. Rows with equal ids are separate leaves in the order of their digests. An
empty table has an empty manifest.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import materialize

FANOUT = 2
#: Columns of a leaf, in the order in which they are hashed.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Blocks for each task that Spark plans with, so that all have some to hash.
BLOCKS_PER_TASK = 4
#: Levels of a block: at most 65,536 leaves, which a task holds easily.
MOST_LEVELS = 16

_STEPS = "array<struct<left:string,right:string>>"


class Manifest(NamedTuple):
    """``leaves``: doc_id, leaf, tree, block, place; ``blocks``: tree, block, levels, steps, subroot, root."""

    leaves: DataFrame
    blocks: DataFrame


def leaf_digest() -> Column:
    """SHA-256 of a document's fields, each with its length in bytes so that no two documents read the same."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def _leaves(docs: DataFrame) -> DataFrame:
    # Null languages get the smallest key; all others keep their order.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    return docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("leaf"))


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, from 0, and the tree's ``size``.

    Rows are sorted by range, so a large tree lies in many tasks. Only counts per task and tree are added up.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Numbers grow by one within a task; their upper bits are the task's.
    numbered = materialize(ordered.withColumn("number", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("number", 33).alias("task")
    runs = numbered.groupBy("tree", task).agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("task")
    starts = runs.select("tree", "task", (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"),
                         F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return numbered.withColumn("task", task).join(starts, ["tree", "task"]).select(
        *rows.columns, (F.col("number") + F.col("shift")).alias("place"), "size")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block, level by level, from its leaves to its root."""
    nodes = [leaves]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([digest("".join(below[k:k + FANOUT])) for k in range(0, len(below), FANOUT)])
    return nodes


def _exchange(blocks: DataFrame) -> DataFrame:
    """``blocks`` (tree, block, node) with the ``steps`` from their node to their tree's ``root``."""
    sizes = blocks.groupBy("tree").agg((F.max("block") + 1).alias("size"))
    largest = sizes.agg(F.max("size")).first()[0] or 1
    rounds = next(k for k in range(64) if FANOUT**k >= largest)
    # Trees that are not full get places without a node.
    full = " ".join(f"WHEN size <= {FANOUT**k} THEN {FANOUT**k}" for k in range(rounds + 1))
    free = sizes.selectExpr("tree", "size", f"CASE {full} END AS full").where("full > size").selectExpr(
        "tree", "explode(sequence(size, full - 1L)) AS block", "CAST(NULL AS string) AS node")
    state = blocks.select("tree", "block", "node").union(free).selectExpr(
        "*", "node IS NOT NULL AS real", f"CAST(array() AS {_STEPS}) AS steps")
    for stride in (FANOUT**k for k in range(rounds)):
        groups = state.selectExpr("*", f"block div {stride * FANOUT} AS above", f"block % {stride} AS beside").groupBy(
            "tree", "above", "beside").agg(F.expr("sort_array(collect_list(struct(block, node, real, steps)))").alias("members"))
        # Null nodes vanish when a group's are joined.
        nodes = groups.selectExpr("tree", "members.node AS nodes", "posexplode(members) AS (at, own)")
        # A block that meets nobody is the whole of a smaller tree, which has its root.
        state = nodes.selectExpr(
            "tree", "own.block", """CASE WHEN size(nodes) = 1 THEN own.node
                WHEN exists(nodes, node -> node IS NOT NULL) THEN sha2(array_join(nodes, ''), 256) END AS node""",
            "own.real", f"""IF(size(nodes) = 1, own.steps, array_append(own.steps, struct(
                array_join(slice(nodes, 1, at), '') AS left, array_join(slice(nodes, at + 2, {FANOUT}), '') AS right))) AS steps""")
    return state.where("real").select("tree", "block", "steps", F.col("node").alias("root"))


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs``, which need the columns in ``FIELDS``; both of its tables are written."""
    leaves = placed(_leaves(docs), "doc_id", "leaf")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BLOCKS_PER_TASK
    count = leaves.count()
    levels = next(k for k in range(MOST_LEVELS + 1) if FANOUT**k * tasks >= count or k == MOST_LEVELS)
    width = FANOUT**levels
    # A tree of one block ends with that block's single node, however few leaves it has.
    lower = " ".join(f"WHEN size <= {FANOUT**k} THEN {k}" for k in range(levels))
    leaves = materialize(leaves.selectExpr(
        "doc_id", "leaf", "tree", f"place div {width} AS block", f"place % {width} AS place",
        f"CASE {lower} ELSE {levels} END AS levels" if lower else "0 AS levels"), "manifest-leaves")

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        node = subtree(block["leaf"].to_pylist(), block["levels"][0].as_py())[-1][0]
        return block.slice(0, 1).select(["tree", "block", "levels"]).append_column("node", pa.array([node]))

    tops = leaves.groupBy("tree", "block").applyInArrow(top, "tree string, block long, levels int, node string")
    tops = materialize(tops, "manifest-blocks")
    own_steps = materialize(_exchange(tops), "manifest-exchange")
    # The languages' roots meet in the same way, each as a block of its own.
    subroots = own_steps.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("node"))
    ranked = materialize(placed(subroots, "lang").withColumnRenamed("place", "block"), "manifest-languages")
    whole = _exchange(ranked).join(ranked, "block").select(F.col("lang").alias("tree"), F.col("steps").alias("last"), "root")
    blocks = own_steps.withColumnRenamed("root", "subroot").join(whole, "tree").join(tops.drop("node"), ["tree", "block"])
    return Manifest(leaves.drop("levels"), materialize(blocks.select(
        "tree", "block", "levels", F.concat("steps", "last").alias("steps"), "subroot", "root"), "manifest-proofs"))


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in steps:
        leaf = digest(left + leaf + right)
    return leaf


def _numbered(rows: DataFrame) -> DataFrame:
    """Tell rows with equal ids apart."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("leaf")))


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check ``docs`` against a manifest.

    One row per document of the manifest: doc_id, its ``leaf``, ``subroot``, ``root`` and the digest of its
    proof as they were; ``folded_root``, to which the document leads as it is now, and whether it is the
    same root. A document that is gone leads nowhere and isn't verified.
    """
    now = _numbered(_leaves(docs)).select(F.col("doc_id").alias("id"), F.col("copy").alias("nth"), F.col("leaf").alias("now"))
    then = _numbered(manifest.leaves)
    both = then.join(now, then["doc_id"].eqNullSafe(now["id"]) & (then["copy"] == now["nth"]), "left")

    def check(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves, about = leaves.sort_by("place"), block.to_pylist()[0]
        nodes = subtree(leaves["leaf"].to_pylist(), about["levels"])
        upper = [(step["left"], step["right"]) for step in about["steps"]]
        proofs, folded = [], []
        for place, current in enumerate(leaves["now"].to_pylist()):
            steps = []
            for level in nodes[:-1]:
                start = place - place % FANOUT
                steps.append(("".join(level[start:place]), "".join(level[place + 1:start + FANOUT])))
                place //= FANOUT
            steps += upper
            proofs.append(digest("".join(left + right for left, right in steps)))
            folded.append(None if current is None else fold(current, steps))
        size = len(leaves)
        return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": [about["subroot"]] * size,
                         "root": [about["root"]] * size, "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string()),
                         "verified": [root == about["root"] for root in folded]})

    schema = then.select("doc_id", "leaf").schema
    for name in ("subroot", "root", "proof_sha256", "folded_root"):
        schema = schema.add(name, "string")
    rows = both.select("doc_id", "leaf", "tree", "block", "place", "now").groupBy("tree", "block")
    return rows.cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(check, schema.add("verified", "boolean"))
