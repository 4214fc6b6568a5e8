"""Near-duplicate documents by SimHash and pigeonring filtering.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it. Two documents are linked when their fingerprints
differ in few bits; linked documents form a group.

Candidates come from the pigeonring principle. Cut the fingerprint into a ring
of eight bytes. If two fingerprints differ in at most three bits, then from
some byte on, every run of l consecutive bytes differs in at most 3 l / 8 bits:
nothing in the first two bytes and at most one bit in the first five. So the
first two bytes and two of the next three are equal. Those four bytes are a
join key, 24 per fingerprint, and the full bit distance is taken only within a
key.

A family of near copies can crowd one key. Fingerprints of crowded keys meet
in cells instead: of sixteen half bytes, thirteen are equal in any linked pair,
and a cell of equal thirteen holds 4,096 different fingerprints at most. Inside
keys and cells only a spanning forest of the links is kept, since groups need
no more. Exact copies share one fingerprint and are compared once.

Null and empty texts have fingerprint zero and are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import materialize
from .words import split_words

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Members up to which a key is searched directly.
CROWDED = 4096
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles, as a signed 64-bit number."""
    words = split_words(text)
    if not words:
        return 0
    spans = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, spans)), np.uint64, total)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _BLOCK):
        block = hashes[start:start + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (long) in place of ``text``."""
    kept = [c for c in docs.columns if c not in ("text", "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], type=pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [marks], names=[*kept, "fingerprint"])

    schema = docs.select(*kept).schema.add("fingerprint", "long")
    return docs.select(*kept, F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _ring_masks() -> list[int]:
    """Bits of the first two bytes of a chain and two of its next three, for each start on the ring."""
    byte = [0xFF << 8 * k for k in range(8)]
    return [_signed(sum(byte[(start + k) % 8] for k in (0, 1, *pair)))
            for start in range(8) for pair in combinations((2, 3, 4), 2)]


def _cell_masks() -> list[int]:
    """Bits of thirteen of the sixteen half bytes."""
    half = [0xF << 4 * k for k in range(16)]
    return [_signed(sum(kept)) for kept in combinations(half, 13)]


def _keyed(marks: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask. Keys that collide only add candidates."""
    numbered = F.posexplode(F.lit(masks).cast("array<bigint>")).alias("which", "mask")
    return marks.select("fingerprint", numbered).select(
        "fingerprint", F.xxhash64("which", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``max_bits`` of each other, directly or over others."""
    links = []
    open_set = members
    while len(open_set) > 1:
        reached, open_set = [open_set[0]], open_set[1:]
        while reached and len(open_set):
            mark = reached.pop()
            near = np.bitwise_count(open_set ^ mark) <= max_bits
            links += [(int(mark), int(other)) for other in open_set[near]]
            reached.extend(open_set[near])
            open_set = open_set[~near]
    return links


def _links_within(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links among the fingerprints that share a key; every key has a bounded number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            flat, cuts = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sizes = np.diff(cuts)
            first = cuts[:-1][sizes == 2]
            near = first[np.bitwise_count(flat[first] ^ flat[first + 1]) <= max_bits]
            links = [np.stack([flat[near], flat[near + 1]], axis=1)]
            for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
                if found := spanning_links(flat[start:start + size], max_bits):
                    links.append(np.array(found, dtype=np.uint64))
            pairs = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    members = groups.groupBy("key").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    return members.select("members").mapInArrow(run, "a long, b long")


def near_links(marks: DataFrame) -> DataFrame:
    """Links (a, b) that connect distinct ``fingerprint`` values at three or fewer differing bits."""
    keyed = _keyed(marks, _ring_masks())
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keyed.join(sizes, "key"), "simhash-keys")
    crowded = shared.where(F.col("size") > CROWDED).select("fingerprint").distinct()
    direct = _links_within(shared.where(F.col("size") <= CROWDED), MAX_BITS)
    return direct.union(_links_within(_keyed(crowded, _cell_masks()), MAX_BITS)).distinct()


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's ``fingerprint``, ``group`` and ``component_id``, the smallest ``doc_id`` of its group.

    ``docs`` needs ``doc_id`` and ``text``; its other columns pass through.
    """
    kept = [c for c in docs.columns if c not in ("group", "component_id")]
    marked = materialize(fingerprints(docs.select(*kept), shingle_words), "simhash-fingerprints")
    marks = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    groups = connected_components(near_links(marks))
    rooted = marks.join(groups, marks["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.where(F.col("root") != F.col("fingerprint")).groupBy("root").agg(F.min("smallest").alias("other"))
    roots = rooted.where(F.col("root") == F.col("fingerprint")).join(least, "root", "left").select(
        "root", F.least("smallest", "other").alias("component_id"))
    labels = rooted.join(roots, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    return marked.join(labels, "fingerprint").select(*marked.columns, "group", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, a null id last, with its columns as they are.

    Rows that are equal in all columns are told apart by nothing, so one of them stays.
    """
    row = F.xxhash64(*docs.columns)
    grouped = duplicate_groups(docs.select("doc_id", row.alias("row"), "text"))
    members = grouped.groupBy("group", "doc_id", "row").agg(F.count("*").alias("times"))
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "times")).alias("first"))
    chosen = materialize(first.select(F.col("first.doc_id").alias("__id"), F.col("first.row").alias("__row"), F.col("first.times").alias("__times")), "simhash-kept")

    def rows(which: DataFrame) -> DataFrame:
        return docs.join(which, docs["doc_id"].eqNullSafe(which["__id"]) & (row == which["__row"]), "left_semi")

    return rows(chosen.where("__times = 1")).union(rows(chosen.where("__times > 1")).dropDuplicates())


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and the smallest document of its group."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
