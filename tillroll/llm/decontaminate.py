"""Benchmark decontamination by pigeonhole edit matching.

A test item has leaked into a document if the document contains it with at most
a small share of its characters inserted, deleted or replaced. Cut an item into
one piece more than the edits allowed: at least one piece then stands in the
document unchanged. Exact piece hits come from one pass over the text with an
Aho-Corasick automaton, and around each hit Myers' bit-parallel algorithm gives
the edit distance to the best matching stretch of text.

Case and the kind and amount of blanks don't count. The items are the queries
here: they are read in blocks of bounded size, and each block is matched
against all documents, so the memory of a task doesn't depend on the number of
items.

Null and empty texts contain nothing. Items that are null or shorter than
``MIN_CHARS`` are ignored, as everyday phrases would match them. Repeated items
are reported once for each id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
MIN_CHARS = 40
#: Characters of items in one block.
BLOCK_CHARS = 4_000_000


def normalize(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


def edit_budget(item: str) -> int:
    return int(ERROR_RATE * len(item))


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any stretch of ``text``, and where that stretch ends.

    The column of the distance table is kept as two numbers with one bit per
    character of ``item``: where the distance grows and where it shrinks.
    """
    places: dict[str, int] = {}
    for k, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    grows, shrinks, distance = full, 0, len(item)
    best, end = distance, 0
    for at, char in enumerate(text, start=1):
        equal = places.get(char, 0)
        level = (((equal & grows) + grows) ^ grows) | equal | shrinks
        up, down = shrinks | ~(level | grows) & full, grows & level
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        grows, shrinks = down | ~((equal | shrinks) | up) & full, up & (equal | shrinks)
        if distance < best:
            best, end = distance, at
    return best, end


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        self.items = items
        self.automaton = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            count = edit_budget(item) + 1
            cuts = [len(item) * k // count for k in range(count + 1)]
            for start, stop in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:stop], []).append((number, stop))
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """Item ids found in ``text`` with the edit distance of the best match met first."""
        text = normalize(text)
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        if not self.items or not text:
            return []
        for last, owners in self.automaton.iter(text):
            for number, stop in owners:
                if number in found:
                    continue
                item = self.items[number][1]
                budget, start = edit_budget(item), last + 1 - stop
                if (number, start) in tried:
                    continue
                tried.add((number, start))
                if text.startswith(item, max(0, start)):
                    found[number] = 0
                    continue
                distance, _ = best_match(item, text[max(0, start - budget):start + len(item) + budget])
                if distance <= budget:
                    found[number] = distance
        return [(self.items[number][0], distance) for number, distance in found.items()]


@lru_cache(maxsize=2)
def _matcher(items: tuple[tuple[int, str], ...]) -> Matcher:
    return Matcher(items)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = normalize(row["text"])
        if len(item) < MIN_CHARS:
            continue
        block.append((row["item_id"], item))
        chars += len(item)
        if chars >= BLOCK_CHARS:
            yield tuple(block)
            block, chars = [], 0
    yield tuple(block)


def _matched(docs: DataFrame, items: tuple[tuple[int, str], ...], column: str) -> DataFrame:
    """``docs`` with an array of (item_id, distance) in ``column``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    names = [*docs.columns, column]
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(shared.value)
        for batch in batches:
            found = [[{"item_id": i, "distance": d} for i, d in matcher.find(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, type=kind)], names=names)

    schema = docs.limit(0).select("*", F.lit(None).cast("array<struct<item_id:bigint,distance:int>>").alias(column)).schema
    return docs.mapInArrow(run, schema)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id and edit ``distance``."""
    parts = [_matched(docs.select("doc_id", "text"), items, "found").select("doc_id", F.inline("found")) for items in _blocks(benchmark)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item, with their columns as they are."""
    clean = docs
    for items in _blocks(benchmark):
        clean = _matched(clean, items, "__found").where(F.size("__found") == 0).drop("__found")
    return clean


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return leaks(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
