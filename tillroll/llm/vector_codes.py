"""Compressing vectors to short codes by product quantization.

Vectors are cut into equal parts. Each part position has a codebook of typical
parts, and a vector's code names the nearest entry for each of its parts. The
codebooks are fitted to all vectors in a few rounds of assigning and averaging.

The nearest entry is found by slicing and intersecting. For each dimension the
entries' coordinates are sorted, and each place in that order has a mask of the
entries before it. The distance to some entry is an upper bound of the least
distance, so the nearest entry lies within that radius in every dimension: two
places per dimension cut out a slice, the difference of their masks, and the
slices' intersection holds all candidates. Only those are measured.

Components are whole multiples of 1 / ``SCALE``, rounded down, so sums and
results are exact and the same in any order. Only sums and counts per entry
reach the driver, whatever the number of vectors.

Vectors that are null or have a null, infinite or undefined component are
dropped. So are vectors of another length than the one with the smallest id,
since they can't be compared. Lengths that the number of parts doesn't divide
are filled up with zeros. Components beyond ``LARGEST`` count as that. Repeated
rows count each. An empty table has no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize

SCALE = 4096
PARTS = 8
#: Entries of a codebook, each a bit of a 64-bit mask.
ENTRIES = 16
ROUNDS = 6
#: Keeps sums of squares within 64 bits.
LARGEST = 1 << 26


class Codebook:
    """The entries for one part position, with their coordinates sliced."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.sort(entries, axis=0).T
        self.masks = np.zeros((width, count + 1), dtype=np.uint64)
        self.masks[:, 1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=1)
        #: The dimension that tells entries apart best gives the first guess.
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))
        self.order = order[self.widest]

    def _distance(self, parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return ((parts - entries) ** 2).sum(axis=1)

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """A mask per part of the entries that may be its nearest."""
        guess = np.searchsorted(self.coordinates[self.widest], parts[:, self.widest])
        bound = self._distance(parts, self.entries[self.order[np.minimum(guess, len(self.order) - 1)]])
        radius = np.sqrt(bound.astype(np.float64)).astype(np.int64) + 1
        inside = np.full(len(parts), ~np.uint64(0))
        for coordinates, masks, own in zip(self.coordinates, self.masks, parts.T):
            start = np.searchsorted(coordinates, own - radius, side="left")
            stop = np.searchsorted(coordinates, own + radius, side="right")
            inside &= masks[stop] ^ masks[start]
        return inside

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the first on a tie, and its squared distance."""
        inside = self.candidates(parts)
        code, least = np.zeros(len(parts), dtype=np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(inside >> np.uint64(number) & np.uint64(1))
            distance = self._distance(parts[rows], entry)
            nearer = distance < least[rows]
            code[rows[nearer]], least[rows[nearer]] = number, distance[nearer]
        return code, least


def complete(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is there and finite."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~broken)


def whole_numbers(values: np.ndarray, length: int) -> np.ndarray:
    """Vectors of ``length`` as scaled numbers, cut into parts: [vector, part, place]."""
    scaled = np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(-1, length)
    return np.pad(scaled, ((0, 0), (0, -length % PARTS))).reshape(len(scaled), PARTS, -1)


def _parts_of(column: pa.Array, length: int) -> np.ndarray:
    return whole_numbers(column.flatten().to_numpy(zero_copy_only=False), length)


def _averaged(vectors: DataFrame, length: int, books: np.ndarray) -> np.ndarray:
    """``books`` [part, entry, place] with each entry replaced by the mean of the parts nearest to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, counts, sums = [Codebook(book) for book in books], np.zeros(books.shape[:2], dtype=np.int64), np.zeros_like(books)
        for batch in batches:
            parts = _parts_of(batch.column("embedding"), length)
            for k, table in enumerate(tables):
                codes, _ = table.nearest(parts[:, k])
                counts[k] += np.bincount(codes, minlength=len(table.entries))
                np.add.at(sums[k], codes, parts[:, k])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, books.shape[2])[used]), pa.list_(pa.int64()))],
                                         names=["entry", "parts", "sums"])

    partial = vectors.select("embedding").mapInArrow(run, "entry long, parts long, sums array<long>")
    totals = partial.groupBy("entry").agg(F.sum("parts").alias("parts"), F.array(*(F.sum(F.col("sums")[k]) for k in range(books.shape[2]))).alias("sums"))
    new = books.reshape(-1, books.shape[2]).copy()
    for row in totals.collect():  # one row per entry
        new[row["entry"]] = [total // row["parts"] for total in row["sums"]]
    return new.reshape(books.shape)


def fit_codebooks(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Length of the vectors and codebooks [part, entry, place], fitted to all ``vectors`` (vec_id, embedding).

    They start as the parts of the vectors with the smallest ids.
    """
    usable = complete(vectors)
    order = (F.col("vec_id").asc_nulls_last(), "embedding")
    first = usable.orderBy(*order).select(F.size("embedding")).first()
    length = first[0] if first else 0
    if not length:
        return 0, np.zeros((PARTS, 0, 0), dtype=np.int64)
    usable = usable.where(F.size("embedding") == length)
    start = [row[0] for row in usable.orderBy(*order).select("embedding").limit(ENTRIES).collect()]
    books = whole_numbers(np.array(start), length).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        before, books = books, _averaged(usable, length, books)
        if np.array_equal(before, books):  # further rounds would change nothing
            break
    return length, books


def compress(vectors: DataFrame, length: int, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, an array of one entry number per part, and the squared ``error`` in place of ``embedding``."""
    kept = [c for c in vectors.columns if c not in ("embedding", "code", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [Codebook(book) for book in books]
        for batch in batches:
            parts = _parts_of(batch.column("embedding"), length)
            found = [table.nearest(parts[:, k]) for k, table in enumerate(tables)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), PARTS).cast(pa.list_(pa.int32())),
                                                   pa.array(sum(error for _, error in found))], names=[*kept, "code", "error"])

    usable = complete(vectors).where((F.size("embedding") == length) & (F.size("embedding") > 0))
    types = vectors.select(*kept, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return usable.select(*kept, "embedding").mapInArrow(run, types)


def books_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every usable vector's code and error, with the errors of its label added up."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding", "label")
    length, books = fit_codebooks(vectors)
    coded = materialize(compress(vectors, length, books), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda number: F.lower(F.lpad(F.hex(number), 2, "0"))), "")
    return coded.join(errors, coded["label"].eqNullSafe(errors["same"])).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
