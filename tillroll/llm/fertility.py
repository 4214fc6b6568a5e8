"""Quality rules from tokenizer fertility.

A public byte-level BPE vocabulary splits natural text of a language at a
steady rate. Markup debris, shouting, tables and looping text split into
unusually short or repetitive tokens. Per document this measures

* ``chars_per_token``: code points per token; its distance from the language's
  median counts times the root of the token count, since short texts stray more,
* ``fallback_share``: share of tokens that are broken pieces of a character,
* ``token_entropy``: entropy of the token distribution over its maximum for
  that many tokens,

and rejects documents outside their language's band. The bands are learned
from the whole corpus: median plus or minus a multiple of the interquartile
range, from mergeable quantile sketches, so a language with most of the rows
is summarised in parallel. Copies of a text count once there, and each range has
a least width, so that near copies can't narrow a band, either. Plain surface
rules (length, repetition) come first.

Null and empty texts have no words and fail the length rule. A null language
is a language of its own. Repeated rows are judged alike.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize

#: The vocabulary's published rule for cutting text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Band limits below and above the language's median, in interquartile ranges.
BANDS = {"fertility_shift": (5.0, 10.0), "fallback_share": (None, 12.0), "token_entropy": (4.0, None)}
#: Least interquartile ranges: natural texts of one language differ by that much.
LEAST_RANGE = {"fertility_shift": 1.2, "fallback_share": 0.005, "token_entropy": 0.09}
#: A share of broken tokens below this is never a fault: most texts of some languages have none.
HARMLESS_FALLBACK = 0.1

_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_tokens long, chars_per_token double, fallback_share double, token_entropy double")
SYMBOLS = b"#*$%&|<>"
#: Bytes of UTF-8 that don't begin a character.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class WordTokens(dict):
    """Token ids of a word as it stands in running text, after a blank.

    The vocabulary never merges across a blank, so a text's tokens are its
    words' tokens. The first ``room`` words met are remembered.
    """

    def __init__(self, ranks: bytes, room: int = 60_000):
        import tiktoken

        super().__init__()
        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("fertility", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})
        self.encode, self.room = encoding.encode_ordinary, room
        #: By token id: is the token only a part of a character? Does it begin a word?
        self.broken, self.starts = np.zeros((2, max(pairs.values()) + 1), dtype=bool)
        self.broken[[rank for token, rank in pairs.items() if not _is_text(token)]] = True
        self.starts[[rank for token, rank in pairs.items() if token.startswith(b" ")]] = True

    def ids(self, words: list[bytes]) -> np.ndarray:
        """Token ids of a text's words; those of words not remembered yet come last."""
        found = list(map(self.get, words))
        unknown = [word for word, ids in zip(words, found) if ids is None]
        if not unknown:
            return np.frombuffer(b"".join(found), dtype=np.int32)
        new = np.array(self.encode(" " + b" ".join(unknown).decode()), dtype=np.int32)
        if len(self) < self.room:
            cuts = np.flatnonzero(self.starts[new]).tolist() + [len(new)]
            self.update((word, new[i:j].tobytes()) for word, i, j in zip(unknown, cuts, cuts[1:]))
        return np.frombuffer(b"".join(filter(None, found)) + new.tobytes(), dtype=np.int32)


def _is_text(token: bytes) -> bool:
    try:
        return token.decode() is not None
    except UnicodeDecodeError:
        return False


@lru_cache(maxsize=2)
def word_tokens(ranks: bytes) -> WordTokens:
    return WordTokens(ranks)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice, each counted once."""
    if len(words) < 4:
        return 0
    hashed = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    window = hashed[:-2] * 3 + hashed[1:-1] * 5 + hashed[2:] * 7
    order = np.argsort(window)
    equal = np.flatnonzero(window[order[1:]] == window[order[:-1]])
    # Equal windows have equal hashes; compare the words of those few.
    suspects = {i: tuple(words[i:i + 3]) for i in np.union1d(order[equal], order[equal + 1]).tolist()}
    times = Counter(suspects.values())
    return len({i + shift for i, found in suspects.items() if times[found] > 1 for shift in range(3)})


def surface(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Word count, code points in words, symbols, repeated lines and repeated words."""
    seen: set[bytes] = set()
    repeats = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line and not line.isspace():
            seen.add(line)
    joined = b"".join(words)
    continued = len(joined.translate(None, _CONTINUATION_BYTES))
    return len(words), continued, len(joined) - len(joined.translate(None, SYMBOLS)), repeats, repeated_words(words)


def token_measures(tokens: WordTokens, words: list[bytes], chars: int) -> tuple[int, float, float, float]:
    """Token count, code points per token, share of broken tokens, relative entropy."""
    ids = tokens.ids(words)
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = -float((share * np.log2(share)).sum())
    return len(ids), chars / len(ids), float(tokens.broken[ids].mean()), entropy / max(1.0, float(np.log2(len(ids))))


def measure(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with one row each and the measures of ``text`` in place of it.

    ``vocabulary`` is the path of a rank file; it is read once here and sent to
    the tasks, so workers need no copy. Other columns pass through.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(ranks.value)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or b""
                words = text.split()  # for bytes, exactly the blanks that end a word
                counts = surface(text, words)
                rows.append(counts + token_measures(tokens, words, counts[1]))
            types = [pa.int64()] * 6 + [pa.float64()] * 3
            columns = [pa.array([row[k] for row in rows], type=kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, names=names)

    schema = docs.select(*kept).schema
    for part in _SCHEMA.split(", "):
        schema = schema.add(*part.split())
    names = schema.names
    return docs.select(*kept, F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def failed_surface() -> Column:
    """Too short, or mostly made of word sequences that it repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _quartiles(measured: DataFrame, *columns: str) -> DataFrame:
    return measured.groupBy("lang").agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75], 10000).alias(c) for c in columns))


def _one_of_each(measured: DataFrame) -> DataFrame:
    """One row for all copies of a text: different texts hardly ever agree in all measures."""
    return measured.select("lang", *(part.split()[0] for part in _SCHEMA.split(", "))).distinct()


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    Documents that fail the surface rules don't shape the bands. There are as
    many band rows as languages; Spark decides from their size how to join them.
    """
    sound = _one_of_each(measured.where(~failed_surface()))
    middle = _quartiles(sound, "chars_per_token").select("lang", F.col("chars_per_token")[1].alias("__middle"))
    shift = (F.col("chars_per_token") - F.col("__middle")) * F.sqrt("n_tokens")

    def placed(rows: DataFrame) -> DataFrame:
        same = rows["lang"].eqNullSafe(middle["lang"])
        return rows.join(middle, same, "left").drop(middle["lang"]).withColumn("fertility_shift", shift).drop("__middle")

    limits = []
    for name, (below, above) in BANDS.items():
        low, median, high = (F.col(name)[k] for k in range(3))
        width = F.greatest(high - low, F.lit(LEAST_RANGE[name]))
        limits.append((median - below * width if below else F.lit(float("-inf"))).alias(f"__{name}_low"))
        limits.append((median + above * width if above else F.lit(float("inf"))).alias(f"__{name}_high"))
    bands = _quartiles(placed(sound), *BANDS).select("lang", *limits)
    rows = placed(measured)
    inside = F.lit(True)
    for name in BANDS:
        fits = F.col(name).between(F.col(f"__{name}_low"), F.col(f"__{name}_high"))
        inside &= fits | (F.col(name) <= HARMLESS_FALLBACK) if name == "fallback_share" else fits
    judged = rows.join(bands, rows["lang"].eqNullSafe(bands["lang"]), "left").drop(bands["lang"])
    return judged.select(*rows.columns, failed_surface().alias("base_failed"),
                         (~failed_surface() & F.coalesce(inside, F.lit(True))).alias("kept"))


def measured_table(docs: DataFrame, vocabulary: str, *keys: str) -> DataFrame:
    """The measures of every document with its ``keys``, written once so that texts are read once."""
    rows = measure(docs.select(*keys, "lang", "text"), vocabulary)
    return materialize(rows, "fertility")


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def good_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents that pass all rules, with their columns as they are."""
    row = F.xxhash64(*docs.columns)
    judged = judge(measured_table(docs.withColumn("row", row), vocabulary, "doc_id", "row"))
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("__id"), F.col("row").alias("__row")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["__id"]) & (row == rejected["__row"]), "left_anti")


def document_quality(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Judge every document: its measures, ``base_failed`` and the verdict ``kept``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return judge(measured_table(docs, vocabulary_path(tokenizers), "doc_id"))
