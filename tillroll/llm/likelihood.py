"""Log-likelihood of documents under a subword lattice model.

A word can be cut into a public vocabulary's pieces in many ways. Its
probability is the sum over all of them, by forward recursion in log space.
The vocabulary and its cuts are used as they are; how likely each piece is, is
counted over the distinct words of the training documents. Words seen in
training are pieces of their own: the lattice has an arc over the whole word,
weighted by its count in the document's language, then by its count in all, and
leaves the rest of the probability to the pieces (Witten-Bell).

Languages fall into a fixed number of classes by hash, so that a column with
many odd values costs no more than one with a few languages.

A document's probability is the product over its words and one end. So each
distinct word is scored once, in a table that grows with the corpus. Documents
look up the most frequent words, a list of fixed length, in memory; their rare
words are joined with the table.

Null and empty texts are an end alone. Repeated rows are scored separately.
Documents with a null id are training documents.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import materialize
from .words import split_words

VOCABULARY = "piece_bpe_32k.model"
#: Words whose scores every task holds.
FREQUENT = 100_000
LANGUAGE_CLASSES = 64
#: Distinct words a task counts before it passes them on.
_FLUSH = 500_000
_SPACE = "▁"
#: The end of a document, as a word; no real word is empty.
_END = b""


def held_out(doc_id: Column) -> Column:
    """One document in five is not learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_class(lang: Column) -> Column:
    return F.pmod(F.xxhash64(lang), F.lit(LANGUAGE_CLASSES)).cast("int")


def word_counts(docs: DataFrame) -> DataFrame:
    """Every ``word`` of each language class, its number ``n`` in the class's training documents and ``total`` in all.

    ``docs`` has class, held_out and text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[int, Counter] = defaultdict(Counter)
        for batch in batches:
            for group, out, text in zip(*(batch.column(c) for c in ("class", "held_out", "text"))):
                words = split_words(text.as_py())
                words.append(_END)
                here = counts[group.as_py()]
                here.update(dict.fromkeys(words, 0) if out.as_py() else words)
                if len(here) > _FLUSH:
                    yield _counted(group.as_py(), here)
                    here.clear()
        for group, here in counts.items():
            yield _counted(group, here)

    rows = docs.select("class", "held_out", F.col("text").cast("binary").alias("text"))
    counted = rows.mapInArrow(run, "class int, word binary, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))
    return counted.withColumn("total", F.sum("n").over(Window.partitionBy("word")))


def _counted(group: int, counts: Counter) -> pa.RecordBatch:
    columns = [pa.array([group] * len(counts), pa.int32()), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["class", "word", "n"])


@lru_cache(maxsize=1)
def _tokenizer(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def piece_counts(words: DataFrame, model) -> DataFrame:
    """In how many training words of a class the vocabulary's own cuts use each piece; ``model`` is a broadcast file.

    Words count once, since the pieces are there for words that haven't been seen.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model.value)
        totals = np.zeros((LANGUAGE_CLASSES, tokenizer.get_piece_size()), dtype=np.int64)
        for batch in batches:
            cuts = tokenizer.encode([word.decode() for word in batch.column("word").to_pylist()], num_threads=1)
            groups = np.repeat(batch.column("class").to_numpy(), list(map(len, cuts)))
            np.add.at(totals, (groups, np.fromiter(chain.from_iterable(cuts), np.int64, len(groups))), 1)
        groups, used = np.nonzero(totals)
        columns = [pa.array(groups.astype(np.int32)), pa.array(used), pa.array(totals[groups, used])]
        yield pa.RecordBatch.from_arrays(columns, names=["class", "piece", "n"])

    seen = words.where("n > 0 AND word != X''").select("class", "word")
    return seen.mapInArrow(run, "class int, piece long, n long").groupBy("class", "piece").agg(F.sum("n").alias("n"))


class Lattice:
    """Log probabilities of words, summed over all cuts into pieces."""

    def __init__(self, pieces: dict[str, float], single_bytes: list[float], end: float):
        self.pieces, self.single_bytes, self.end = pieces, single_bytes, end
        self.longest = max(map(len, pieces), default=1)
        self.complete: set[str] = set()
        self.last, self.reached = "", [0.0]

    @classmethod
    def fitted(cls, tokenizer, counts: dict[int, int], words: int) -> Lattice:
        """Weights by the pieces' counts and the number of words they were counted in; any byte can occur."""
        spelled = [k for k in range(tokenizer.get_piece_size()) if tokenizer.is_byte(k)]
        total = math.log(sum(counts.values()) + words + 0.5 * (len(spelled) + 1))
        unusable = {*spelled, tokenizer.unk_id()}
        plain = {tokenizer.id_to_piece(k): math.log(n) - total for k, n in counts.items() if k not in unusable}
        return cls(plain, [math.log(counts.get(k, 0) + 0.5) - total for k in spelled], math.log(words + 0.5) - total)

    def _spell(self, char: str) -> None:
        """Any character can be written in bytes, besides being a piece."""
        spelled = sum(self.single_bytes[b] for b in char.encode())
        self.pieces[char] = float(np.logaddexp(spelled, self.pieces.get(char, -math.inf)))
        self.complete.add(char)

    def log_probability(self, word: str) -> float:
        text, pieces, longest, exp = _SPACE + word, self.pieces, self.longest, math.exp
        for char in set(text) - self.complete:
            self._spell(char)
        # Words come sorted, and what leads up to a shared beginning stays the same.
        shared = len(commonprefix((text, self.last)))
        reached = self.reached[:shared + 1]
        for end in range(shared + 1, len(text) + 1):
            paths = [reached[start] + pieces[piece] for start in range(max(0, end - longest), end)
                     if (piece := text[start:end]) in pieces]
            best = max(paths)
            reached.append(best + math.log(sum([exp(path - best) for path in paths])) if len(paths) > 1 else best)
        self.last, self.reached = text, reached
        return reached[-1] + self.end


def _with_lattice(words: DataFrame, lattices) -> DataFrame:
    names = [*words.columns, "lattice"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("class").to_pylist(), batch.column("word").to_pylist())
            scores = pa.array([lattices.value[group].log_probability(word.decode()) for group, word in pairs], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=names)

    return words.sortWithinPartitions("class", "word").mapInArrow(run, words.withColumn("lattice", F.lit(0.0)).schema)


def score_words(words: DataFrame, model: bytes) -> tuple[DataFrame, int]:
    """Log10 scores of each class's words, and the number of training tokens.

    ``base`` is the plain word frequency with half a count added, ``score`` the
    lattice's probability.
    """
    context, seen = words.sparkSession.sparkContext, F.col("n") > 0
    sizes = words.groupBy("class").agg(F.sum("n").alias("tokens"), F.count_if(seen).alias("distinct"),
                                       F.count_if(seen & (F.col("word") != _END)).alias("words")).collect()  # a row per class
    tokens = sum(row["tokens"] for row in sizes)
    distinct = words.where("total > 0").agg(F.count_distinct("word")).first()[0]
    counts: defaultdict[int, dict[int, int]] = defaultdict(dict)
    for row in piece_counts(words, context.broadcast(model)).collect():  # no more than classes times pieces
        counts[row["class"]][row["piece"]] = row["n"]
    lattices = {row["class"]: Lattice.fitted(_tokenizer(model), counts[row["class"]], row["words"]) for row in sizes}
    base = F.log10((F.col("total") + 0.5) / (tokens + 0.5 * (distinct + 1)))

    # The seen part of a word's probability, and the logarithm of what is left to the pieces.
    everywhere, left = (F.col("total") / (tokens + distinct), distinct / (tokens + distinct)) if tokens else (F.lit(0.0), 1.0)
    known = F.create_map(*(F.lit(x) for row in sizes for x in (row["class"], float(row["tokens"] + row["distinct"])))) if sizes else F.lit(None)
    fresh = F.create_map(*(F.lit(x) for row in sizes for x in (row["class"], float(row["distinct"])))) if sizes else F.lit(None)
    size, new = (F.element_at(m, F.col("class")) if sizes else F.lit(0.0) for m in (known, fresh))
    novel = F.when(size > 0, new / size).otherwise(1.0)
    direct = F.when(size > 0, F.col("n") / size).otherwise(0.0) + novel * everywhere
    rest = F.col("lattice") + F.log(novel * left)
    score = F.when(direct > 0, F.log(direct) + F.log1p(F.exp(rest - F.log(direct)))).otherwise(rest)
    scored = _with_lattice(words, context.broadcast(lattices))
    return scored.select("class", "word", "n", "total", base.alias("base"), (score / math.log(10)).alias("score")), tokens


_LOOKUP = ("row long, n_tokens long, n_known long, base_score double, score double, "
           "rare array<struct<word:binary,times:int>>")


def _looked_up(docs: DataFrame, frequent) -> DataFrame:
    """Per document the sums over its frequent words, and its other words."""
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.select(*kept).schema
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int32())]))
    for field in docs.sparkSession.createDataFrame([], _LOOKUP).schema:
        schema = schema.add(field)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, listed, known, base, score = frequent.value
        places_of: defaultdict[int, dict[bytes, int]] = defaultdict(dict)
        for k, (group, word) in enumerate(zip(groups, listed)):
            places_of[group][word] = k
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sums, rare = [], []
            for group, text in zip(batch.column("class"), batch.column("text")):
                words = split_words(text.as_py())
                words.append(_END)
                places = list(map(places_of[group.as_py()].get, words))
                others = Counter(word for word, k in zip(words, places) if k is None) if None in places else {}
                here = np.array([k for k in places if k is not None], dtype=np.int64)
                sums.append((row, len(words), int(known[here].sum()), float(base[here].sum()), float(score[here].sum())))
                rare.append([{"word": word, "times": times} for word, times in others.items()])
                row += 1
            columns = [pa.array(column) for column in zip(*sums)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns, pa.array(rare, rare_type)], names=names)

    return docs.select(*kept, F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def score_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Scores of ``docs`` (doc_id, lang, held_out, text), learned from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    with open(vocabulary, "rb") as file:
        model = file.read()
    docs = docs.select("doc_id", "held_out", language_class(F.col("lang")).alias("class"), "text")
    counts = materialize(word_counts(docs), "word-counts")
    scored, tokens = score_words(counts, model)
    scored = materialize(scored, "word-scores")
    top = scored.orderBy(F.desc("n"), "word", "class").limit(FREQUENT).toPandas()
    frequent = docs.sparkSession.sparkContext.broadcast(
        (top["class"].tolist(), [bytes(word) for word in top["word"]], (top["total"] > 0).to_numpy(), top["base"].to_numpy(), top["score"].to_numpy()))
    partly = materialize(_looked_up(docs, frequent), "document-words")
    rest = partly.select("row", "class", F.inline("rare")).join(scored, ["class", "word"]).groupBy("row").agg(
        F.sum(F.when(F.col("total") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.col("base")).alias("base"), F.sum(F.col("times") * F.col("score")).alias("more"))
    zero = F.lit(0)
    return partly.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more", zero)).alias("score"))


def document_likelihood(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probability of every document, beside that of a plain word model."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", "lang", held_out(F.col("doc_id")).alias("held_out"), "text")
    return score_documents(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
