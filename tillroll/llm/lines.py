"""Removal of passages that repeat across documents.

A line that is long enough to be a passage is a block of its own; shorter lines
form one block with the short lines around them, so that a list or a verse is a
passage, too. Blocks are cut into pieces of a few words at places that the
bytes around them choose, in any script. A rolling hash covers each piece and
the one before it; a chunk of pieces ends where that hash is the lowest around,
and at the end of the block. The cuts depend on the words around them alone, so
a passage falls into the same chunks wherever it stands, and a repeated
paragraph is found from its first word to its last. Chunks that occur more than
once, in one document or in many, are removed except for their first
occurrence, the smallest document and place, after their bytes have been
compared.

Near copies share most of their passages, and each would be left in fragments.
On request a document and its copies count as one and keep what they share, so
that copies can still be told and removed whole. A copy has more than half of
its chunks, and of the other document's, in common with the first document that
holds them.

All steps are column expressions. Each text is cut once and written as chunks.
Only hashes are counted over the corpus. A Bloom filter of fixed size, made of
those that repeat, then picks the chunks whose texts are compared; in a very
large corpus it lets more of them through, which costs time and never changes
the result. A chunk that stands in a third of all documents is one row of
partial counts per task, and a join key that Spark can split.

Null texts stay null. Rows that repeat another's id and text count as the same
document and keep the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize
from .url_filter import block_of, bloom_filter, may_be_in

#: Shorter chunks, in bytes, are common phrases, not passages.
MIN_BYTES = 40
#: Least bytes of a piece: three of them are long enough for a chunk.
PIECE = 14
#: A chunk's last piece has the lowest rolling hash among so many pieces on either side.
REACH = 2

# The patterns see each byte as a character (see _bytewise).
#: Blocks end at line breaks that have a long line before or after them. The break belongs to the block.
_BLOCK_END = rf"\n(?!\n)(?:(?=[^\n]{{{MIN_BYTES}}})|(?<=[^\n]{{{MIN_BYTES}}}\n{{1,3}}))"
#: Pieces end with line breaks, blanks after every other letter or a punctuation mark, and one in
#: eight of the characters of scripts that have no blanks.
_ODD = "".join(rf"\x{byte:02x}" for byte in range(1, 256, 2))
_EIGHTH = "".join(rf"\x{byte:02x}" for byte in range(0x80, 0xC0, 8))
_LAST = rf"(?:\n|(?<=[{_ODD}.,!?;:]) |(?<=[\xe3-\xe9][\x80-\xbf])[{_EIGHTH}](?=[\xe3-\xe9]))"
_PIECES = rf"(?s).{{{PIECE - 1},}}?{_LAST}(?=.{{{PIECE}}})|.+"

#: Hash of the empty piece that ends a block: lower than all others, so that chunks end there.
_LOWEST = -(1 << 63)


def _column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is worked out once per row, however often it is used.

    A generator of one element keeps the optimizer from copying the expression into its uses.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _bytewise(text: Column) -> Column:
    """``text`` with a character for each of its bytes, so that a pattern looks up any script's letters in one small table."""
    return F.decode(text.cast("binary"), "ISO-8859-1")


def _with_chunks(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with ``__chunks``: the bytewise chunks of ``text`` in order."""
    rows = _column(docs, "__blocks", F.split(_bytewise(text), _BLOCK_END))

    def pieces(block: Column, k: Column) -> Column:
        whole = F.when(k < F.size("__blocks") - 1, F.concat(block, F.lit("\n"))).otherwise(block)
        return F.array_append(F.regexp_extract_all(whole, F.lit(_PIECES), F.lit(0)), F.lit(""))

    rows = _column(rows, "__pieces", F.flatten(F.transform("__blocks", pieces))).drop("__blocks")
    rows = _column(rows, "__hashes", F.transform("__pieces", lambda piece: F.when(piece == "", _LOWEST).otherwise(F.xxhash64(piece))))

    def near(column: str, place: Column) -> Column:
        return F.coalesce(F.get(F.col(column), place), F.lit(_LOWEST))

    rolling = F.transform("__hashes", lambda own, k: F.when(own == _LOWEST, own).otherwise(F.xxhash64(near("__hashes", k - 1), own)))
    rows = _column(rows, "__rolling", rolling)
    # Half of the pieces are out for their own hash; only the others look around. A block's last chunk has three pieces, too.
    around = [shift for shift in range(-REACH, REACH + 1) if shift]
    ends = F.filter(F.transform("__rolling", lambda own, k: F.when(
        (own == _LOWEST) | (own < 0) & (own < F.least(*(near("__rolling", k + shift) for shift in around)))
        & (near("__rolling", k + REACH + 1) != _LOWEST), k)), lambda k: k.isNotNull())
    rows = _column(rows, "__ends", ends)

    def chunk(end: Column, k: Column) -> Column:
        size = end - F.coalesce(F.get("__ends", k - 1), F.lit(-1))
        return F.array_join(F.slice("__pieces", end - size + 2, size), "")

    return _column(rows, "__chunks", F.transform("__ends", chunk)).drop("__pieces", "__hashes", "__rolling", "__ends")


def _plain(chunks: Column) -> Column:
    """The text that chunks were cut from."""
    return F.encode(F.array_join(chunks, ""), "ISO-8859-1").cast("string")


def _passage(chunk: Column) -> Column:
    """A chunk as it is compared: a paragraph at the end of a text has no line break after it."""
    return F.when(F.endswith(chunk, F.lit("\n")), F.rtrim(chunk, F.lit("\n"))).otherwise(chunk)


def cut_documents(docs: DataFrame, whole_copies: bool = False) -> DataFrame:
    """``docs`` written with their ``__chunks`` in place of ``text``, and a number for each row.

    ``__hashes`` has the hash of every chunk that is long enough to be a passage, else null.
    ``__family`` tells documents apart; with ``whole_copies``, equal texts are one.
    """
    rest = [c for c in docs.columns if c != "text"]
    mark = F.xxhash64("text").alias("hash")
    itself = (F.struct(mark) if whole_copies else F.struct("doc_id", mark)).alias("__family")
    rows = _with_chunks(docs.select(*rest, itself, F.length("text").alias("__length"), "text"), F.col("text"))
    hashes = F.transform("__chunks", lambda chunk: F.when(F.length(_passage(chunk)) >= MIN_BYTES, F.xxhash64(_passage(chunk))))
    return materialize(rows.select(*rest, "__family", "__length", "__chunks", hashes.alias("__hashes"),
                                   F.monotonically_increasing_id().alias("__row")), "document-chunks")


def near_copies(likely: DataFrame, holders: DataFrame) -> DataFrame:
    """Documents that are near copies of an earlier one: __family and the earlier one's as ``leader``.

    ``likely`` has a row per document and chunk; ``holders`` the first document of each repeated ``hash``.
    """
    shared = likely.where("leads").select("__row", "__family", "__size", F.xxhash64("chunk").alias("hash")).join(holders, "hash")
    counts = shared.where(F.col("__family") != F.col("first.__family")).groupBy("__row", "__family", "__size", "first").count()
    return counts.where(2 * F.col("count") > F.greatest("__size", "first.__size")).select(
        "__family", F.col("first.__family").alias("leader")).distinct()


def repeated_places(cut: DataFrame, whole_copies: bool = False) -> DataFrame:
    """Per ``__row`` the ``__places`` of chunks that stand elsewhere, too, and are not their first occurrence."""
    cut = cut.withColumn("__size", F.size(F.array_distinct(F.array_compact("__hashes"))))
    holder = [F.min(F.struct("__family", "__size")).alias("first")] if whole_copies else []
    repeated = cut.select("__family", "__size", F.explode("__hashes").alias("hash")).where("hash IS NOT NULL").groupBy("hash").agg(
        F.count("*").alias("times"), *holder).where("times > 1").drop("times")
    if whole_copies:
        repeated = materialize(repeated, "repeated-hashes")
    blocks = F.broadcast(bloom_filter(repeated.select(F.col("hash").alias("url"))))
    places = cut.select("__row", "__family", "__size", "__chunks", "__hashes",
                        F.posexplode("__hashes").alias("place", "hash")).where("hash IS NOT NULL")
    likely = places.join(blocks, block_of(F.col("hash")) == F.col("__block")).where(may_be_in(F.col("hash")))
    chunk = _passage(F.get("__chunks", F.col("place")))
    earlier = F.array_position("__hashes", F.col("hash")).cast("int") - 1
    leads = (earlier == F.col("place")) | (_passage(F.get("__chunks", earlier)) != chunk)
    likely = materialize(likely.select("__row", "__family", "__size", "place", chunk.alias("chunk"), leads.alias("leads")), "likely-repeats")
    if whole_copies:
        leaders = materialize(near_copies(likely, repeated), "near-copies")
        likely = likely.join(leaders, "__family", "left").withColumn("__family", F.coalesce("leader", "__family"))
    # Grouping and joining by the text itself compares bytes. Written first, Spark can split the join's frequent chunks.
    first = materialize(likely.groupBy("chunk").agg(F.min("__family").alias("first"), F.count("*").alias("times")).where(
        "times > 1").drop("times"), "first-places")
    again = likely.join(first, "chunk").where((F.col("__family") != F.col("first")) | ~F.col("leads"))
    return materialize(again.groupBy("__row").agg(F.collect_list("place").alias("__places")), "repeats")


def without_repeats(docs: DataFrame, whole_copies: bool = False) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed_chunks`` and ``removed_chars``.

    With ``whole_copies``, exact and near copies of a document keep what they share with it.
    """
    added = ["removed_chunks", "removed_chars"]
    kept = [c for c in docs.columns if c not in added]
    cut = cut_documents(docs.select(*kept), whole_copies)
    repeats = repeated_places(cut, whole_copies)
    # Only documents that may have lost something travel to the join.
    blocks = F.broadcast(bloom_filter(repeats.select(F.col("__row").alias("url"))))
    tested = cut.drop("__hashes").join(blocks, block_of(F.col("__row")) == F.col("__block"), "left")
    touched = F.coalesce(may_be_in(F.col("__row")), F.lit(False))
    whole = tested.where(~touched).withColumn("__places", F.lit(None).cast("array<int>"))
    joined = tested.where(touched).join(repeats, "__row", "left").select(*whole.columns).union(whole)
    left = F.array_except(F.sequence(F.lit(0), F.size("__chunks") - 1), F.col("__places"))
    rest = F.when(F.col("__places").isNull(), F.col("__chunks")).otherwise(F.transform(left, lambda place: F.get(F.col("__chunks"), place)))
    rows = _column(joined, "__rest", _plain(rest))
    return rows.select(*(F.col("__rest").alias(c) if c == "text" else F.col(c) for c in kept),
                       F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias("removed_chunks"),
                       F.coalesce(F.col("__length") - F.length("__rest"), F.lit(0)).cast("long").alias("removed_chars"))


def cleaned_documents(docs: DataFrame, whole_copies: bool = False) -> DataFrame:
    """``docs`` without repeated passages; documents of which nothing is left go.

    ``n_chars``, where there is one, follows the text.
    """
    cleaned = without_repeats(docs, whole_copies)
    rows = cleaned.where((F.col("removed_chunks") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        size = F.when(F.col("removed_chunks") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        rows = rows.withColumn("n_chars", size)
    return rows.select(*docs.columns)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their text free of repeated passages, and what was taken out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs)
