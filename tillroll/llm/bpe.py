"""Encoding texts with a public BPE vocabulary, and decoding them.

A word starts as its bytes. Again and again the neighbours whose merge has the
lowest rank, the leftmost of them on a tie, become one symbol. A segment tree
over the ranks of adjacent pairs has that merge at its root; a merge changes
three leaves, and only their paths to the root are worked out anew. So a word
takes n log n steps, also where a whole text is a single word. Common words are
short; their trees stand in one array and take their steps together.

No merge crosses the end of a word. Each worker remembers the words it has met,
so most of a text is looked up. How texts are normalized and cut into words
before merging is up to the vocabulary's file.

Texts are taken whole. Null and empty texts have no tokens and decode to the
empty text. Special tokens that stand in a text are encoded as such. Repeated
rows are encoded alike, and all other columns pass through.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

VOCABULARY = "word_bpe_49k.json"
#: Words, and parts of words, that a worker remembers before it starts afresh.
ROOM = 250_000
#: Bytes of text whose unknown words are encoded together.
STRETCH = 1 << 20
#: Symbols up to which words are merged together; a longer word is quicker by itself.
SHORT = 256
#: Symbols, with padding, whose trees are built together.
_TOGETHER = 1 << 20
_NONE = np.int64(1 << 62)
#: Words of these characters are normalized character by character and cut by the file's pattern;
#: the tokenizers library does both for all others.
_LATIN = 0x250
_PLAIN = regex.compile(rf"[\x21-\x7e\xa1-\u{_LATIN - 1:04x}]*")


def merge_long(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """The symbols of one word after all merges, by a segment tree in a list.

    ``ranks`` has the rank of each pair that can be merged, ``merged`` the new symbol of each rank.
    """
    symbols, count = [*symbols, -1], len(symbols)
    width = 1 << (count - 1).bit_length()
    after, before, none = list(range(1, count + 2)), list(range(-1, count)), int(_NONE)

    def leaf(place: int) -> int:
        rank = ranks.get((symbols[place], symbols[after[place]]))
        return none if rank is None else rank * width + place

    tree = [none] * width + [leaf(place) for place in range(count)] + [none] * (width - count)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(place: int, value: int) -> None:
        node = place + width
        tree[node] = value
        while node > 1:
            beside = tree[node ^ 1]
            node >>= 1
            if beside < value:
                value = beside
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] != none:
        rank, place = divmod(tree[1], width)
        gone = after[place]
        symbols[place], symbols[gone] = merged[rank], -1
        after[place] = after[gone]
        before[after[gone]] = place
        put(gone, none)
        put(place, leaf(place))
        if before[place] >= 0:
            put(before[place], leaf(before[place]))
    return [symbol for symbol in symbols if symbol >= 0]


class Merges:
    """The vocabulary's merges: pairs of symbols with their ranks."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        self.ranks, self.symbols = {pair: rank for rank, pair in enumerate(pairs)}, merged
        left, right = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        self.order = np.argsort(left << 32 | right)
        self.keys = np.append((left << 32 | right)[self.order], _NONE)
        self.order = np.append(self.order, 0)
        self.merged = np.array(merged, dtype=np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair's merge in one number; the smallest is the leftmost of the lowest rank."""
        key = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        found = np.searchsorted(self.keys, key)
        return np.where(self.keys[found] == key, self.order[found] * width + place, _NONE)

    def apply(self, words: np.ndarray) -> np.ndarray:
        """Merge ``words``, one per row, whose width is a power of two; -1 stands for no symbol."""
        count, width = words.shape
        if width > SHORT:
            for row in words:
                left = merge_long(row[row >= 0].tolist(), self.ranks, self.symbols)
                row[:] = left + [-1] * (width - len(left))
            return words
        # An empty symbol on either side spares the first and last place a rule of their own.
        symbols = np.pad(words, ((0, 0), (1, 1)), constant_values=-1)
        places = np.arange(width + 2)
        after, before = (np.tile(places + step, (count, 1)).ravel() for step in (1, -1))
        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:] = self.leaves(symbols[:, 1:-1], symbols[:, 2:], places[:-2], width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        flat, nodes, live = symbols.reshape(-1), tree.reshape(-1), np.arange(count)
        while True:
            root = nodes[live * 2 * width + 1]
            live, root = live[root != _NONE], root[root != _NONE]
            if not len(live):
                return symbols[:, 1:-1]
            word, top = live * (width + 2), live * 2 * width
            place, symbol = root % width + 1, self.merged[root // width]
            gone = after[word + place]
            following, previous = after[word + gone], before[word + place]
            flat[word + place], flat[word + gone] = symbol, -1
            after[word + place], before[word + following] = following, place
            # The leaf of a word's empty first symbol doesn't exist; its neighbour's is written in its stead.
            earlier = np.where(previous > 0, previous, place)
            own = self.leaves(symbol, flat[word + following], place - 1, width)
            leaf = np.stack([gone, place, earlier]) + (width - 1)
            nodes[top + leaf[0]], nodes[top + leaf[1]] = _NONE, own
            nodes[top + leaf[2]] = np.where(previous > 0, self.leaves(flat[word + previous], symbol, previous - 1, width), own)
            for _ in range(width.bit_length() - 1):
                leaf >>= 1
                children = top + 2 * leaf
                nodes[top + leaf] = np.minimum(nodes[children], nodes[children + 1])


def _byte_signs() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return [chr(byte if byte in visible else 256 + hidden.index(byte)) for byte in range(256)]


class WordPieces:
    """A vocabulary with the token ids of the words met so far."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = Merges([(vocabulary[a], vocabulary[b]) for a, b in pairs], [vocabulary[a + b] for a, b in pairs])
        # The first symbol of each byte; a word's last byte has symbols of its own.
        self.inner = np.array([vocabulary[sign] for sign in _byte_signs()])
        self.last = np.array([vocabulary[sign + end] for sign in _byte_signs()])
        self.special = {token["content"].encode(): np.int32(token["id"]).tobytes() for token in parsed["added_tokens"]}
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.cut = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.plain, self.cut_plain = {code: self.normalize(chr(code)) for code in range(_LATIN)}, regex.compile(pattern).findall
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _parts_of(self, word: str) -> list[str]:
        if _PLAIN.fullmatch(word):
            return self.cut_plain(word.translate(self.plain))
        return [part for part, _ in self.cut(self.normalize(word))]

    def _learn_parts(self, parts: list[str]) -> None:
        """Encode words that are normalized and cut."""
        spelled = [part.encode() for part in parts]
        sizes = np.fromiter(map(len, spelled), np.int64, len(parts))
        codes, ends = np.frombuffer(b"".join(spelled), dtype=np.uint8), np.cumsum(sizes)
        symbols = self.inner[codes]
        symbols[ends - 1] = self.last[codes[ends - 1]]
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width)
            for some in np.array_split(chosen, -(-len(chosen) * width // _TOGETHER)):
                inside = np.arange(width) < sizes[some, None]
                rows = np.full((len(some), width), -1, dtype=np.int64)
                rows[inside] = symbols[((ends - sizes)[some, None] + np.arange(width))[inside]]
                merged = self.merges.apply(rows)
                ids = merged[merged >= 0].astype(np.int32).tobytes()
                cuts = np.append(0, 4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
                self.parts.update((parts[k], ids[a:b]) for k, a, b in zip(some.tolist(), cuts, cuts[1:]))

    def learn(self, words: set[bytes]) -> None:
        """Encode ``words``. Parts of earlier words may be forgotten."""
        if len(self.parts) > ROOM:
            self.parts.clear()
        cut = {word: self._parts_of(word.decode()) for word in words}
        if new := list({part for parts in cut.values() for part in parts} - self.parts.keys()):
            self._learn_parts(new)
        get = self.parts.__getitem__
        self.words.update((word, get(parts[0]) if len(parts) == 1 else b"".join(map(get, parts))) for word, parts in cut.items())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text, as 32-bit numbers. The texts' words have to fit in memory together."""
        if len(self.words) > ROOM or not self.words:
            self.words = dict(self.special)
        cut = []
        for text in texts:
            for special in self.special:
                if special in text:  # a special token is a word wherever it stands
                    text = text.replace(special, b" " + special + b" ")
            cut.append(text.split())
        if new := {word for words in cut for word in words if word not in self.words}:
            self.learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def word_pieces(definition: str) -> WordPieces:
    return WordPieces(definition)


def token_names(definition: str) -> list[str]:
    """Each id's token, as the vocabulary writes it."""
    parsed = json.loads(definition)
    ids = parsed["model"]["vocab"] | {token["content"]: token["id"] for token in parsed["added_tokens"]}
    names = [""] * (max(ids.values()) + 1)
    for token, number in ids.items():
        names[number] = token
    return names


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``STRETCH`` bytes of ``text``, one row at least."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)) // STRETCH
        starts = np.flatnonzero(np.diff(upto, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with the token ``ids`` of ``text`` in place of it.

    ``definition`` is the content of a tokenizer file; it is sent to the tasks, so workers need no copy.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in docs.columns if c not in ("text", "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(sent.value)
        for batch in _stretches(batches):
            ids = pieces.encode([text or b"" for text in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [lists], names=[*kept, "ids"])

    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType()))
    return docs.select(*kept, F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def decode_tokens(rows: DataFrame, definition: str) -> DataFrame:
    """``rows`` with the ``text`` that their ``ids`` stand for in place of them.

    The file names no decoder, so tokens are joined by blanks and keep their marks of word ends.
    """
    sent = rows.sparkSession.sparkContext.broadcast(token_names(definition))
    kept = [c for c in rows.columns if c not in ("text", "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(sent.value)
        for batch in batches:
            lists = pc.fill_null(batch.column("ids"), [])
            tokens = pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]), names.take(lists.flatten()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pc.binary_join(tokens, " ")], names=[*kept, "text"])

    return rows.select(*kept, "ids").mapInArrow(run, rows.select(*kept).schema.add("text", "string"))


def vocabulary_file(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)) as file:
        return file.read()


def token_digests(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text tell whether two runs agree."""
    definition = vocabulary_file(tokenizers)
    encoded = encode_texts(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), definition)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return decode_tokens(digests, definition).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
