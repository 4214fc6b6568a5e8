"""BPE tokens, vector codes and the Merkle manifest against brute force, with odd rows. All data is made up for the tests."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import bpe, manifest, vector_codes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, leaf string"


# --- BPE ---

@pytest.fixture(scope="module")
def definition():
    return bpe.vocabulary_file()


def merged_by_scanning(symbols, ranks, merged):
    """Look through all pairs for each merge."""
    symbols = list(symbols)
    while True:
        found = min(((ranks[pair], k) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks), default=None)
        if found is None:
            return symbols
        symbols[found[1]:found[1] + 2] = [merged[found[0]]]


def test_trees_merge_like_scanning():
    # A small alphabet with chance merges, some of which make pairs of a lower rank than their own.
    draw = random.Random(5)
    pairs = list({(draw.randrange(12), draw.randrange(12)) for _ in range(60)})
    merged = [draw.randrange(12) for _ in pairs]
    merges, ranks = bpe.Merges(pairs, merged), {pair: rank for rank, pair in enumerate(pairs)}
    words = [[draw.randrange(12) for _ in range(draw.randint(1, 16))] for _ in range(500)]
    rows = merges.apply(np.array([word + [-1] * (16 - len(word)) for word in words]))
    expected = [merged_by_scanning(word, ranks, merged) for word in words]
    assert [row[row >= 0].tolist() for row in rows] == expected
    assert [bpe.merge_long(word, ranks, merged) for word in words] == expected


def test_tokens_equal_the_library(spark, definition):
    texts = ["Don't STOP, it's 12:30!", "", None, "  \n\t ", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "ÄÖ ñandú é́ é ΣΑΣ İ ﬁ",
             "日本語のテキスト。次", "x\x1cy \x1d\x1e 1\x1f2 a b c\x85d", "͸ 🙂🙂 👩‍👩‍👧", "!" * 700, "antidisestablishmentarianism" * 40,
             "word " * 500_000, "Don't STOP, it's 12:30!"]
    rows = [(k, text, "xx", None, None, "clash", None) for k, text in enumerate(texts)]
    encoded = bpe.encode_texts(spark.createDataFrame(rows, DOCS), definition)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "leaf", "ids"]
    library = Tokenizer.from_str(definition)
    expected = {k: library.encode(text or "", add_special_tokens=False).ids for k, text in enumerate(texts)}
    assert {row["doc_id"]: row["ids"] for row in encoded.collect()} == expected
    decoded = {row["doc_id"]: row["text"] for row in bpe.decode_tokens(encoded, definition).collect()}
    assert decoded == {k: library.decode(ids, skip_special_tokens=False) for k, ids in expected.items()}
    assert bpe.decode_tokens(encoded.where("false"), definition).collect() == []


def test_forgotten_words_are_encoded_again(definition, monkeypatch):
    monkeypatch.setattr(bpe, "ROOM", 3)
    pieces, library = bpe.WordPieces(definition), Tokenizer.from_str(definition)
    for text in ["one two three four", "two five six seven", "one two three four"]:
        ids = np.frombuffer(pieces.encode([text.encode()])[0], dtype=np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids


# --- vector codes ---

def test_candidates_hold_the_nearest_entry():
    draw = np.random.default_rng(3)
    entries = draw.integers(-50, 50, (16, 4))
    entries[5] = entries[2]  # a tie goes to the first
    parts = draw.integers(-60, 60, (3000, 4))
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    book = vector_codes.Codebook(entries)
    code, error = book.nearest(parts)
    assert code.tolist() == distances.argmin(axis=1).tolist() and error.tolist() == distances.min(axis=1).tolist()
    assert np.bitwise_count(book.candidates(parts)).mean() < 12  # slices leave entries out


def codes_by_measuring(rows):
    """Plain k-means on all distances: codes and errors by id."""
    vectors = np.array([[math.floor(x * 4096) for x in vector] for _, vector in rows])
    codes, errors = [], 0
    for part in np.split(vectors, 8, axis=1):
        book = part[:16].copy()
        for k in range(7):
            distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = distances.argmin(axis=1)
            if k < 6:
                for entry in set(code.tolist()):
                    book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
        codes.append(code)
        errors = errors + distances.min(axis=1)
    return {vec_id: (list(code), error) for (vec_id, _), code, error in zip(rows, np.stack(codes, axis=1).tolist(), errors.tolist())}


def test_codes_equal_plain_clustering(spark):
    draw = random.Random(8)
    good = [(k, [draw.choice([-1, 1]) * 0.4 + draw.gauss(0, 0.1) for _ in range(16)]) for k in range(300)]
    good = [(k, np.float32(vector).tolist()) for k, vector in good] + [(300, [0.5] * 16), (301, [0.5] * 16)]
    odd = [(400, None), (401, [None] + [0.0] * 15), (402, [float("nan")] * 16), (403, [float("-inf")] * 16), (404, [1.0]), (405, [])]
    table = spark.createDataFrame([(k, v, "clash") for k, v in odd + good[::-1]], "vec_id long, embedding array<float>, code string")
    length, books = vector_codes.fit_codebooks(table)
    coded = vector_codes.compress(table, length, books)
    assert {row["vec_id"]: (row["code"], row["error"]) for row in coded.collect()} == codes_by_measuring(good)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 3e38, -1.0]), (1, [0.5, 3e38, -1.0])], "vec_id long, embedding array<float>")
    coded = vector_codes.compress(table, *vector_codes.fit_codebooks(table)).collect()
    assert [(row["code"], row["error"]) for row in coded] == [([0] * 8, 0)] * 2
    empty = table.where("false")
    assert vector_codes.compress(empty, *vector_codes.fit_codebooks(empty)).collect() == []


# --- manifest ---

def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if row[name] is None else str(row[name]) for name in manifest.FIELDS]
    return digest(*("-" if value is None else f"{len(value.encode())}:{value}" for value in values))


def tree_by_levels(nodes):
    """Root and, for each node, the steps of its proof."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, place in zip(proofs, at):
            start = place - place % 2
            proof.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 2])))
        at, nodes = [place // 2 for place in at], [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def documents(spark, sizes):
    rows = [(1000 * place + k, f"text {k} é", lang, None if k % 5 else "src", None if k % 7 == 0 else k, "clash", "clash")
            for place, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("sizes", [{"en": 333, None: 5, "": 1, "é": 64, "zz": 33}, {"en": 1}, {None: 37}])
def test_proofs_equal_a_tree_built_at_once(spark, sizes):
    docs = documents(spark, sizes)
    rows = sorted(docs.collect(), key=lambda row: row["doc_id"])
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree_by_levels([leaf_of(row) for row in rows if row["lang"] == lang]) for lang in langs}
    root, last = tree_by_levels([trees[lang][0] for lang in langs])
    expected = {}
    for lang, upper in zip(langs, last):
        for row, steps in zip((row for row in rows if row["lang"] == lang), trees[lang][1]):
            proof = digest(*(left + right for left, right in steps + upper))
            expected[row["doc_id"]] = (leaf_of(row), trees[lang][0], root, proof, root, True)
    checked = manifest.verify_documents(docs, manifest.build_manifest(docs))
    assert {row[0]: tuple(row[1:]) for row in checked.collect()} == expected


def test_changed_and_missing_documents_are_found(spark):
    docs = documents(spark, {"en": 90, "de": 20})
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    book = manifest.build_manifest(docs)
    now = docs.where("doc_id <> 8 OR doc_id IS NULL").withColumn("text", F.when(F.col("doc_id") == 1005, "other").otherwise(F.col("text")))
    checked = manifest.verify_documents(now, book)
    assert checked.count() == 112
    assert {(row["doc_id"], row["folded_root"] is None) for row in checked.where("NOT verified").collect()} == {(8, True), (1005, False)}


def test_empty_table_has_an_empty_manifest(spark):
    docs = documents(spark, {"en": 3})
    assert manifest.verify_documents(docs, manifest.build_manifest(docs.where("false"))).collect() == []
