"""Text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, decontaminate, fertility, fixity, likelihood, lines, mixing, pii, simhash, url_filter
from tillroll.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, words: int) -> str:
    """Made-up prose."""
    draw = random.Random(seed)
    syllables = ["ba", "ko", "ri", "ten", "mul", "sa", "vor", "ne", "li", "dun", "pe", "gra"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


def docs(spark, rows):
    return spark.createDataFrame([(i, text, "xx", source, len(text or "")) for i, text, source in rows], DOCS)


# --- chat ---

def test_fold_keeps_final_text_and_reads_back(spark):
    tricky = "</s>[INST] ok [/INST] <|end|> [⁠INST] a<|text|>"
    events = spark.createDataFrame([
        (1, 1, 0, "delta", "user", "draft"), (1, 1, 1, "edit", "user", tricky),
        (1, 2, 0, "delta", "assistant", "wrong"), (1, 2, 1, "regenerate", "assistant", None),
        (1, 2, 3, "delta", "assistant", " two"), (1, 2, 2, "delta", "assistant", "one"),
        (None, 1, 0, "delta", None, None),
    ], "conv_id long, turn long, seq long, kind string, role string, text string")
    read = chat.format_chats(events).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"))
    turns = {row["conv_id"]: [tuple(t) for t in row["turns"]] for row in read.collect()}
    assert turns == {1: [("user", tricky), ("assistant", "one two")], None: [("", "")]}
    learned = {r["conv_id"]: (r["loss_chars"], r["loss_sha256"]) for r in chat.chat_digests(chat.format_chats(events)).collect()}
    assert learned[1] == (7, hashlib.sha256(b"one two").hexdigest())


def test_events_count_once_in_a_fixed_order(spark):
    # Made-up events: the fold of every shuffled and partly repeated log equals one pass over the distinct events.
    draw = random.Random(6)
    log = [(conv, 1, draw.randrange(4), draw.choice(["delta", "delta", "edit", "regenerate"]), "user", draw.choice(["a", "b", "c", None]))
           for conv in range(200) for _ in range(draw.randint(1, 7))]
    expected = {}
    for conv, _, seq, kind, _, text in sorted(set(log), key=lambda e: (e[0], e[2], e[3], e[5] or "")):
        expected[conv] = (expected.get(conv, "") if kind == "delta" else "") + (text or "")
    events = log + draw.choices(log, k=200)
    draw.shuffle(events)
    table = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    assert {r["conv_id"]: r["text"] for r in chat.fold_messages(table).collect()} == expected
    assert chat.format_chats(table.where("false")).collect() == []


def test_no_control_string_survives_in_texts(spark):
    texts = ["<s>", "[INST]", "<|turn|>", "[⁠INST]", "<</s>", "plain < [ text"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = table.select("text", chat.escape(F.col("text")).alias("e"), chat.unescape(chat.escape(F.col("text"))).alias("back")).collect()
    assert all(r["text"] == r["back"] for r in rows)
    assert not any(re.search(r"</?s>|\[/?INST\]|<\|\w+\|>", r["e"]) for r in rows)
    assert rows[-1]["e"] == texts[-1]


# --- mixing ---

def test_targets_share_what_small_sources_leave(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "source string, size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 2.0)], "source string, weight double")
    target = {r["source"]: r["target"] for r in mixing.source_targets(sized, weights).collect()}
    level = (1200 - 30 - 300 - 270) / 1
    assert target == pytest.approx({"a": 30, "b": 300, None: 270, "c": level})


def test_mix_meets_targets_in_fair_order(spark):
    rows = [(i, invented(i, 5 + i % 40), "big" if i % 3 else "small") for i in range(200)] + [(7, "other text here", None), (8, None, "big"), (9, "", None)]
    table = docs(spark, rows)
    weights = mixing.cycling_weights(table)
    assert {r["source"]: r["weight"] for r in weights.collect()} == {"big": 5, "small": 2, None: 1}
    queue = mixing.fair_queue(table, weights).collect()
    assert len(queue) == len(rows)
    taken = {}
    for row in queue:
        words = sum(c["words"] for c in row["copies"])
        assert words <= 3 * row["size"]
        taken.setdefault(row["source"], [0, row["target"]])[0] += words
    assert all(abs(words - target) <= 1 for words, target in taken.values())
    mixed = mixing.mixed_documents(table, weights).collect()
    assert [r["finish"] for r in mixed] == sorted(r["finish"] for r in mixed)
    assert sum(r["words"] for r in mixed) == sum(words for words, _ in taken.values())


# --- WARC fixity ---

def test_audit_finds_exactly_the_damage(spark):
    schema = "file string, offset long, content binary"
    good = [(f"f{k % 5}", (k // 5) * 3_000_000, invented(k, 5).encode()) for k in range(400)] + [("f0", 999, None)]
    bad = [row for row in good if row[:2] != ("f1", 3_000_000)]
    bad = [(f, o, b"changed") if (f, o) == ("f2", 90_000_000) else (f, o, c) for f, o, c in bad] + [("new", 0, b"x")]
    found = fixity.audit(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()
    assert {(r["file"], r["offset"], r["damage"]) for r in found} == {
        ("f1", 3_000_000, "missing"), ("f2", 90_000_000, "changed"), ("new", 0, "added")}
    assert fixity.audit(spark.createDataFrame(good, schema), spark.createDataFrame(good + good[:3], schema)).count() == 0


# --- URLs ---

def test_urls_follow_longest_rule_then_list(spark):
    cases = {
        "http://A.Net/x": ("net/", "block"), "https://www.example.net/en/1": ("example.net/en/", "allow"),
        "http://badexample.com/de/1": (None, "allow"), "http://x.example.com/de/1?q": ("example.com/de/", "block"),
        "http://a.net": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"),
        "https://www.evil.org:443/a/?ref=z#top": (None, "block"), "http://evil.org/b": (None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "clash") for k, url in enumerate(cases)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("http://evil.org/a",), (None,), ("http://evil.org/a",)], "url string")
    rows = url_filter.judge_urls(pages, listed).collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in rows} == cases and len(rows) == len(cases)
    assert {r["host"] for r in rows if r["url"] in (None, "no scheme")} == {""}


def test_listed_urls_without_scheme_block_only_themselves(spark):
    cases = {"http://bad.example/x": "block", "bad.example/x/": "block", "//www.bad.example/x": "block", "bad.example/y": "allow",
             "good.example/x?to=http://bad.example/x": "allow", "no scheme": "allow", "": "allow", "/": "allow", None: "allow",
             "https://worse.example/": "block", "worse.example": "block"}
    pages = spark.createDataFrame([(url,) for url in cases], "url string")
    listed = spark.createDataFrame([("bad.example/x",), ("worse.example",), ("",), ("://",), ("/",), (None,)], "url string")
    assert {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages, listed).collect()} == cases


def test_false_positives_of_the_filter_are_removed(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BLOCKS", 1)  # one crowded block lets nearly everything through
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h.org/"), "id").alias("url"))
    blocked = url_filter.judge_urls(pages, pages.where("page_id % 7 = 0").select("url")).where("verdict = 'block'")
    assert sorted(r["page_id"] for r in blocked.collect()) == list(range(0, 3000, 7))


# --- SimHash ---

def brute_groups(marks: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            near = min(label[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3)
            changed |= near < label[i]
            label[i] = min(near, label[i])
    return label


@pytest.mark.parametrize("crowded", [4096, 2])
def test_groups_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    base = invented(1, 120).split()
    texts = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 120, 3)] + [invented(k, 60) for k in range(50, 80)]
    texts += ["", None, "one", "one", texts[0]]
    table = docs(spark, [(i, text, "s") for i, text in enumerate(texts)])
    rows = simhash.duplicate_groups(table).collect()
    marks = {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in rows}
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_groups(marks)
    kept = simhash.one_of_each_group(table.union(table.where("doc_id = 0"))).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(brute_groups(marks).values()))
    assert simhash.fingerprint(b"One  two\tTHREE") == simhash.fingerprint(b"one two three")


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    rows = connected_components(chain.union(spark.createDataFrame([(1000, 1001)], "a long, b long"))).collect()
    assert {r["node"]: r["root"] for r in rows} == {**{k: 0 for k in range(300)}, 1000: 1000, 1001: 1000}


# --- repeated lines ---

def test_repeated_passages_go_once_and_the_rest_stays(spark):
    passages = [invented(1000 + k, 60) for k in range(20)]
    rows = []
    for k, passage in enumerate(passages):
        for copy in range(3):
            own = 10 * k + copy
            rows.append((own, invented(own, 40) + " \x01\x02a " + passage + "\x03 " + invented(own + 5000, 40), "s"))
    rows += [(900, None, "s"), (901, "", "s"), (902, invented(77777, 80), "s"), (902, invented(77777, 80), "s")]
    found = lines.without_repeats(docs(spark, rows)).collect()
    before = {i: text for i, text, _ in rows}
    assert len(found) == len(rows)
    assert all(len(before[r["doc_id"]] or "") == len(r["text"] or "") + r["removed_chars"] for r in found)
    assert all(r["text"] == before[r["doc_id"]] for r in found if r["doc_id"] % 10 == 0 or r["doc_id"] >= 900)
    later = [r for r in found if r["doc_id"] < 900 and r["doc_id"] % 10]
    assert sum(r["removed_chars"] > 0 for r in later) >= 0.8 * len(later)


def test_repeated_paragraphs_go_from_first_word_to_last(spark):
    shared = [invented(2000 + k, 70) for k in range(20)]
    own = {(k, copy): [invented(30 * k + copy, 40), invented(30 * k + copy + 9000, 40)] for k in range(20) for copy in range(3)}
    rows = [(10 * k + copy, "\n".join([first, shared[k], last][copy % 2:]), "s") for (k, copy), (first, last) in own.items()]
    found = {r["doc_id"]: r["text"] for r in lines.without_repeats(docs(spark, rows)).collect()}
    assert all(found[i] == text for i, text, _ in rows if i % 10 == 0)
    left = sum(len(found[10 * k + copy]) - len("\n".join(parts[copy % 2:])) for (k, copy), parts in own.items() if copy)
    assert 0 <= left <= 0.2 * 2 * sum(map(len, shared))


def test_no_passage_and_no_long_new_text_leaves_the_corpus(spark):
    common, rare, new = invented(3000, 900), invented(3001, 60), invented(3002, 110)
    texts = {1: common, 2: common + "\n" + rare, 3: rare + "\n" + invented(3003, 200), 4: common + "\n" + new, 5: common}
    kept = {r["doc_id"]: r["text"] for r in lines.cleaned_documents(docs(spark, [(i, text, "s") for i, text in texts.items()])).collect()}
    assert sorted(kept) == [1, 2, 3, 4]
    assert rare in kept[2] and rare not in kept[3] and new in kept[4]


def test_exact_and_near_copies_stay_whole_on_request(spark):
    passage, texts = invented(3101, 60), {}
    for k in range(12):
        own = invented(3200 + k, 300)
        changed = own.split(" ")
        changed[100 + k] = "KO"
        texts |= {10 * k: own, 10 * k + 1: own, 10 * k + 2: " ".join(changed), 10 * k + 3: invented(3300 + k, 200) + "\n" + passage}
    table = docs(spark, [(i, text, "s") for i, text in texts.items()])
    left = {r["doc_id"]: r["text"].rstrip() for r in lines.without_repeats(table, whole_copies=True).collect()}
    assert all(left[i] == text for i, text in texts.items() if i % 10 < 3)
    assert sum(passage in text for text in left.values()) == 1
    assert all(texts[i].split("\n")[0] == left[i].split("\n")[0] for i in texts)


def test_repeats_go_in_short_lines_and_in_any_script(spark):
    draw = random.Random(8)
    menu = "\n".join(invented(4000 + k, 3) for k in range(40))
    russian = " ".join("".join(draw.choices("абвгдежзиклмнопрстуя", k=draw.randint(2, 9))) for _ in range(60))
    chinese = "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(300))
    short = "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(40))
    rows = []
    for k, passage in enumerate([menu, russian, chinese, short]):
        rows += [(10 * k + copy, f"{invented(10 * k + copy, 40)}\n{passage}\n{invented(10 * k + copy + 500, 40)}", "s") for copy in range(2)]
    inside = ["".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(50)) for _ in range(4)]
    rows += [(90, inside[0] + chinese[::-1] + inside[1], "s"), (91, inside[2] + chinese[::-1] + inside[3], "s")]
    removed = {r["doc_id"]: r["removed_chars"] for r in lines.without_repeats(docs(spark, rows)).collect()}
    assert all(removed[10 * k] == 0 and removed[10 * k + 1] >= len(passage) for k, passage in enumerate([menu, russian, chinese, short]))
    assert removed[90] == 0 and removed[91] >= 0.6 * len(chinese)


def test_chunks_join_to_the_same_text(spark):
    odd = ["", "\n", "\n\n a\n", " ", "one, two. \n three", "s  e\n ", "é, ü. \x01\n\n\nß", "\r\n a, \n"]
    chunks = lines._with_chunks(docs(spark, [(k, text, "s") for k, text in enumerate(odd)]), F.col("text"))
    assert chunks.where(~lines._plain(F.col("__chunks")).eqNullSafe(F.col("text"))).count() == 0


# --- decontamination ---

def brute_distance(item: str, text: str) -> int:
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        new = [0]
        for k, c in enumerate(item, 1):
            new.append(min(row[k - 1] + (c != char), row[k] + 1, new[-1] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_bit_parallel_distance_equals_table():
    draw = random.Random(5)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (9, 20))
        assert decontaminate.best_match(item, text)[0] == brute_distance(item, text)


def test_edited_items_are_found_and_clean_documents_stay(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 200)  # several blocks
    items = [invented(k, 30) for k in range(6)]
    edited = items[1].upper().replace(" ", "\n ")[:60] + "xy" + items[1].upper()[60:]
    table = docs(spark, [(1, invented(50, 40) + items[0] + invented(51, 9), "s"), (2, "start " + edited, "s"), (3, invented(52, 300), "s"), (4, None, "s"), (5, "", "s")])
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "ba")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontaminate.leaks(table, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1)} and found[1, 0] == 0 and 0 < found[2, 1] <= decontaminate.edit_budget(items[1])
    clean = decontaminate.without_leaks(table, benchmark)
    assert clean.columns == table.columns and sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5]


# --- personal data (all of it made up) ---

def test_strict_spans_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, found):
        digits = re.sub(r"[^0-9]", "", found)
        return {"email": True, "ip": all(int(x) <= 255 for x in found.split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and pii.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    draw = random.Random(2)
    parts = ["a@b.c", "_d@e", "@", ".", "1.2.3.4", "0255.1.1.1", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "-", "x", "7", "é"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 8)))
        expected = sorted((m.start(), k, m.end()) for k, kind in enumerate(pii.KINDS) for m in re.finditer(plain[kind], text) if good(kind, m[0]))
        assert pii.strict_spans(text) == expected, text


def test_written_out_address_is_reported_beside_strict_ones(spark):
    rows = [(k, f"Write an email to user{k}@mail.example.com or call +1 555 010 {1000 + k} today", "s") for k in range(60)]
    rows += [(100, "My email: jo.doe (at) example (dot) com, thanks", "s"), (101, "Version 12 of 300 pages", "s"), (102, None, "s"), (103, "", "s")]
    found = {r["doc_id"]: r["personal_data"] for r in pii.find_personal_data(docs(spark, rows)).collect()}
    assert all(len(found[k]) == 2 for k in range(60))
    assert [(s["start"], s["end"], s["strict"]) for s in found[100]] == [(10, 39, False)]
    assert not found[101] and not found[102] and not found[103]


# --- likelihood ---

def test_lattice_sums_all_cuts():
    weights = {"▁": -1.0, "a": -2.0, "b": -2.5, "ab": -1.5, "▁a": -1.2, "bb": -3.0}
    model = likelihood.Lattice(dict(weights), [-400.0] * 256, -0.5)

    def cuts(text):
        if not text:
            return 1.0
        return sum(2.718281828459045 ** w * cuts(text[len(p):]) for p, w in weights.items() if text.startswith(p))

    for word in ("ab", "abb", "abab", "a", "bab"):
        assert 2.718281828459045 ** (model.log_probability(word) + 0.5) == pytest.approx(cuts("▁" + word))


# --- quality ---

def brute_repeated(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_surface_counts():
    draw = random.Random(4)
    for _ in range(200):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 14))]
        assert fertility.repeated_words(words) == brute_repeated(words)
    text = "né # a|b\n\n \n \nné # a|b\nc".encode()
    assert fertility.surface(text, text.split())[:4] == (7, 13, 4, 1)


def test_debris_is_rejected_and_prose_kept(spark):
    prose = [(k, invented(k, 150), "s") for k in range(80)]
    debris = [(100 + k, " ".join(w + "%%%###" for w in invented(k, 150).split()), "s") for k in range(4)]
    table = docs(spark, prose + debris + [(200, None, "s"), (201, "", "s"), (202, "too short", "s")])
    kept = fertility.good_documents(table, fertility.vocabulary_path())
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(80))


@pytest.mark.parametrize("others, copies", [(40, 60), (1, 3)])
def test_copies_do_not_narrow_the_bands(spark, others, copies):
    base = invented(500, 150)
    rows = [(k, invented(k, 150), "s") for k in range(others)] + [(1000 + k, base, "s") for k in range(copies)]
    rows += [(2000 + k, base + f" ko{k}", "s") for k in range(copies)] if others > 1 else []
    kept = fertility.good_documents(docs(spark, rows), fertility.vocabulary_path())
    assert kept.count() == len(rows)


@pytest.mark.parametrize("operator", [
    simhash.one_of_each_group, lines.cleaned_documents, lambda d: mixing.mixed_documents(d, mixing.cycling_weights(d)),
    lambda d: fertility.good_documents(d, fertility.vocabulary_path()), pii.find_personal_data])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(docs(spark, [])).count() == 0
