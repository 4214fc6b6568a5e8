"""Personal data in texts, by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; loose ones add candidates that people write to be read by people, as
``name (at) example (dot) org`` or a phone number without its country. Nobody
has labelled these, so labelers vote on each candidate: the strict pattern, a
format check, a gazetteer of endings and prefixes, the words before it, and
its edges. Expectation maximisation over all candidates of the corpus estimates
how far each labeler can be trusted, and a logistic classifier trained on the
resulting probabilities decides which loose candidates are reported. Strict
matches always are.

The text is read once. Votes have few combinations, so the corpus reaches the
two models as one count per combination, however large it is.

Positions are code points, ends exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("strict", "format", "gazetteer", "context", "edges")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits whose beginning failed, so only beginnings are tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:\(at\)|\[at\]|(?<= )at(?= )|@) ?"
                        r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?| dot )[A-Za-z0-9-]{1,63})+", re.I),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| \. )[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{4}){2}[./_][0-9]{2,7}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[-. ])[0-9]{2,4}(?:[-. ][0-9]{2,4}){1,3}(?![0-9.-])"),
}
_EMAIL_SIGN = re.compile(r"\(at\)|\[at\]| at [\w-]+(?:\.| dot | ?[\[(]dot)\w| @ ", re.I)

#: Common endings of mail domains.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "ch", "at", "eu")
#: First digits of payment cards.
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "35", "36", "60", "65", "62", "22", "27")
#: Words that announce each kind, in English, German, French and Spanish, and words that announce other numbers.
CUES = {
    "email": ("mail", "email", "e-mail", "contact", "kontakt", "correo", "courriel", "write"),
    "ip": ("ip", "address", "host", "server", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta", "credit"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "anruf", "téléphone", "teléfono", "móvil"),
}
OTHER_NUMBERS = ("version", "isbn", "order", "invoice", "page", "article", "section", "id", "no", "nr", "seite", "número", "serial")
_WORD = re.compile(r"[^\W_]+(?:-[^\W_]+)?")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign. A name can't hold the sign, so it begins where its characters do."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        sign = text.find("@", max(sign + 1, done))


def valid(kind: str, found: str) -> bool:
    """The format checks that a pattern can't express."""
    digits = _digits(found)
    if kind == "ip":
        return all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in re.findall(r"[0-9]+", found))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 if kind == "phone" else True


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all matches of the strict patterns, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(KINDS[kind], m[0])]
    return sorted(spans)


def _loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that don't overlap a strict match or an earlier candidate."""
    kinds = [0] if _EMAIL_SIGN.search(text) else []
    kinds += [1, 2, 3] if _DIGIT.search(text) else []
    found = sorted((m.start(), kind, m.end()) for kind in kinds for m in _LOOSE[KINDS[kind]].finditer(text))
    spans, taken, k, free = [], sorted(taken), 0, 0
    for start, kind, end in found:
        while k < len(taken) and taken[k][0] < end:
            free = max(free, taken[k][2])
            k += 1
        if start >= free:
            spans.append((start, kind, end))
            free = end
    return spans


def votes(text: str, start: int, kind: int, end: int, strict: bool) -> int:
    """The labelers' votes (0 against, 1 none, 2 for) and the kind, as one number."""
    name, found = KINDS[kind], text[start:end]
    digits = _digits(found)
    known = {"email": lambda: re.split(r"[^a-z0-9]+", found.lower())[-1] in ENDINGS,
             "ip": lambda: not digits.startswith("0"),
             "card": lambda: digits.startswith(CARD_PREFIXES),
             "phone": lambda: found.startswith(("+", "0", "("))}[name]()
    before = set(_WORD.findall(text[max(0, start - 40):start].lower())[-4:])
    context = 2 if before.intersection(CUES[name]) else 0 if before.intersection(OTHER_NUMBERS) else 1
    apart = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())
    code = kind
    for vote in (2 if strict else 1, 2 if valid(name, found) else 0, 2 if known else 0, context, 2 if apart else 0):
        code = 3 * code + vote
    return code


_SPAN = "array<struct<start:int,kind:int,end:int,strict:boolean,votes:int>>"


def candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with all candidate spans, in order, in place of ``text``."""
    kept = [c for c in docs.columns if c not in ("text", "candidates")]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.int32())]))

    def spans(text: str | None) -> list[dict]:
        if not text:
            return []
        strict = strict_spans(text)
        both = sorted([(*s, True) for s in strict] + [(*s, False) for s in _loose_spans(text, strict)])
        return [{"start": a, "kind": k, "end": b, "strict": s, "votes": votes(text, a, k, b, s)} for a, k, b, s in both]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([spans(text.as_py()) for text in batch.column("text")], type=kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=[*kept, "candidates"])

    schema = docs.select(*kept, F.lit(None).cast(_SPAN).alias("candidates")).schema
    return docs.select(*kept, "text").mapInArrow(run, schema)


def _unpack(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes by candidate and labeler, and kinds."""
    columns = []
    for _ in LABELERS:
        codes, vote = np.divmod(codes, 3)
        columns.append(vote)
    return np.stack(columns[::-1], axis=1), codes


def label_probabilities(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that each combination of votes marks personal data.

    Labelers vote independently given the truth. Starting from the majority,
    their reliabilities and the truth are estimated in turn until they settle.
    """
    seen = np.eye(3)[_unpack(codes)[0]]
    truth = 1 / (1 + np.exp(-(seen[:, :, 2] - seen[:, :, 0]).sum(axis=1)))
    while True:
        odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1))
        rates = [np.einsum("n,nlv->lv", counts * side, seen) + 1 for side in (truth, 1 - truth)]
        yes, no = (np.log(rate / rate.sum(axis=1, keepdims=True)) for rate in rates)
        new = 1 / (1 + np.exp(-np.clip(odds + np.einsum("nlv,lv->n", seen, yes - no), -500, 500)))
        if np.abs(new - truth).max() < 1e-6:
            return new
        truth = new


def train_classifier(codes: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """The classifier's probability for each combination: logistic regression by Newton's method."""
    seen, kinds = _unpack(codes)
    features = np.hstack([np.eye(3)[seen].reshape(len(codes), -1), np.eye(len(KINDS))[kinds]])
    weights = np.zeros(features.shape[1])
    share = counts / counts.sum()
    while True:
        guess = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (share * (truth - guess)) - 1e-3 * weights
        curve = (features.T * (share * guess * (1 - guess))) @ features + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            return 1 / (1 + np.exp(-features @ weights))


def accepted_votes(found: DataFrame) -> list[int]:
    """Combinations of votes that the trained classifier takes for personal data."""
    table = found.select(F.inline("candidates")).groupBy("votes").count().toPandas().sort_values("votes")
    if table.empty:
        return []
    codes, counts = table["votes"].to_numpy(), table["count"].to_numpy(dtype=float)
    chance = train_classifier(codes, counts, label_probabilities(codes, counts))
    return codes[chance > 0.5].tolist()


def _shown(spans: Column) -> Column:
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``, an array of (start, kind number, end, strict, votes), in place of ``text``."""
    found = materialize(candidates(docs), "personal-data")
    accepted = F.lit(accepted_votes(found) or [-1])
    reported = F.filter("candidates", lambda s: s["strict"] | F.array_contains(accepted, s["votes"]))
    return found.withColumn("personal_data", reported).drop("candidates")


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document the number of strict matches of each kind, their digest, and all spans found."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    strict = F.filter("personal_data", lambda s: s["strict"])

    def count(kind: int) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(_shown(strict), 256).alias("base_sha256"),
                        _shown(F.col("personal_data")).alias("spans"))
