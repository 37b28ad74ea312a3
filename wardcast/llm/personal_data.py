"""Find personal data in whole texts.

Regular expressions propose spans, checksums confirm them (Luhn for payment
cards, mod-97 for bank accounts), and words near a span move its score. Emails,
IP addresses, cards and phone numbers written in their plain international form
are certain and always reported; the other kinds are reported once their score
reaches ``min_score``.

Null text counts as empty. Repeated rows are searched one by one, so every
input row gives one output row; columns other than the two named are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table

# Kinds whose spans are always kept, in report order.
CERTAIN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Patterns whose form alone does not prove them: pattern, starting score, and
# the words that raise the score when they stand near the span.
PROPOSED_KINDS = {
    "account": (_ACCOUNT, 0.4, ("iban", "account", "bank", "konto", "cuenta", "compte")),
    "local_phone": (_LOCAL_PHONE, 0.4, ("phone", "call", "tel", "mobile", "fax", "telefon", "teléfono", "téléphone")),
    "id_number": (_ID_NUMBER, 0.4, ("ssn", "social", "security", "id", "passport")),
}
CHECKSUM_BONUS = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40

_WORD = re.compile(r"\w+")


def passes_luhn(digits: str) -> bool:
    """Luhn check: double every second digit from the right, the sum ends in 0."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) << (k & 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """ISO 7064 check of an IBAN-like account number: remainder 1 modulo 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Every match needs an "@", so look only at the characters around each.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of the kinds that need no context, by kind, each in text order."""
    found = {"email": list(_emails(text)), "ip": [], "card": [], "phone": []}
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found["card"].append(m.span())
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found["phone"].append(m.span())
    return found


def scored_spans(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Spans of ``PROPOSED_KINDS`` with their score after checksum and context."""
    if not re.search(r"[0-9]", text):
        return
    for kind, (pattern, score, hints) in PROPOSED_KINDS.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            value = score
            if kind == "account":
                value += CHECKSUM_BONUS if passes_mod97(m[0].replace(" ", "")) else -score
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            if not {w.lower() for w in _WORD.findall(near)}.isdisjoint(hints):
                value += CONTEXT_BONUS
            yield kind, start, end, min(1.0, value)


def find_personal_data(text: str | None, min_score: float = 0.6) -> list[tuple[str, int, int, float]]:
    """All reported spans as (kind, start, end, score), by kind and then start.

    Positions count code points and the end is exclusive. A proposed span that
    overlaps a certain one is left out.
    """
    text = text or ""
    sure = certain_spans(text)
    spans = [(kind, a, b, 1.0) for kind in CERTAIN_KINDS for a, b in sure[kind]]
    taken = [(a, b) for _, a, b, _ in spans]
    for kind, a, b, score in scored_spans(text):
        if score >= min_score and not any(a < y and x < b for x, y in taken):
            spans.append((kind, a, b, score))
    return spans


SPAN_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_score: float = 0.6) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b, "score": s} for k, a, b, s in find_personal_data(t.as_py(), min_score)]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], ["id", "spans"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(search, f"id {kind}, spans {SPAN_SCHEMA}").withColumnRenamed("id", id_column)


def joined_spans(spans: F.Column) -> F.Column:
    """Spans as text: ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts per kind, all spans, and a digest of the certain ones."""
    found = personal_data(read_corpus_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in CERTAIN_KINDS],
        F.sha2(joined_spans(certain), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
