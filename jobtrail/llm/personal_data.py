"""Find personal data in texts.

Regular expressions propose spans. Checks then confirm or drop them: digit counts and
the Luhn checksum for payment cards, value ranges for IP addresses, the mod-97 checksum
for bank account numbers. Words near a span raise or lower its score. Positions count
code points, and a span's end is exclusive.

Null and empty texts have no spans. Texts are searched whole, whatever their length:
each pattern is written so that no stretch of characters is read more than a few times.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*BASE_KINDS, "iban", "ssn")

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Words that make a reading more likely, and words that speak for some other number.
CONTEXT = {
    "email": ("mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "address", "server", "host", "adresse"),
    "card": ("card", "visa", "mastercard", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security"),
}
OTHER_NUMBERS = ("isbn", "version", "order", "invoice", "serial", "part")
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.5}
CONTEXT_CHARS = 40
_CONTEXT_WORDS = re.compile(r"\w+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether a bank account number passes the mod-97 checksum."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # An address needs an @, and begins with the whole run of allowed characters before it.
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if 15 <= len(account) <= 34 and mod_97(account):
            yield "iban", m.start(), m.end()
    for m in _SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    words = set(_CONTEXT_WORDS.findall(near.lower()))
    score = PRIOR[kind]
    if words.intersection(CONTEXT[kind]):
        score += (1 - score) / 2
    elif words.intersection(OTHER_NUMBERS):
        score /= 2
    return round(score, 4)


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans of a text by start, then by kind."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found.extend(_numbers(text))
    found.sort(key=lambda s: (s[1], ALL_KINDS.index(s[0])))
    return [Span(kind, start, end, _score(text, kind, start, end)) for kind, start, end in found]


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and its ``spans`` (kind, start, end, score)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(search, f"doc_id {id_type}, spans {SPANS_TYPE}"))


def personal_data_digest(spark, location: str, min_score: float = 0.5) -> DataFrame:
    """Per document: spans of each basic kind, and a digest of where they are.

    Bank account and social security numbers are listed in ``spans`` from ``min_score`` on.
    """
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data(spark.read.parquet(f"{location}/documents.parquet"))
    basic = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kept = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= min_score))
    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(kept).alias("spans"))
