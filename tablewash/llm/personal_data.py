"""Personal data in texts: found by pattern, confirmed by checksum, scored by context.

A regular expression proposes spans of each kind. A validator confirms or
drops them: Luhn for card numbers, mod 97 for bank accounts (IBAN), value
ranges for addresses. A word such as "phone" or "account" just before a span
raises its score, and spans scoring at least ``MIN_SCORE`` are reported. Email,
IP, card and international phone formats are clear enough to pass alone; bank
accounts, shorter card numbers and national phone numbers need a checksum or
context.

Null text is empty and has no spans. A span of a less certain kind that
overlaps a more certain one is dropped; otherwise kinds don't affect each other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.sources.tables import read_table

MIN_SCORE = 0.6
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3


def luhn(digits: str) -> bool:
    """True if the last digit is the Luhn check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """True if an IBAN's check digits fit the rest of it."""
    compact = account.replace(" ", "").upper()
    number = "".join(str(int(c, 36)) for c in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


#: Characters of an IBAN by country; a code that isn't here may have any length.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")
#: An IBAN of each length, with or without a space after every fourth character.
_IBANS = {n: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + r"\b")
          for n in range(34, 14, -1)}


def ibans(text: str) -> Iterator[re.Match]:
    """Bank accounts whose length fits their country and whose check digits fit, whatever follows them."""
    at = 0
    while start := _IBAN_START.search(text, at):
        at = start.end()
        length = IBAN_LENGTHS.get(start[0][:2])
        for pattern in [_IBANS[length]] if length else _IBANS.values():
            found = pattern.match(text, start.start())
            if found and mod_97(found[0]):
                yield found
                at = found.end()
                break


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


class Kind(NamedTuple):
    """A kind of personal data: what finds spans, what confirms one, and its scores."""

    name: str
    find: Callable[[str], Iterator[re.Match]]
    confirmed: Callable[[str], bool]
    score: float
    context: re.Pattern | None = None


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE)


# `[0-9](?<![0-9].)` is the first digit of a run: a later start in the same run
# can't succeed where the first failed, and would take quadratic time on long runs.
KINDS = [
    Kind("ip", re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}", re.DOTALL).finditer,
         lambda s: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in s.split(".")), 0.9),
    Kind("card", re.compile(r"[0-9](?<![0-9].)(?:[ -]?[0-9])++", re.DOTALL).finditer,
         lambda s: 16 <= len(d := _digits(s)) <= 19 and luhn(d), 0.9),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer, lambda s: 8 <= len(_digits(s)) <= 15, 0.8),
]
EXTRA_KINDS = [
    Kind("iban", ibans, lambda s: True, 0.7,
         _words("iban", "account", "konto", "compte", "cuenta")),
    Kind("card", re.compile(r"\b[0-9](?:[ -]?[0-9]){12,14}\b").finditer, lambda s: luhn(_digits(s)), 0.4,
         _words("card", "visa", "amex", "karte", "carte", "tarjeta")),
    Kind("phone", re.compile(r"\b0[0-9](?:[ ./-]?[0-9]){6,12}\b|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b").finditer,
         lambda s: True, 0.4, _words("phone", "tel", "telefon", "téléphone", "teléfono", "call", "mobile", "fax")),
]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost email addresses, looked for from each @ so that long words cost nothing."""
    done = 0
    for found in _DOMAIN.finditer(text):
        start = at = found.start()
        while start > done and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        if start < at:
            yield start, found.end()
            done = found.end()


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    plain: bool  # of a kind that needs no context


def find_spans(text: str) -> list[Span]:
    """All personal data in one text, in code points, end exclusive."""
    spans = [Span("email", *at, 0.9, True) for at in emails(text)] if "@" in text else []
    for kind in KINDS:
        spans += [Span(kind.name, *m.span(), kind.score, True) for m in kind.find(text)
                  if kind.confirmed(m[0])]
    for kind in EXTRA_KINDS:
        for m in kind.find(text):
            near = kind.context.search(text, max(0, m.start() - CONTEXT_CHARS), m.start())
            score = kind.score + (CONTEXT_BONUS if near else 0)
            if score >= MIN_SCORE and kind.confirmed(m[0]) and not any(
                    s.start < m.end() and m.start() < s.end for s in spans):
                spans.append(Span(kind.name, *m.span(), score, False))
    return spans


def redact(text: str) -> str:
    """The text with each span replaced by its kind, as in ``<EMAIL>``."""
    out, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.end <= done:
            continue
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = span.end
    return "".join([*out, text[done:]]) if done else text


ORDER = ["email", "ip", "card", "phone", "iban"]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (ORDER.index(s.kind), s.start)))


def report_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts by kind that need no context, their digest, and all spans."""
    counted = ORDER[:4]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py() or "") for t in batch["text"]]
            plain = [[s for s in spans if s.plain] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *(pa.array([sum(s.kind == kind for s in spans) for spans in plain], pa.int64())
                                 for kind in counted),
                 pa.array([hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in plain], pa.string()),
                 pa.array([_joined(spans) for spans in found], pa.string())],
                [key, *(f"n_{kind}" for kind in counted), "base_sha256", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(report, f"{key} {kind}, {', '.join(f'n_{k} long' for k in counted)}, "
                                   "base_sha256 string, spans string")


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null stays null."""

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if t is None else redact(t) for t in batch[text].to_pylist()],
                             batch.schema.field(text).type)
            yield batch.set_column(batch.schema.get_field_index(text), text, texts)

    return docs.mapInArrow(cover, docs.schema)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return report_spans(read_table(spark, data_dir, "documents"))
