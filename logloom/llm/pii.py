"""Personal data in texts: patterns propose spans, checks confirm them, context words score them.

Four kinds are always reported when their pattern and check agree: ``email``,
``ip``, ``card`` (Luhn) and ``phone`` (international form).  Three more need
further evidence: ``iban`` must pass the mod-97 check, and ``local_phone`` and
``id_number`` are too unspecific on their own, so a word such as "call" or
"passport" must stand near them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "id_number")
BASE_KINDS = KINDS[:4]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only saves time: a match that fails at the first digit of a
# number fails at its other digits too.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
# Characters of an account number (IBAN) by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
IBAN_RESTS = {length: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for length in set(IBAN_LENGTHS.values())}
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Score before context, and words within CONTEXT_CHARS that raise it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "id_number": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "email", "contact", "write"),
    "ip": ("address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "telephone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer"),
    "local_phone": ("phone", "telephone", "call", "tel", "mobile", "fax"),
    "id_number": ("ssn", "social security", "passport", "tax"),
}
# Whole words only, also in the plural: a "hotel" is no "tel".
CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words)})s?\b", re.IGNORECASE) for kind, words in CONTEXT_WORDS.items()}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 50
MIN_SCORE = 0.5


class Span(NamedTuple):
    kind: str
    start: int  # code points; the end is exclusive
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, in time linear in the text.

    Starting from each @ avoids trying every start in a long run of letters.
    """
    free = 0  # nothing before this position can start a match
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = EMAIL_DOMAIN.match(text, at) if local else None
        free = domain.end() if domain else at + 1
        if domain:
            yield at - local, free
        at = text.find("@", free)


def _digit_count(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and check agree, kind by kind."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= _digit_count(m.group()) <= 15:
            yield "phone", *m.span()
    for m in IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(m.group(1))
        rest = IBAN_RESTS[length].match(text, m.end()) if length else None
        if rest and iban_valid(m.group() + rest.group()):
            yield "iban", m.start(), rest.end()
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()
    for m in ID_NUMBER.finditer(text):
        yield "id_number", *m.span()


def _has_context(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a context word of ``kind`` begins within CONTEXT_CHARS before or after a span."""
    if CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
        return True
    # Words that begin near the end may run on a little.
    after = CONTEXT[kind].search(text, end, end + 2 * CONTEXT_CHARS)
    return after is not None and after.start() < end + CONTEXT_CHARS


def find_spans(text: str | None) -> list[Span]:
    """Personal data in ``text``, ordered by kind (as in ``KINDS``) and start."""
    found = []
    for kind, start, end in _confirmed(text or ""):
        score = SCORES[kind] + CONTEXT_BONUS * _has_context(text, kind, start, end)
        if score >= MIN_SCORE:
            found.append(Span(kind, start, end, min(score, 1.0)))
    return found


def redact(text: str | None) -> str | None:
    """``text`` with each stretch of personal data replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans count as one stretch, named after the span that starts first.
    """
    pieces, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            pieces += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join(pieces) + text[done:] if pieces else text


SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, the personal data in its whole text.

    A null or empty text has an empty list.  Repeated rows and null ids give
    a result row each; other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(text)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    columns = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    found = columns.mapInArrow(scan, f"id {columns.schema['id'].dataType.simpleString()}, spans {SPAN_TYPE}")
    return found.withColumnRenamed("id", id_column)


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` replaced; all columns and rows stay.

    Null and empty texts stay as they are.
    """
    place = docs.columns.index(text_column)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(place)
            new = pa.array([redact(text) for text in old.to_pylist()], old.type)
            yield batch.set_column(place, batch.schema.field(place), new)

    return docs.mapInArrow(replace, docs.schema)
