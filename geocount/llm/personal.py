"""Find personal data in texts.

A regular expression for each kind proposes spans, and a check of their digits
confirms them: Luhn's sum for payment cards, the remainder by 97 for bank
accounts, and digit counts or ranges for the rest.  Each confirmed span has a
score that says how sure its kind is by form alone.  A word nearby that goes
with the kind, such as "phone", raises it.  Kinds whose form is clear are
always reported; doubtful ones, such as a phone number without a country code,
only if such a word lifts them to ``LEAST_SCORE``.

All patterns take time in proportion to the text, also on very long runs of
digits or letters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEAST_SCORE = 0.5
NEARBY = 40  # characters before and after a span that are searched for words of its context
CONTEXT_GAIN = 0.3

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b")
_WORD = re.compile(r"[^\W\d_]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def luhn(text: str) -> bool:
    """If the digits of ``text`` have the check digit of payment cards."""
    digits = [int(d) for d in reversed(_digits(text))]
    return sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def mod_97(text: str) -> bool:
    """If ``text`` has the check digits of an international bank account number."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # the part before the @ is found backwards from it, so that long runs of letters are read once
    free = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        free = at + 1
        if start < at:
            yield start, domain.end()
            free = domain.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for account in _ACCOUNT.finditer(text):
        number = account[0]
        while len(number) >= 15 and not mod_97(number):  # the last groups may be words that follow
            number = number.rpartition(" ")[0]
        if len(number) >= 15:
            yield account.start(), account.start() + len(number)


def _matches(pattern: str, holds: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)

    def find(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in compiled.finditer(text) if holds(m[0]))

    return find


def _is_address(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


@dataclass(frozen=True)
class Kind:
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]  # confirmed spans of a text
    score: float  # by form alone
    context: frozenset[str]


#: Kinds in the order in which their spans are listed, with words of English, German, French and Spanish that go with them.
KINDS = (
    Kind("email", _emails, 0.9, frozenset("email mail contact kontakt courriel correo".split())),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address), 0.6,
         frozenset("ip address host server adresse serveur dirección servidor".split())),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++", lambda s: 13 <= len(_digits(s)) <= 19 and luhn(s)), 0.7,
         frozenset("card credit visa mastercard karte kreditkarte carte tarjeta".split())),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15), 0.7,
         frozenset("phone tel telephone call mobile fax telefon handy anruf téléphone portable teléfono móvil".split())),
    Kind("iban", _accounts, 0.9,
         frozenset("iban bank account konto compte cuenta".split())),
    Kind("local_phone", _matches(r"(?<![\w+.-])\(?[0-9][ ()./0-9-]{5,18}[0-9](?![\w])", lambda s: 7 <= len(_digits(s)) <= 12), 0.3,
         frozenset("phone tel telephone call mobile fax telefon handy anruf téléphone portable teléfono móvil".split())),
    Kind("social_security", _matches(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", lambda s: s[:3] not in ("000", "666") and s[0] != "9"), 0.3,
         frozenset("ssn social security".split())),
)
CLEAR = 4  # kinds, from the first, that are reported whatever stands nearby


def find_in(text: str) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` of the personal data in one text, in the order of ``KINDS``, then by start."""
    found: list[tuple[str, int, int, float]] = []
    for number, kind in enumerate(KINDS):
        spans = list(kind.find(text))
        if number >= CLEAR and spans:
            spans = _outside(spans, [(start, end) for _, start, end, _ in found])
        for start, end in spans:
            near = f"{text[max(0, start - NEARBY) : start]} {text[end : end + NEARBY]}".lower()
            score = min(1.0, kind.score + CONTEXT_GAIN * (not kind.context.isdisjoint(_WORD.findall(near))))
            if number < CLEAR or score >= LEAST_SCORE:
                found.append((kind.name, start, end, score))
    return found


def _outside(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that don't lie within one of the others."""
    others = sorted(others)
    starts, ends = [start for start, _ in others], list(accumulate((end for _, end in others), max))
    before = [(span, bisect_right(starts, span[0])) for span in spans]
    return [span for span, n in before if not n or ends[n - 1] < span[1]]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            [{"kind": kind, "start": start, "end": end, "score": score} for kind, start, end, score in find_in(text.as_py() or "")]
            for text in batch["text"]
        ]
        yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(found, _SPANS)], names=["rest", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the personal data in each text, to the columns of ``docs`` other than ``text``, kept as ``rest``.

    A span has ``kind``, ``start`` and ``end`` (in characters, the end
    exclusive) and ``score`` (0 to 1).  Spans go by kind in the order of
    ``KINDS``, then by start.  Spans of one kind don't overlap, those of
    different kinds may.  A null or empty text has none, and repeated rows are
    searched one by one.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]
    rows = docs.select(F.struct(*rest).alias("rest"), "text")
    schema = StructType([rows.schema["rest"], *StructType.fromDDL("spans array<struct<kind:string,start:int,end:int,score:double>>").fields])
    return rows.mapInArrow(_find, schema)
