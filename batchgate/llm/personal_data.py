"""Personal data in texts: spans found by patterns, confirmed by checksums, scored by context.

A pattern proposes spans.  Numbers with a checksum count only if it holds (Luhn for
cards, mod 97 for IBANs).  Each span starts with the score of its kind, which words
nearby that usually announce the kind raise.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.spans import blocks
from batchgate.llm.tables import map_batches

#: Characters before a span in which context words count.
NEAR = 40


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(text: str) -> bool:
    numbers = [int(c) for c in reversed(digits(text))]
    return sum(sum(divmod(2 * n, 10)) if i % 2 else n for i, n in enumerate(numbers)) % 10 == 0


def mod97(text: str) -> bool:
    """An IBAN with its first four characters moved to the end, letters as 10 to 35, leaves 1."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@dataclass(frozen=True)
class Kind:
    name: str
    #: A character that every span holds, to pass over other texts.
    needs: str
    pattern: re.Pattern
    confirmed: Callable[[str], bool]
    score: float
    context: re.Pattern


def _words(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


# Possessive runs and looks behind keep the time linear in the text, with the same matches.
KINDS = (
    Kind("email", "@", re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), lambda t: True, 0.9,
         _words("e-?mail|mail|contact|write to")),
    Kind("ip", ".", re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
         lambda t: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in t.split(".")), 0.6,
         _words("ip|address|host|server|login")),
    Kind("card", "", re.compile(r"[0-9](?:[\x20-]?[0-9])+"), lambda t: 14 <= len(digits(t)) <= 19 and luhn(t), 0.7,
         _words("card|credit|visa|mastercard|payment")),
    Kind("phone", "+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda t: 10 <= len(digits(t)) <= 15, 0.7,
         _words("phone|tel|call|mobile|fax")),
    Kind("iban", "", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
         mod97, 0.8, _words("iban|account|bank|transfer")),
)
BASE = ("email", "ip", "card", "phone")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _matches(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of the kind's pattern that don't overlap."""
    if kind.needs not in text:
        return
    if kind.name != "email":
        yield from (m.span() for m in kind.pattern.finditer(text))
        return
    # What precedes the sign is read backwards, up to the last match.
    after = 0
    at = text.find("@")
    while at >= 0:
        found = kind.pattern.match(text, at)
        start = at
        while found and start > after and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at:
            after = found.end()
            yield start, after
        at = text.find("@", max(at + 1, after))


def find_spans(text: str) -> list[dict]:
    """Confirmed spans by start, then kind: code points from start up to end, with a score up to 1."""
    out = []
    for order, kind in enumerate(KINDS):
        for start, end in _matches(kind, text):
            if kind.confirmed(text[start:end]):
                told = kind.context.search(text, max(0, start - NEAR), start)
                out.append((start, order, end, min(1.0, kind.score + 0.2 * bool(told))))
    return [{"kind": KINDS[k].name, "start": s, "end": e, "score": score} for s, k, e, score in sorted(out)]


def personal_data(docs: DataFrame) -> DataFrame:
    """The rows of docs (text, ...) with `spans`: array of (kind, start, end, score).

    A null or empty text has no spans.  Every row is read by itself, however many
    rows are alike.
    """
    kept = [c for c in docs.columns if c != "spans"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def find(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                spans = [find_spans(t) if t else [] for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(spans, kind)], [*kept, "spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return map_batches(docs.select(*kept), find,
                       f"{schema}, spans array<struct<kind: string, start: int, end: int, score: double>>")


def listed(spans: F.Column) -> F.Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
