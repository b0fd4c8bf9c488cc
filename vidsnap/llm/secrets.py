"""Secrets in text and source code.

Two searches add up.  Fixed patterns find access keys, long hexadecimal runs
and values assigned to a few telling names.  An assignment lexer then reads
source and configuration syntax as pairs of a name and a literal, follows names
that are assigned other names to their literal, and scores each literal by
every name it reaches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: name, then a quoted literal or a bare word, as in ``a = "x"``, ``a: x``, ``"a" => 'x'`` and ``a := b``
PAIR = re.compile(r"""(?<![A-Za-z0-9_.$-])([A-Za-z_$][A-Za-z0-9_.$-]*)["']?[ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*"""
                  r"""(?:"([^"\n]*)"|'([^'\n]*)'|([A-Za-z0-9+/_.=$-]+))""")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|undefined|changeme|example.*|your.*|todo|<.*>|\$?\{.*\}|%.*%)$")

#: how much a part of a name says that the value is secret
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9, "credential": 0.9, "credentials": 0.9,
    "apikey": 1.0, "bearer": 0.8, "auth": 0.6, "key": 0.5, "private": 0.5, "access": 0.4, "api": 0.4, "signing": 0.4, "encryption": 0.4, "salt": 0.4,
    "public": -0.8, "path": -0.7, "file": -0.7, "url": -0.6, "name": -0.6, "id": -0.4, "type": -0.6, "count": -0.8, "length": -0.8, "max": -0.6,
    "min": -0.6, "expires": -0.7, "field": -0.6, "label": -0.6, "hint": -0.6,
}


def name_score(name: str) -> float:
    return sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in set(PART.findall(name)))


def literal_score(literal: str) -> float:
    """0 for what can't be a secret, else more the more random it looks."""
    if len(literal) < 8 or " " in literal or PLACEHOLDER.match(literal):
        return 0.0
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / 3.5)


def assigned_literals(text: str, threshold: float = 0.75) -> list[tuple[int, int]]:
    """Spans of literals that end up, directly or through other names, under a
    name that says they are secret."""
    literals: dict[str, tuple[int, int]] = {}
    scores: dict[tuple[int, int], float] = {}
    for match in PAIR.finditer(text):
        name, group = match[1], match.lastindex
        span = match.span(group)
        if group == 4:
            span = literals.get(match[4], span)
        literals[name] = span
        scores[span] = max(scores.get(span, 0.0), name_score(name))
    return sorted(span for span, score in scores.items() if score > 0 and score * literal_score(text[slice(*span)]) >= threshold)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret, by
    start and then in the order of KINDS."""
    if not text:
        return []
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 8]
        found.sort()
        starts, reached = [start for start, _, _ in found], list(accumulate((end for _, _, end in found), max))
        for start, end in assigned_literals(text):
            before = bisect_right(starts, start)  # spans that may contain the literal
            if not before or reached[before - 1] < end:
                found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def redact(text: str, found: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """The text with each secret, or run of overlapping ones, replaced."""
    parts, at = [], 0
    for _, start, end in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def spans(text: Column) -> Column:
    """``array<struct<kind, start, end>>`` of the secrets in a text column
    (null or empty text: no secrets)."""
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)] for text in texts.to_pylist()],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
    return F.arrow_udf(scan, "array<struct<kind: string, start: bigint, end: bigint>>")(text)


def redacted(text: Column) -> Column:
    """The text with its secrets replaced by a mark; a null text stays null."""
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([text and redact(text, find_secrets(text)) for text in texts.to_pylist()], pa.string())
    return F.arrow_udf(clean, "string")(text)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``."""
    return docs.select("doc_id", spans(F.col("text")).alias("spans"))
