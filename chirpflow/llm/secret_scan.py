"""Secrets in texts: keyword search, anchored patterns at the hits, checksum validation.

An Aho-Corasick automaton finds all keywords in one pass; a kind's regular expression is
tried only where one of its keywords starts. Access tokens that carry a checksum are
reported only when it is right. All positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.tables import read_table
from chirpflow.session import ship_package

# Kinds in reporting order. The first three are found by shape, the others by checksum.
ASSIGN, ACCESS, HEX, GITHUB, NPM = KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

ASSIGN_PATTERN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS_PATTERN = re.compile(rb"AKIA[A-Z0-9]+")
CHECKED_PATTERN = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    ASSIGN: ["password", "passwd", "secret", "token", "apikey", "api_key"],
    ACCESS: ["akia"],
    GITHUB: ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    NPM: ["npm_"],
}
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Maps hexadecimal digits (lower case) to one byte value and all others to another, so that
# a run of digits is found by plain substring search.
_HEX_CLASS = bytes(1 if chr(i) in "0123456789abcdef" else 0 for i in range(256))
_HEX_RUN = re.compile(b"\x01+")


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def valid_checksum(body: bytes, check: bytes) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value, digits = zlib.crc32(body), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(BASE62[digit])
    return bytes(reversed(digits)) == check


def _match(kind: str, data: bytes, at: int) -> tuple[int, bool]:
    """End of the kind's match that starts at ``at`` (``at`` if none), and whether it counts."""
    if kind == ASSIGN:
        m = ASSIGN_PATTERN.match(data, at)
        return (m.end(), len(m[1]) >= MIN_ASSIGNED) if m else (at, False)
    if kind == ACCESS:
        m = ACCESS_PATTERN.match(data, at)
        return (m.end(), m.end() - at >= MIN_ACCESS) if m else (at, False)
    m = CHECKED_PATTERN.match(data, at)
    return (m.end(), valid_checksum(m[1], m[2])) if m else (at, False)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets, by start, then kind. Matches of one kind never
    overlap: the leftmost wins, and a match that is too short still uses up its characters."""
    if not text:
        return []
    data = text.encode("utf-8", "replace")
    spans, used = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _automaton().iter(data.lower().decode("latin-1")):
        at = last - length + 1
        if at >= used[kind]:
            end, counts = _match(kind, data, at)
            used[kind] = max(used[kind], end)
            if counts:
                spans.append((kind, at, end))
    digits = data.translate(_HEX_CLASS)
    at = digits.find(b"\x01" * MIN_HEX)
    while at >= 0:
        end = _HEX_RUN.match(digits, at).end()
        spans.append((HEX, at, end))
        at = digits.find(b"\x01" * MIN_HEX, end)
    if spans and len(data) != len(text):  # from bytes to code points
        begins = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        before = np.concatenate([[0], np.cumsum(begins)])
        spans = [(kind, int(before[a]), int(before[b])) for kind, a, b in spans]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every secret, or run of overlapping secrets, replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def secret_spans(spark: SparkSession, text: Column | str) -> Column:
    """Array of ``(kind, start, end)`` of a text column; empty for null texts."""
    ship_package(spark)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)]
                             for t in texts], dtype=object)

    return spans(text)


def redacted(spark: SparkSession, text: Column | str) -> Column:
    """A text column with its secrets replaced; null stays null."""
    ship_package(spark)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redact(t) for t in texts], dtype=object)

    return clean(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, all spans, and a digest of those found by shape."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(spark, F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count(k) for k in BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
