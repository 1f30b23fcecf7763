"""Find credentials in texts.

An Aho-Corasick automaton finds the keywords that credentials begin with in one pass;
a regular expression anchored at the keyword then runs only there. Formats that carry a
checksum or a decodable header are checked against it, so look-alikes are left alone.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.sources.tables import read_table

# Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "checked_token", "signed_token", "private_key")
BASE_KINDS = KINDS[:3]
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked_token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "signed_token": ("eyj",),
    "private_key": ("-----begin",),
}
ANCHORED = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "checked_token": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "signed_token": re.compile(r"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
}
HEX = re.compile(r"[0-9a-f]{32,}")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _has_checksum(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those before them."""
    rest, digits = zlib.crc32(token[:-6].encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits == token[-6:]


def _has_header(part: str) -> bool:
    """Whether the first part of a signed token decodes to a header naming its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError):
        return False
    return isinstance(header, dict) and "alg" in header


CHECKS = {
    "assign": lambda m: len(m[1]) >= 8,
    "access": lambda m: len(m[0]) >= 16,
    "checked_token": lambda m: _has_checksum(m[1]),
    "signed_token": lambda m: _has_header(m[1]),
    "private_key": lambda m: True,
}


def _keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)``, leftmost and without overlap within each kind."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few characters grow when lowered, which would shift the rest
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KEYWORDS, 0)
    for start, kind in sorted((end - length + 1, kind) for end, (length, kind) in automaton.iter(lowered)):
        if start >= free[kind] and (match := ANCHORED[kind].match(text, start)):
            free[kind] = match.end()
            if CHECKS[kind](match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _secret_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    automaton = _keyword_automaton()
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", automaton)]
                         for t in texts], dtype=object)


def secret_spans(text: Column | str) -> Column:
    """Secrets in a text: ``array<struct<kind, start, end>>`` by start, ends exclusive.

    Positions count code points. A null or empty text has none.
    """
    return F.pandas_udf(_secret_spans, SPANS)(text)


def _redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    automaton = _keyword_automaton()
    for texts in batches:
        yield pd.Series([None if t is None else redact(t, automaton) for t in texts], dtype=object)


def redact(text: str, automaton: ahocorasick.Automaton) -> str:
    """``text`` with ``<secret>`` in place of each stretch that secrets cover."""
    out, at = [], 0
    for _, start, end in find_secrets(text, automaton):
        if start >= at:
            out += text[at:start], "<secret>"
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(text: Column | str) -> Column:
    """The text with every secret replaced by ``<secret>``; null stays null."""
    return F.pandas_udf(_redacted, "string")(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's secrets, a digest of the base kinds and all spans."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
