"""Finding secrets in texts: known shapes, and strings that a tokenizer splits finely.

A subword vocabulary spends few tokens on language and many on random characters.
Long unbroken strings with few characters per token are therefore reported, unless
they are digests of a known length or identifiers.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tokens import chunk_ids, default_ranks_file

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Hexadecimal digests (MD5, SHA-1, SHA-256, SHA-512) and UUIDs name things, they don't open them, also next to a separator.
KNOWN = re.compile(
    r"[/_=+-]?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})[/_=+-]?\Z")
# Alphabets and single letters between separators are split finely without being random.
LETTERS = re.compile(r"(?i:abcdefghijklmnopqrstuvwxyz)++\Z|(?:[A-Za-z]?[/_=+-])*+[A-Za-z]?\Z")
# Identifiers are words or numbers joined by separators, as in snake_case, CamelCase, paths and dates.
IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[/_=+-]++)*+\Z")


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and long hexadecimal strings."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def is_random(word: str, token_count: int, ratio: float) -> bool:
    """Whether a long string has so few characters per token that it can't be language."""
    if len(word) >= ratio * token_count or not any(c.isalpha() for c in word) or KNOWN.match(word) or LETTERS.match(word):
        return False
    # Numbers and abbreviations take many tokens in identifiers; an unbroken run of letters has no such excuse.
    return word.isalpha() or not IDENTIFIER.match(word) or len(word) <= 1.5 * token_count


def find_secrets(text: str, count_tokens, ratio: float = 2.0) -> tuple[list, list]:
    """Spans of known shapes, and all spans: those plus random strings outside them, both by start and kind."""
    base = sorted(known_shapes(text))
    extra, at = [], 0
    for start, _, end in [*base, (len(text), None, len(text))]:
        # A string that a known span cuts is judged by what lies outside the span.
        extra += [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(text, at, max(at, start))
                  if is_random(m[0], count_tokens(m[0]), ratio)]
        at = max(at, end)
    return base, sorted(base + extra)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _spans(texts: pd.Series, ranks_file: str) -> list[tuple[list, list]]:
    """Known and all spans of each text in an Arrow batch."""
    cache = chunk_ids(ranks_file)
    count = lambda word: len(cache.encode(word)) // 4
    return [find_secrets(text or "", count) for text in texts]


def scan_secrets(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 and spans of every document.

    Spans are kind:start:end in code points, end exclusive. Null and empty texts have none;
    repeated rows are reported once each.
    """
    ranks_file = ranks_file or default_ranks_file()

    def digest(texts: pd.Series) -> pd.DataFrame:
        found = _spans(texts, ranks_file)
        kinds = [[kind for _, kind, _ in base] for base, _ in found]
        return pd.DataFrame({
            **{f"n_{KINDS[k]}": [x.count(k) for x in kinds] for k in range(3)},
            "base_sha256": [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found],
            "spans": [_listed(spans) for _, spans in found]})

    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    found = F.pandas_udf(digest, schema)(F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("long"), found.alias("found")).select("doc_id", "found.*")


def redact(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by ``mask``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, mask: str = "[secret]", ranks_file: str | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all other columns and null texts stay as they are."""
    ranks_file = ranks_file or default_ranks_file()

    def clean(texts: pd.Series) -> pd.Series:
        found = _spans(texts, ranks_file)
        return pd.Series([redact(text, spans, mask) if spans else text for text, (_, spans) in zip(texts, found)], dtype=object)

    return docs.withColumn("text", F.pandas_udf(clean, "string")(F.col("text").cast("string")))
