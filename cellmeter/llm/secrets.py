"""Secrets in text: known forms, plus random strings found by how badly they tokenize.

A tokenizer's vocabulary was fitted to language and code, where a token spans several
characters. Keys and passwords have no such regularity, so they fall apart into tokens of one or two
characters. Long strings with few characters per token are reported, except those that
random text explains harmlessly: digests, UUIDs, numbers and identifiers made of words.
"""

from __future__ import annotations

import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.common import map_batches, texts_of
from cellmeter.llm.vocabularies import byte_encoding

KINDS = ("assign", "access", "hex", "random")

#: Strings of at least this length with at most this many characters per token are random.
MIN_RANDOM, MAX_CHARS_PER_TOKEN = 20, 1.9

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # a shorter run could only be dropped
_LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
_DIGEST = re.compile(
    r"(?:sha\d+-|md5-)?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Words and numbers of an identifier have this many characters on average; those of random strings about two.
IDENTIFIER_PART = 4
#: Words in lower case have more characters per token than this, random letters fewer.
WORD_CHARS_PER_TOKEN = 2.5

Span = tuple[str, int, int]


def known_forms(text: str) -> list[Span]:
    """Assigned passwords and tokens (value of 6 characters or more), access key ids (20 or
    more) and lower-case hex strings (24 or more), in code points, by start and then kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=_order)


def random_strings(text: str, encoding: tiktoken.Encoding, taken: list[Span]) -> list[Span]:
    """Long strings outside ``taken`` that the vocabulary cannot shorten."""
    found = []
    for m in _LONG.finditer(text):
        word, start, end = m[0], *m.span()
        if any(s < end and start < e for _, s, e in taken):
            continue
        if _DIGEST.fullmatch(word) or len(word) > MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(word)):
            continue
        if not is_identifier(word, encoding):
            found.append(("random", start, end))
    return found


def is_identifier(word: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string is made of long parts, and those of letters tokenize like words."""
    parts = _PART.findall(word)
    if len(word) < IDENTIFIER_PART * len(parts):
        return False
    letters = [p.lower() for p in parts if p.isalpha()]
    tokens = sum(len(encoding.encode_ordinary(p)) for p in letters)
    return not letters or sum(map(len, letters)) > WORD_CHARS_PER_TOKEN * tokens


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def scan_secrets(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """One row (doc_id, secrets) per row of ``docs`` (doc_id, text).

    ``secrets`` is an array of (kind, start, end, value) ordered by start and then kind; positions
    are code points, the end exclusive. An empty or missing text has none. Other columns are
    ignored. ``vocabulary`` is the content of a byte-level rank file.
    """

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        encoding, found = byte_encoding(vocabulary), []
        for text in texts_of(rows):
            known = known_forms(text)
            spans = sorted(known + random_strings(text, encoding, known), key=_order)
            found.append([{"kind": k, "start": s, "end": e, "value": text[s:e]} for k, s, e in spans])
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
        )
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"]
        )

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long, value: string>>"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), batch, schema)
