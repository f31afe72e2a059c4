"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model will see. Here a document
is encoded once; the lengths of the tokens give each token's span in the text, and the spans are
joined to the sections they overlap. A token that crosses a boundary is given out by rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.common import map_batches, texts_of
from cellmeter.llm.vocabularies import byte_encoding, token_lengths

#: Who gets a token that crosses a boundary: the section with its first byte, with its last
#: byte, or with most of its bytes (the earlier one of equals).
RULES = ("first", "last", "most")

SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, "
    "sections array<struct<start: long, end: long, tokens: long>>"
)


def section_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which lines start; a line keeps its line end."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], ends[ends < len(text)]])


def attribute_tokens(lengths: np.ndarray, starts: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens crossed a boundary.

    ``lengths``: bytes of the tokens in order; ``starts``: byte offset of each section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    end = np.cumsum(lengths)
    begin = end - lengths
    first = np.searchsorted(starts, begin, "right") - 1
    last = np.searchsorted(starts, end - 1, "right") - 1
    owner = last if rule == "last" else first.copy()
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        limits = np.append(starts, end[-1] if len(end) else 0)
        for i in crossing:  # few: line ends rarely stand inside a token
            over = np.arange(first[i], last[i] + 1)
            held = np.minimum(limits[over + 1], end[i]) - np.maximum(limits[over], begin[i])
            owner[i] = over[np.argmax(held)]
    return np.bincount(owner, minlength=len(starts)), len(crossing)


def count_tokens(docs: DataFrame, vocabulary: bytes, rule: str = "most") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its tokens by line.

    ``sections`` holds, in order, each line's span in code points (the line end included) and its
    tokens, which add up to ``n_tokens``. ``n_crossing`` counts tokens over more than one line. An empty or
    missing text has no sections and no tokens. ``vocabulary`` is the content of a rank file.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        encoding, length = byte_encoding(vocabulary), token_lengths(vocabulary)
        totals, crossings, spans, offsets = [], [], [[], [], []], [0]
        for text in texts_of(rows):
            tokens = encoding.encode_to_numpy(text, disallowed_special=())
            totals.append(len(tokens))
            raw = text.encode()
            crossed = 0
            if raw:
                starts = section_starts(raw)
                counts, crossed = attribute_tokens(length[tokens], starts, rule)
                chars = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
                begins = chars[starts] - 1
                for part, values in zip(spans, (begins, np.append(begins[1:], chars[-1]), counts)):
                    part.append(values)
            offsets.append(offsets[-1] + (len(starts) if raw else 0))
            crossings.append(crossed)
        fields = [pa.array(np.concatenate(p or [[]]).astype(np.int64)) for p in spans]
        sections = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "end", "tokens"])
        )
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(totals, pa.int64()), pa.array(crossings, pa.int64()), sections],
            ["doc_id", "n_tokens", "n_crossing", "sections"],
        )

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), batch, SCHEMA)
