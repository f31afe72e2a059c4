"""Benchmark items that occur in training documents, also slightly changed.

Every document is read in windows as long as a benchmark item; one shorter than the item is a single window. A window's SimHash (each word shingle
votes on 128 bits) is looked up among the items' by multi-index hashing: two fingerprints within
radius 31 differ by at most 3 bits in one of their eight 16-bit blocks, and for each block value the items that close
are listed beforehand. Candidates are confirmed by the weighted similarity of their shingles.

A window can only be similar enough if most of its shingles occur in some item, so only such
windows are fingerprinted.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.common import WordHashes, filter_rows, map_batches, mix64, shingle_hashes, texts_of

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BLOCKS, BLOCK_RADIUS = 8, 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Items searched for in one pass over the documents, which bounds what a task holds; more take more passes.
ITEMS_PER_PASS = 1000

_WORD = re.compile(r"\w+")
_HASHES = WordHashes()
_ONES = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)

SCHEMA = "doc_id long, item_id long, similarity double, start long, end long"


def word_hashes(text: str) -> np.ndarray:
    return _HASHES.of(_WORD.findall(text.lower()))


def votes(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 128 bits of every shingle."""
    both = np.stack([hashes, mix64(hashes ^ np.uint64(0xA5A5))], axis=1)
    return np.unpackbits(both.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """The signs of vote sums, as eight 16-bit blocks."""
    return np.packbits(sums > 0, axis=1).view(np.uint16)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two bags of shingles, each weighted by how often it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / (x | y).total()


@dataclass
class Items:
    """Benchmark items, and for each block value the items within the block radius of it."""

    ids: list[int | None]
    words: np.ndarray
    shingles: list[np.ndarray]
    prints: np.ndarray
    starts: np.ndarray
    near: np.ndarray

    @property
    def known(self) -> dict[int, np.ndarray]:
        """Sorted shingles of the items, by shingle length."""
        sizes = np.minimum(self.words, SHINGLE_WORDS)
        return {
            int(n): np.unique(np.concatenate([s for s, m in zip(self.shingles, sizes) if m == n]))
            for n in np.unique(sizes)
        }


def index_items(rows: list[tuple[int | None, str | None]]) -> Items:
    """Index of (item_id, text); items without a word are left out."""
    items = [(i, w) for i, text in rows if len(w := word_hashes(text or ""))]
    parts = [shingle_hashes(w, min(SHINGLE_WORDS, len(w))) for _, w in items]
    prints = np.zeros((len(items), BLOCKS), np.uint16)
    for i, part in enumerate(parts):
        prints[i] = fingerprints(votes(part).sum(axis=0, keepdims=True))[0]
    offsets, near = [np.zeros(1, np.int64)], []
    values = np.arange(1 << 16, dtype=np.uint16)
    for block in range(BLOCKS):
        hits = [values[_ONES[values ^ p] <= BLOCK_RADIUS] for p in prints[:, block]]
        owner = np.repeat(np.arange(len(items), dtype=np.int32), [len(h) for h in hits])
        value = np.concatenate([*hits, np.zeros(0, np.uint16)])
        near.append(owner[np.argsort(value, kind="stable")])
        counts = np.bincount(value, minlength=1 << 16)
        offsets.append(offsets[-1][-1] + np.cumsum(counts))
    return Items(
        [i for i, _ in items], np.array([len(w) for _, w in items], np.int64), parts, prints,
        np.concatenate(offsets), np.concatenate([*near, np.zeros(0, np.int32)]),
    )


def candidates(windows: np.ndarray, items: Items) -> list[tuple[int, int]]:
    """(window, item) pairs whose fingerprints are within the radius, in order."""
    found: set[tuple[int, int]] = set()
    for block in range(BLOCKS):
        slot = windows[:, block].astype(np.int64) + (block << 16)
        first, counts = items.starts[slot], items.starts[slot + 1] - items.starts[slot]
        window = np.repeat(np.arange(len(windows)), counts)
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        item = items.near[np.repeat(first, counts) + step]
        distance = _ONES[windows[window] ^ items.prints[item]].sum(axis=1)
        found.update(zip(window[distance <= RADIUS].tolist(), item[distance <= RADIUS].tolist()))
    return sorted(found)


def find_items(words: np.ndarray, items: Items, known: dict[int, np.ndarray]) -> dict[int, tuple[float, int]]:
    """For each item found in a document: best similarity and the first word of that window."""
    found: dict[int, tuple[float, int]] = {}
    for n, hashes in known.items():
        own = shingle_hashes(words, n)
        at = np.searchsorted(hashes, own)
        shared = hashes[np.minimum(at, len(hashes) - 1)] == own
        if not shared.any():
            continue
        counts = np.append(0, np.cumsum(shared))
        windows, prints = [], []
        lengths = np.unique(items.words[np.minimum(items.words, SHINGLE_WORDS) == n])
        for length in lengths[SIMILARITY * (lengths - n + 1) <= len(own) + 1e-9].tolist():
            size = min(length - n + 1, len(own))
            least = math.ceil(SIMILARITY / (1 + SIMILARITY) * (size + length - n + 1) - 1e-9)
            starts = np.flatnonzero(counts[size:] - counts[:-size] >= least)
            for part in np.array_split(starts, len(starts) // 1024 + 1) if len(starts) else ():
                bits = votes(own[part[:, None] + np.arange(size)].ravel()).reshape(len(part), size, -1)
                prints.append(fingerprints(bits.sum(axis=1)))
                windows += [(length, start) for start in part.tolist()]
        for window, item in candidates(np.concatenate(prints), items) if prints else ():
            length, start = windows[window]
            if items.words[item] != length or found.get(item, (0, 0))[0] == 1:
                continue
            similarity = weighted_similarity(own[start : start + length - n + 1], items.shingles[item])
            if similarity >= SIMILARITY:
                found[item] = max(found.get(item, (0.0, 0)), (similarity, start), key=lambda f: (f[0], -f[1]))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, similarity, start, end) for each item of ``benchmark`` (item_id, text) that a
    row of ``docs`` (doc_id, text) contains with a similarity of 0.8 or more.

    The span, in code points, is the most similar window, the first of equals, or all words of a text shorter than
    the item. Texts are compared by their
    words in lower case, in shingles of five; an item with fewer words is one shingle, and one without
    words, or a missing text, matches nothing. Repeated items are all reported. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return reduce(DataFrame.unionByName, [_search(docs, index) for index in _indexes(benchmark)])


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_leaks` finds nothing, with all their columns."""
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast((index, index.known))
        docs = filter_rows(docs, lambda texts, s=shared: [not find_items(word_hashes(t), *s.value) for t in texts])
    return docs


def _indexes(benchmark: DataFrame) -> list[Items]:
    """An index for each pass, of about ITEMS_PER_PASS items."""
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return [index_items([tuple(r) for r in items.where(share == i).collect()]) for i in range(passes)]


def _search(docs: DataFrame, index: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((index, index.known))

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        index, known = shared.value
        out = []
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts_of(rows)):
            found = find_items(word_hashes(text), index, known)
            spans = [m.span() for m in _WORD.finditer(text.lower())] if found else []
            for item, (similarity, start) in sorted(found.items()):
                end = spans[min(start + int(index.words[item]), len(spans)) - 1][1]
                out.append((doc_id, index.ids[item], similarity, spans[start][0], end))
        types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
        columns = list(zip(*out)) or [()] * len(types)
        names = ["doc_id", "item_id", "similarity", "start", "end"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return map_batches(docs, batch, SCHEMA)
