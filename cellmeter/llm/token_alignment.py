"""Which tokens of one vocabulary stand for the same text as which tokens of another.

Both vocabularies encode the same bytes. A vocabulary's incidence matrix has a row per token and a column
per byte. The product A·Bᵀ of two such matrices links the tokens that overlap. Where two linked tokens end at
the same byte, the text can be cut, which gives the smallest groups of tokens that spell the same bytes. A second
product, of the incidence of token ids in groups, links all tokens that share a group and counts how often.

How typical a link is shows only over the whole corpus: ``align_documents`` finds each document's links,
``link_counts`` counts the documents that hold a pair of ids linked, and ``score_links`` holds each document's
links against these counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.common import map_batches, saved, texts_of
from cellmeter.llm.vocabularies import byte_encoding

#: Products worked out at once, which bounds the memory of a matrix product.
BLOCK = 4_000_000
#: Bytes of text whose incidence is held at once, and characters of short units that are aligned together.
WINDOW, TOGETHER = 1 << 17, 1 << 18
#: A space between two tokens in either vocabulary: it follows a character that is none, and something follows it.
CUTS = re.compile(r"(?<=\S) (?!\Z)")

#: Pairs of ids that are sent to every task, about 100 bytes each; with more, documents' links go to the pairs instead.
SENT_PAIRS = 1_000_000

SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<struct<a: int, b: int, n: long>>"
)


@dataclass
class SparseRows:
    """A sparse matrix by rows: row i has ``values[starts[i]:starts[i + 1]]`` in the ``columns`` alike.

    Without ``values``, all entries are 1.
    """

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
        """The matrix that counts how often each (row, column) is given."""
        keys, counts = _summed(rows << 32 | columns, None)
        return cls(np.searchsorted(keys, np.arange(n_rows + 1) << 32), keys & 0xFFFFFFFF, counts)

    def times(self, other: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product's entries (row, column, value), by row and column.

        Gustavson's way: every entry of a row brings in the other matrix's row of its column, scaled, and
        what falls on the same place is summed.
        """
        sizes = np.diff(other.starts)[self.columns]
        rows, ends = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), np.cumsum(sizes)
        found, begin = [], 0
        while begin < len(sizes):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + BLOCK, "right")))
            size = sizes[begin:end]
            shift = other.starts[self.columns[begin:end]] - (ends[begin:end] - size - done)
            source = np.arange(ends[end - 1] - done) + np.repeat(shift, size)
            weights = None if self.values is None else np.repeat(self.values[begin:end], size)
            if other.values is not None:
                weights = other.values[source] * (1 if weights is None else weights)
            found.append(_summed(np.repeat(rows[begin:end] << 32, size) | other.columns[source], weights))
            begin = end
        if not found:
            return (np.zeros(0, np.int64),) * 3
        keys, values = found[0] if len(found) == 1 else _summed(*map(np.concatenate, zip(*found)))
        return keys >> 32, keys & 0xFFFFFFFF, values


def _summed(keys: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its weights (1 each without any)."""
    if len(keys) == 0:
        return keys, np.zeros(0, np.int64)
    if np.any(keys[1:] < keys[:-1]):
        if weights is None:
            keys = np.sort(keys)
        else:
            order = np.argsort(keys)
            keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.diff(np.append(first, len(keys))) if weights is None else np.add.reduceat(weights, first)
    return keys[first], sums


def overlaps(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a byte, in order of the text.

    ``lengths_*``: bytes of the tokens of two encodings of the same text. The rows of A are multiplied some
    at a time, so that the incidence of a long text is never held as a whole.
    """
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    found, row = [(np.zeros(0, np.int64),) * 2], 0
    while row < len(ends_a):
        begin = ends_a[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends_a, begin + WINDOW, "right")))
        end = ends_a[stop - 1]
        first, last = np.searchsorted(ends_b, [begin, end - 1], "right")
        inside = np.diff(np.minimum(ends_b[first : last + 1], end), prepend=begin)
        tokens_by_bytes = SparseRows(np.append(begin, ends_a[row:stop]) - begin, np.arange(end - begin))
        bytes_by_tokens = SparseRows(np.arange(end - begin + 1), np.repeat(np.arange(len(inside)), inside))
        a, b, _ = tokens_by_bytes.times(bytes_by_tokens)
        found.append((a + row, b + first))
        row = stop
    a, b = map(np.concatenate, zip(*found))
    return a, b


def shared_groups(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of either encoding, numbered from 0: a new one starts where both have a new token."""
    a, b = overlaps(lengths_a, lengths_b)
    new_a, new_b = np.diff(a, prepend=-1) > 0, np.diff(b, prepend=-1) > 0
    group = np.cumsum(new_a & new_b) - 1
    return group[new_a], group[new_b]


@dataclass
class Side:
    """One vocabulary: the bytes of each token, and the token's number as text before each separator."""

    tokens: list[bytes]
    lengths: np.ndarray
    marked: list[bytes]

    @classmethod
    def of(cls, tokens: list[bytes], last: bytes) -> Side:
        marked = [b"%d%s" % (i, mark) for mark in (b",", last) for i in range(len(tokens))]
        return cls(tokens, np.fromiter(map(len, tokens), np.int64, len(tokens)), marked)


@lru_cache(maxsize=1)
def _vocabularies(ranks: bytes, model: bytes) -> tuple:
    encoding = byte_encoding(ranks)
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]
    a = Side.of([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)], b"|")
    return encoding, pieces, a, Side.of(spelled, b";")


def _in_parts(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, short ones together."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass
class Aligned:
    """The alignment of some texts: counts and groups of each, and all links as (text, a, b, n) by text."""

    counts: np.ndarray  # n_a, n_b, n_groups, n_links
    groups: list[bytes]
    exact: np.ndarray
    links: list[np.ndarray]


def align_units(units: list[str], ranks: bytes, model: bytes) -> Aligned:
    """Encode and align every unit, with a space before it, on its own."""
    encoding, pieces, a, b = _vocabularies(ranks, model)
    ids_a = [encoding.encode_ordinary(" " + unit) for unit in units]
    ids_b = pieces.encode(units, num_threads=1)
    exact = [b"".join([b.tokens[i] for i in ids]) == b" " + unit.encode() for ids, unit in zip(ids_b, units)]
    # A unit that is not spelled exactly is of no use to any text, so it is left without tokens.
    ids_a, ids_b = ([x if same else [] for x, same in zip(ids, exact)] for ids in (ids_a, ids_b))
    sizes_a, sizes_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
    flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
    group_a, group_b = shared_groups(a.lengths[flat_a], b.lengths[flat_b])

    # Ids of a unit by groups, times groups by ids.
    rows, row = np.unique(np.repeat(np.arange(len(units)), sizes_a) << 32 | flat_a, return_inverse=True)
    n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
    in_groups = SparseRows.counting(row, group_a, len(rows))
    linked, other, n = in_groups.times(SparseRows.counting(group_b, flat_b, n_groups))
    links = [rows[linked] >> 32, rows[linked] & 0xFFFFFFFF, other, n]

    # The tokens of each group, those of A first, each with the mark that follows it.
    last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    before_a, before_b = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, "right")
    marked = np.empty(len(flat_a) + len(flat_b), object)
    marked[np.arange(len(flat_a)) + before_a] = [a.marked[i] for i in (flat_a + last_a * len(a.tokens)).tolist()]
    marked[np.arange(len(flat_b)) + before_b] = [b.marked[i] for i in (flat_b + last_b * len(b.tokens)).tolist()]
    marked, ends = marked.tolist(), np.cumsum(sizes_a + sizes_b).tolist()
    groups = [b"".join(marked[begin:end]) for begin, end in zip([0, *ends], ends)]

    closed = np.concatenate([[0], np.cumsum(last_a)])
    ends_a = np.cumsum(sizes_a)
    counts = [sizes_a, sizes_b, closed[ends_a] - closed[ends_a - sizes_a], np.bincount(links[0], n, len(units))]
    return Aligned(np.stack(counts, 1).astype(np.int64), groups, np.array(exact), links)


def align_texts(texts: list[str], ranks: bytes, model: bytes) -> tuple[list[tuple], list[np.ndarray]]:
    """(n_a, n_b, n_groups, n_links, groups_sha256) of each text, and all links as arrays (text, a, b, n).

    Neither vocabulary has a token that goes on over a space after a character that is none. So texts are cut there,
    each distinct unit is aligned once, and the texts-by-units matrix times the units' links gives the texts' links.
    """
    number: dict[str, int] = defaultdict(count().__next__)
    units_of = [[number[unit] for unit in CUTS.split(text)] if text else [] for text in texts]
    units, first, parts = list(number), 0, []
    for part in _in_parts(units):
        aligned = align_units(part, ranks, model)
        aligned.links[0] += first
        first += len(part)
        parts.append(aligned)
    if not parts:
        return [(0, 0, 0, 0, "")] * len(texts), [np.zeros(0, np.int64)] * 4
    counts, exact = (np.concatenate([getattr(p, x) for p in parts]) for x in ("counts", "exact"))
    groups = [spelled for p in parts for spelled in p.groups]
    unit, a, b, n = map(np.concatenate, zip(*[p.links for p in parts]))

    found = []
    for i, own in enumerate(units_of):
        if own and exact[own].all():
            digest = sha256(b"".join([groups[j] for j in own])[:-1]).hexdigest()
            found.append((*counts[own].sum(0).tolist(), digest))
        else:
            units_of[i] = []
            found.append((0, 0, 0, 0, ""))
    pairs, pair = np.unique(a << 32 | b, return_inverse=True)
    text = np.repeat(np.arange(len(texts)), [len(own) for own in units_of])
    texts_by_units = SparseRows.counting(text, np.fromiter(chain.from_iterable(units_of), np.int64), len(texts))
    units_by_pairs = SparseRows(np.searchsorted(unit, np.arange(len(units) + 1)), pair, n)
    text, pair, n = texts_by_units.times(units_by_pairs)
    return found, [text, pairs[pair] >> 32, pairs[pair] & 0xFFFFFFFF, n]


def align_documents(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored) with the links of its two encodings.

    ``ranks`` is a byte-level rank file and ``model`` a SentencePiece model. The first encodes a space and the text,
    since the second adds that space. ``links`` holds each pair of ids with its number of linked occurrences,
    ``groups_sha256`` is the digest of all groups as ``a1,a2|b1;a3|b2,b3``. A missing or empty text, and one that the
    model does not spell exactly, has no tokens: zeros, an empty digest and no links. Repeated
    rows stay; an empty table gives none. Long texts are encoded whole and multiplied in parts.
    """

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(rows)
        found, (text, *links) = align_texts(texts, ranks, model)
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        types = pa.int32(), pa.int32(), pa.int64()
        pairs = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(links, types)], ["a", "b", "n"])
        columns = [pa.array(x, t) for x, t in zip(zip(*found), [pa.int64()] * 4 + [pa.string()])]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
        ids = rows.column("doc_id").cast(pa.int64())
        return pa.RecordBatch.from_arrays([ids, *columns, pa.ListArray.from_arrays(pa.array(ends), pairs)], names)

    return map_batches(docs.select("doc_id", "text"), batch, SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best): how many documents hold the two ids linked, and whether no other b has more for this a."""
    pairs = aligned.select(F.explode("links").alias("link")).select("link.a", "link.b")
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("documents"))
    # A window holds the partners of one id, at most the other vocabulary.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def score_links(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``align_documents`` with ``n_best`` and ``count_sum`` in place of the links.

    ``n_best`` counts a document's links to the partner that its A id has in most documents (ties included),
    ``count_sum`` adds up the documents of every link.
    """
    aligned = saved(
        align_documents(docs, ranks, model).withColumn("row", F.monotonically_increasing_id()), "alignments"
    )
    counts = saved(link_counts(aligned), "link-counts")
    if counts.count() <= SENT_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    n = F.col("n")
    scores = (
        links.join(counts, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), n).otherwise(0)).alias("n_best"), F.sum(n * F.col("documents")).alias("count_sum"))
    )
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return aligned.drop("links").join(scores, "row", "left").select(*kept, *filled, "groups_sha256")
