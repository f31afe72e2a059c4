"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: each paragraph's 64-bit digest is
added to three cells, which hold a count, the XOR of the digests and the XOR of check values.
Subtracting two tables cancels what both documents share. Cells that then hold a
single digest give it away; taking it out of its other cells frees more ("peeling"), until
the table is empty and every differing digest is known. If peeling stops early, the table was
too small for the difference, and a table of twice the size is tried.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cellmeter.llm.common import bound_batches, fresh_name, map_batches, mix64, saved

#: Cells of each of a table's three parts, in the fingerprint that is stored.
BASE_PART = 6
#: A paragraph ends at a line end or sentence end, or after so many words.
PARAGRAPH_WORDS = 12

_CELL = np.dtype([("n", "<i4"), ("d", "<u8"), ("c", "<u4")])
_ENDS = re.compile(r"\n|(?<=[.!?])\s")


def paragraph_digests(text: str) -> np.ndarray:
    """Distinct 64-bit digests of the paragraphs; the second copy of a paragraph gets another digest
    than the first, so that repeats count."""
    seen: dict[str, int] = {}
    digests = []
    for piece in _ENDS.split(text):
        words = piece.split()
        for i in range(0, len(words), PARAGRAPH_WORDS):
            part = " ".join(words[i : i + PARAGRAPH_WORDS])
            copy = seen[part] = seen.get(part, -1) + 1
            digests.append(xxhash.xxh3_64_intdigest(part, copy))
    return np.unique(np.array(digests, np.uint64))


@dataclass
class Tables:
    """Lookup tables of many documents, one row each."""

    part: int
    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray

    def minus(self, other: Tables) -> Tables:
        return Tables(
            self.part, self.counts - other.counts, self.digests ^ other.digests, self.checks ^ other.checks
        )


def _check(digests: np.ndarray) -> np.ndarray:
    return (mix64(digests + np.uint64(0x51ED)) >> np.uint64(32)).astype(np.uint32)


def _cells(digests: np.ndarray, owners: np.ndarray, part: int) -> Iterator[np.ndarray]:
    """Flat index of the cell in each of the three parts; another ``part`` size shuffles anew."""
    for k in range(3):
        h = mix64(digests ^ mix64(np.array([part * 3 + k + 1], np.uint64)))
        yield owners * (3 * part) + k * part + (h % np.uint64(part)).astype(np.int64)


def build_tables(documents: list[np.ndarray], part: int) -> Tables:
    digests = np.concatenate([*documents, np.zeros(0, np.uint64)])
    owners = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    size = len(documents) * 3 * part
    tables = Tables(part, np.zeros(size, np.int32), np.zeros(size, np.uint64), np.zeros(size, np.uint32))
    _toggle(tables, digests, owners, np.ones(len(digests), np.int32))
    return tables


def _toggle(tables: Tables, digests: np.ndarray, owners: np.ndarray, signs: np.ndarray) -> None:
    checks = _check(digests)
    for cells in _cells(digests, owners, tables.part):
        np.add.at(tables.counts, cells, signs)
        np.bitwise_xor.at(tables.digests, cells, digests)
        np.bitwise_xor.at(tables.checks, cells, checks)


def peel(tables: Tables, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recover what ``n`` subtracted tables hold: digests only in the first document, only in the second (as
    numbers of digests per table), and whether the table was emptied."""
    width = 3 * tables.part
    only = np.zeros((2, n), np.int64)
    while True:
        single = np.flatnonzero(np.abs(tables.counts) == 1)
        single = single[_check(tables.digests[single]) == tables.checks[single]]
        if not len(single):
            break
        owners, digests, signs = single // width, tables.digests[single], tables.counts[single]
        order = np.lexsort((digests, owners))  # a digest can be alone in several cells
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(owners[order]) != 0) | (digests[order][1:] != digests[order][:-1])
        keep = order[first]
        owners, digests, signs = owners[keep], digests[keep], signs[keep]
        np.add.at(only[0], owners[signs > 0], 1)
        np.add.at(only[1], owners[signs < 0], 1)
        _toggle(tables, digests, owners, -signs)
    left = (tables.counts != 0) | (tables.digests != 0)
    return only[0], only[1], ~left.reshape(n, width).any(axis=1)


def likeness(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Shared share of all paragraphs of each pair of documents, recovered from their tables."""
    result = np.ones(len(first))
    open_, part = np.arange(len(first)), BASE_PART
    while len(open_):
        a, b = [first[i] for i in open_], [second[i] for i in open_]
        only_a, only_b, done = peel(build_tables(a, part).minus(build_tables(b, part)), len(open_))
        shared = np.array([len(x) for x in a]) - only_a
        total = shared + only_a + only_b
        result[open_[done]] = np.where(total > 0, shared / np.maximum(total, 1), 1.0)[done]
        open_, part = open_[~done], part * 2
    return result


def fingerprint_strings(texts: list[str], documents: list[np.ndarray]) -> list[str]:
    """Printable fingerprints: digest of the whole text, then the cells of the smallest table."""
    t, width = build_tables(documents, BASE_PART), 3 * BASE_PART
    cells = np.zeros(len(t.counts), _CELL)
    cells["n"], cells["d"], cells["c"] = t.counts, t.digests, t.checks
    return [
        f"{xxhash.xxh3_64_hexdigest(text)}:{base64.b64encode(cells[i * width : (i + 1) * width].tobytes()).decode()}"
        for i, text in enumerate(texts)
    ]


def read_tables(fingerprints: list[str]) -> Tables:
    """The tables that ``fingerprint_strings`` wrote."""
    cells = np.frombuffer(b"".join(base64.b64decode(f.partition(":")[2]) for f in fingerprints), _CELL)
    return Tables(BASE_PART, *(np.ascontiguousarray(cells[name]) for name in _CELL.names))


def compare_fingerprints(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """``pairs`` with three more columns on the stored fingerprints in the columns ``first`` and ``second``.

    ``only_first`` and ``only_second`` count the paragraphs that one document has and the other lacks, and ``likeness`` is the share of all
    paragraphs that both have; two texts without paragraphs are alike. All are NULL if a fingerprint is missing, or if the documents
    differ in more paragraphs than the stored tables can tell apart (about 14); larger tables then need the texts. The texts are not read.
    """
    names = [fresh_name(pairs, c) for c in ("only_first", "only_second", "likeness")]

    def compare(rows: pa.RecordBatch) -> pa.Table:
        sides = [rows.column(c).to_pylist() for c in (first, second)]
        known = [i for i, pair in enumerate(zip(*sides)) if None not in pair]
        a, b = (read_tables([side[i] for i in known]) for side in sides)
        only_a, only_b, done = peel(a.minus(b), len(known))
        # Every paragraph is in three cells.
        total = a.counts.reshape(len(known), -1).sum(axis=1) // 3 + only_b if known else only_b
        alike = np.where(total > 0, (total - only_a - only_b) / np.maximum(total, 1), 1.0)
        table = pa.Table.from_batches([rows])
        for name, values, kind in zip(names, (only_a, only_b, alike), (pa.int64(), pa.int64(), pa.float64())):
            column: list = [None] * rows.num_rows
            for i, value, told in zip(known, values.tolist(), done):
                column[i] = value if told else None
            table = table.append_column(name, pa.array(column, kind))
        return table

    added = [StructField(n, t) for n, t in zip(names, (LongType(), LongType(), DoubleType()))]
    return map_batches(pairs, compare, StructType([*pairs.schema.fields, *added]))


def with_tail_of(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def compare_versions(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """A row for every text but the last, comparing it with its edited version and its successor."""
    edited = [with_tail_of(a, b) for a, b in zip(texts, texts[1:])]
    own = [paragraph_digests(t) for t in texts]
    changed = [paragraph_digests(t) for t in edited]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[: len(edited)], pa.int64()),
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(fingerprint_strings(texts[:-1], own[:-1]), pa.string()),
            pa.array(fingerprint_strings(edited, changed), pa.string()),
            pa.array(likeness(own[:-1], changed), pa.float64()),
            pa.array(likeness(own[:-1], own[1:]), pa.float64()),
        ],
        COLUMNS,
    )


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and a version edited with its successor's start.

    The successor is the next row by descending doc_id, the first row following the last; rows of one
    doc_id follow each other by a hash of the text, and rows without a doc_id come last. A
    missing text is empty. ``near_edited`` and ``near_next`` are the shares of paragraphs that
    the fingerprint has in common with the edited text's and the successor's; two texts without
    paragraphs are alike. Other columns are ignored.

    Documents are sorted over the cluster once. The last row of a partition has its successor in the next
    one, so each partition also returns its first and last text, and these few are compared at the end.
    """
    bound_batches(docs.sparkSession)

    def edge(role: str, doc_id: int | None, text: str) -> pa.RecordBatch:
        values = [doc_id, *[None] * 6, TaskContext.get().partitionId(), role, text]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    names = [*COLUMNS, "part", "role", "text"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int64(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[str] = []
        for rows in batches:
            if not rows.num_rows:
                continue
            fresh = [t or "" for t in rows.column("text").to_pylist()]
            if not texts:
                yield edge("first", rows.column("doc_id")[0].as_py(), fresh[0])
            ids, texts = ids[-1:] + rows.column("doc_id").to_pylist(), texts[-1:] + fresh
            if len(texts) > 1:
                done = compare_versions(ids, texts)
                none = [pa.nulls(done.num_rows, t) for t in types[-3:]]
                yield pa.RecordBatch.from_arrays([*done.columns, *none], names)
        if texts:
            yield edge("last", ids[-1], texts[-1])

    order = F.col("doc_id").desc_nulls_last()
    rows = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(order)
        .sortWithinPartitions(order, F.xxhash64("text"))
        .mapInArrow(run, f"{_RESULT}, part long, role string, text string")
    )
    rows = saved(rows, "fingerprints")
    # Two rows for each partition, in the order of the partitions.
    place = Window.orderBy("part")
    edges = rows.where("role is not null").select("doc_id", "part", "role", "text")
    first = edges.where("role = 'first'").select(F.row_number().over(place).alias("n"), F.col("text").alias("following"))
    last = edges.where("role = 'last'").select("doc_id", "text", F.row_number().over(place).alias("n"))
    parts = F.broadcast(last.agg(F.count("*").alias("parts")))
    pairs = last.crossJoin(parts).withColumn("n", F.col("n") % F.col("parts") + 1).join(first, "n")

    def across(pair: pa.RecordBatch) -> pa.Table:
        columns = [pair.column(c).to_pylist() for c in ("doc_id", "text", "following")]
        return pa.Table.from_batches([compare_versions([i], [t, f]) for i, t, f in zip(*columns)])

    rest = map_batches(pairs.select("doc_id", "text", "following"), across, _RESULT)
    return rows.where("role is null").select(*COLUMNS).unionByName(rest)
