"""Exact removal of long passages that repeat earlier text, within and across documents.

Every string of 100 bytes that also starts earlier in the corpus is found by sorting the suffixes around text that can
repeat, many shards at once:

1. Each 100-byte string holds an anchor: of its 32-byte strings, the one with the least hash. Equal strings have
   equal anchors, so only the text around anchors that occur twice can repeat. That text is cut into
   segments, and segments with one anchor meet in one task.
2. A task takes its segments in shards. At first, the shards' suffixes stand one after the other. Each
   step puts the bytes that precede them in front and keeps the order otherwise, which interleaves the shards by
   one more byte of prefix; suffixes stay in one interval only while their prefixes are equal. After 100 bytes, the intervals
   that are left are the repeated strings.
3. In each interval, the string that starts first stays. Bytes covered by any other are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.common import BATCH_ROWS, bound_batches, map_batches, mix64, saved, texts_of

LENGTH = 100
ANCHOR = 32
_WINDOW = LENGTH - ANCHOR + 1

#: Segments that a task merges at once, which bounds its memory.
GROUP_SEGMENTS = 8_000
#: An anchor with more segments than this is settled by the hashes of its strings, spread over the cluster.
ANCHOR_SEGMENTS = 100_000

_PLACE = "doc_id long, tag long, start long"


def anchor_runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 100-byte strings with one anchor: anchor hash, first start, number of starts."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, length, factor = text.astype(np.uint64) + np.uint64(1), 1, np.uint64(0x9E3779B97F4A7C15)
    while length < ANCHOR:  # a power of two
        grams = grams[:-length] * factor + grams[length:]
        factor, length = factor * factor, length * 2
    hashes = mix64(grams)
    # The position in the low bits makes the first of equal hashes the least, and tells where it is.
    bits = np.uint64(max(1, len(hashes).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= _WINDOW:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < _WINDOW:
        least = np.minimum(least[: width - _WINDOW], least[_WINDOW - width :])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return hashes[at[starts]], starts, np.diff(np.append(starts, len(at)))


def ranked_prefixes(text: np.ndarray) -> tuple[np.ndarray, int]:
    """For each position a 16-bit number in the order of the bytes from there on, and how many bytes it stands for.

    That is four, unless ``text`` holds too many different strings of four bytes; then it is two.
    """
    pairs = (text[:-1].astype(np.uint16) << np.uint16(8)) | text[1:]
    known = np.bincount(pairs, minlength=1 << 16) > 0
    count = int(np.count_nonzero(known))
    if count <= 1 << 12:
        rank = (np.cumsum(known) - 1).astype(np.int32)[pairs]
        fours = rank[:-2] * np.int32(count) + rank[2:]
        known = np.zeros(count * count, bool)
        known[fours] = True
        if np.count_nonzero(known) <= 1 << 16:
            return (np.cumsum(known, dtype=np.int32) - 1).astype(np.uint16)[fours], 4
    return pairs, 2


def merged_intervals(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` (ascending) by their first 100 bytes, and where an interval of equal ones begins.

    Two or four bytes are put in front in each step. Neighbours whose common prefix has 100 bytes share an interval.
    """
    prefixes, width = ranked_prefixes(text)
    at = starts.astype(np.int32)
    for offset in range(LENGTH - width, -1, -width):
        at = at[np.argsort(prefixes[at + offset], kind="stable")]
    equal = np.arange(1, len(at))
    for offset in range(0, LENGTH, width):
        equal = equal[prefixes[at[equal] + offset] == prefixes[at[equal - 1] + offset]]
    new = np.ones(len(at), bool)
    new[equal] = False
    place = np.zeros(len(text), np.int32)
    place[starts] = np.arange(len(starts))
    return place[at], np.flatnonzero(new)


Segment = tuple[int, int, int, bytes]


def repeated_spans(segments: list[Segment]) -> list[tuple[int, int, int, int]]:
    """(doc_id, tag, start, end) covered by strings that also start earlier in ``segments`` (doc_id, tag, start, bytes)."""
    spans: list[tuple[int, int, int, int]] = []
    first: dict[bytes, tuple[int, int, int]] = {}
    for doc_id, tag, start, content in segments:
        place = doc_id, tag, start
        known = first.setdefault(content, place)
        if place != known:  # a whole copy: the later one goes, and the first stands for both
            first[content] = min(place, known)
            spans.append((*max(place, known), max(place, known)[2] + len(content)))
    places, contents = list(first.values()), list(first)
    text = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array([len(c) for c in contents])
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(contents)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, begins = merged_intervals(text, (np.cumsum(sizes) - sizes)[owner] + within)
    documents = {d: i for i, d in enumerate(sorted({p[:2] for p in places}))}
    rank = np.array([documents[p[:2]] for p in places], np.int64)
    position = (rank[owner] << 40) + np.array([p[2] for p in places])[owner] + within
    position = position[order]
    earliest = np.repeat(np.minimum.reduceat(position, begins), np.diff(np.append(begins, len(position))))
    later = np.zeros(len(owner), bool)
    later[order[position > earliest]] = True
    # Neighbouring starts of one segment make one span.
    at = np.flatnonzero(later)
    breaks = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0))) if len(at) else at
    for a, b in zip(at[breaks], at[np.append(breaks[1:], len(at)) - 1] if len(at) else at):
        doc_id, tag, start = places[owner[a]]
        spans.append((doc_id, tag, start + int(within[a]), start + int(within[b]) + LENGTH))
    return spans


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _runs(docs: DataFrame) -> DataFrame:
    """(anchor, doc_id, tag, start, starts, again, meet) of all documents.

    Runs whose anchor occurs again in their batch are marked. Only the first of them has to meet other batches' runs of
    that anchor and has no ``meet``; the others go anywhere, to the task given by it.
    """

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [anchor_runs(np.frombuffer(t.encode(), np.uint8)) for t in texts_of(rows)]
        anchors, starts, counts = (np.concatenate(part) for part in zip(*found))
        row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        _, first, place, times = np.unique(anchors, return_index=True, return_inverse=True, return_counts=True)
        meet = mix64(anchors + np.arange(1, len(anchors) + 1, dtype=np.uint64))
        alone = np.zeros(len(anchors), bool)
        alone[first] = True
        columns = [anchors.view(np.int64), *(rows.column(c).to_numpy()[row] for c in ("doc_id", "tag")), starts, counts]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(times[place] > 1), pa.array(meet.view(np.int64), mask=alone)],
            ["anchor", "doc_id", "tag", "start", "starts", "again", "meet"],
        )

    return map_batches(docs, batch, f"anchor long, {_PLACE}, starts long, again boolean, meet long")


def _repeated_runs(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once in the corpus: (anchor, doc_id, tag, start, starts)."""
    bound_batches(runs.sparkSession)
    columns = ["anchor", "doc_id", "tag", "start", "starts"]

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row of the batch before
        for rows in batches:
            rows = pa.Table.from_batches([*([held] if held else []), rows]).combine_chunks().to_batches()[0]
            meet = pc.coalesce(rows.column("meet"), rows.column("anchor")).to_numpy()
            same = meet[1:] == meet[:-1]
            keep = np.append(False, same) | np.append(same, False) | rows.column("again").to_numpy(zero_copy_only=False)
            last = rows.slice(rows.num_rows - 1)
            # The last row waits for what follows, and remembers what came before.
            held = last.set_column(last.schema.get_field_index("again"), "again", pa.array([bool(keep[-1])]))
            keep[-1] = False
            yield rows.filter(pa.array(keep)).select(columns)
        if held and held.column("again")[0].as_py():
            yield held.select(columns)

    # However common an anchor is, one run of each batch at most comes to the same task.
    meet = F.coalesce("meet", "anchor")
    rows = runs.repartition(meet).sortWithinPartitions(meet)
    return rows.mapInArrow(shared, f"anchor long, {_PLACE}, starts long")


def _segments(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(anchor, doc_id, tag, start, end, content) of the text around repeated anchors.

    Of equal segments in a batch only the first goes on with its content; the others are repeats already.
    """
    # As a set, because equal rows have equal runs.
    runs = runs.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("anchor", "start", "starts")).alias("runs"))

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        runs = rows.column("runs")
        owner = np.repeat(np.arange(rows.num_rows), runs.value_lengths().to_numpy())
        anchor, start, starts = (runs.flatten().field(f).to_numpy() for f in ("anchor", "start", "starts"))
        doc_id, tag = (rows.column(c).to_numpy()[owner] for c in ("doc_id", "tag"))
        end = start + starts + LENGTH - 1
        texts = [t.encode() for t in texts_of(rows)]
        order = np.lexsort((start, tag, doc_id))
        places = zip(doc_id[order].tolist(), tag[order].tolist(), start[order].tolist())
        seen: dict[bytes, tuple[int, int, int]] = {}
        contents: list[bytes | None] = [None] * len(order)
        for i, place, b in zip(order.tolist(), places, end[order].tolist()):
            content = texts[owner[i]][place[2] : b]
            if seen.setdefault(content, place) == place:  # equal rows hold their segments in the same place
                contents[i] = content
        columns = [*map(pa.array, (anchor, doc_id, tag, start, end)), pa.array(contents, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "tag", "start", "end", "content"])

    rows = docs.join(runs, ["doc_id", "tag"]).select("doc_id", "tag", "text", "runs")
    return map_batches(rows, batch, f"anchor long, {_PLACE}, end long, content binary")


def _spans(segments: DataFrame, anchor_segments: int) -> DataFrame:
    """(doc_id, tag, start, end, string): repeated spans, and without an end the hashed strings of anchors that have
    too many segments for one task."""
    names = ["doc_id", "tag", "start", "end", "string"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def strings(segments: list[Segment]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(segments), 500):
            rows = [
                (doc_id, tag, start + k, None, hashlib.blake2b(content[k : k + LENGTH], digest_size=16).digest())
                for doc_id, tag, start, content in segments[i : i + 500]
                for k in range(len(content) - LENGTH + 1)
            ]
            yield _table(rows, names, types)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Segment] = []
        whole = 0  # segments of anchors that are complete
        last, spread = None, False
        for rows in batches:
            repeats = rows.filter(rows.column("content").is_null()).select(names[:4])
            yield pa.RecordBatch.from_arrays([*repeats.columns, pa.nulls(repeats.num_rows, pa.binary())], names)
            rows = rows.filter(rows.column("content").is_valid())
            columns = [rows.column(c).to_pylist() for c in ("anchor", "doc_id", "tag", "start", "content")]
            for anchor, *segment in zip(*columns):
                if anchor != last:
                    if spread:
                        yield from strings(held[whole:])
                        del held[whole:]
                    last, spread, whole = anchor, False, len(held)
                    if whole >= GROUP_SEGMENTS:
                        yield _table([(*s, None) for s in repeated_spans(held)], names, types)
                        held, whole = [], 0
                held.append(tuple(segment))
                if len(held) - whole > (1000 if spread else anchor_segments):
                    spread = True
                    yield from strings(held[whole:])
                    del held[whole:]
        if spread:
            yield from strings(held[whole:])
            del held[whole:]
        if held:
            yield _table([(*s, None) for s in repeated_spans(held)], names, types)

    # Most rows here are short, and the bound in bytes holds for the others.
    bound_batches(segments.sparkSession, 10 * BATCH_ROWS)
    # Segments without content need no task in common, so a common passage does not fill one.
    meet = F.when(F.col("content").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
    rows = segments.withColumn("meet", meet).repartition("meet").sortWithinPartitions("meet").drop("meet")
    return rows.mapInArrow(merge, f"{_PLACE}, end long, string binary")


def _whole_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, tag, end) of the texts that stand in an earlier document as a whole, and so go as a whole."""
    size = F.octet_length("text")
    texts = docs.where(size >= LENGTH).select("doc_id", "tag", size.cast("long").alias("end"), F.unhex(F.md5("text")).alias("digest"))
    place = F.struct("doc_id", "tag")
    first = texts.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    return texts.join(first, "digest").where(place > F.col("first")).select("doc_id", "tag", "end").distinct()


def remove_repeats(docs: DataFrame, anchor_segments: int = ANCHOR_SEGMENTS) -> DataFrame:
    """One row (doc_id, n_bytes, removed, kept) per row of ``docs`` (doc_id, text), without the bytes that 100-byte strings
    cover which also start earlier: in a smaller doc_id, or further up in the same text.

    ``removed`` holds the spans in bytes of UTF-8, in order and not touching each other, and ``kept`` the other bytes. What
    is a repeat is judged on the whole input. Missing texts are empty, and texts under 100 bytes stay. Rows without a doc_id
    come after all others; different texts with one doc_id follow each other by a hash, and equal rows are one text.
    Other columns are ignored.
    """
    last = F.lit((1 << 63) - 1)
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"),
        F.hash("text").cast("long").alias("tag"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    copies = saved(_whole_copies(docs), "whole-copies")
    # Only the first of equal texts has to be searched: whatever repeats in the others starts earlier there.
    runs = saved(_repeated_runs(_runs(docs)).join(copies, ["doc_id", "tag"], "left_anti"), "repeated-runs")
    found = saved(_spans(_segments(docs, runs), anchor_segments), "repeated-spans")

    strings = found.where("string is not null").select("string", "doc_id", "tag", "start")
    place = F.struct("doc_id", "tag", "start")
    first = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(first, "string").where(place > F.col("first"))
    spans = (
        found.where("string is null")
        .select("doc_id", "tag", "start", "end")
        .unionByName(later.select("doc_id", "tag", "start", (F.col("start") + LENGTH).alias("end")))
        .unionByName(copies.select("doc_id", "tag", F.lit(0).cast("long").alias("start"), "end"))
        .groupBy("doc_id", "tag")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, kept = [], [], []
        for text, spans in zip(texts_of(rows), rows.column("spans").to_pylist()):
            raw = text.encode()
            joined: list[dict[str, int]] = []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if joined and s["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], s["end"])
                else:
                    joined.append(s)
            limits = [0, *(x for s in joined for x in (s["start"], s["end"])), len(raw)]
            sizes.append(len(raw))
            removed.append(joined)
            kept.append(b"".join(raw[a:b] for a, b in zip(limits[::2], limits[1::2])))
        ids = [None if i == (1 << 63) - 1 else i for i in rows.column("doc_id").to_pylist()]
        columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    rows = docs.join(saved(spans, "removed-spans"), ["doc_id", "tag"], "left")
    return map_batches(rows.select("doc_id", "text", "spans"), batch, schema)
