"""Removal of repeated passages, against a brute-force search over all 100-byte strings."""

import random

import pytest

from cellmeter.llm import repeated_text


def brute_force(rows):
    """rows: (doc_id, text) with distinct ids; removed byte positions and kept bytes per document."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = set()
        for i in range(len(raw) - 99):
            string = raw[i : i + 100]
            if string in seen:
                gone.update(range(i, i + 100))
            seen.add(string)
        result[doc_id] = gone, bytes(b for i, b in enumerate(raw) if i not in gone)
    return result


def corpus():
    """Made-up texts that share passages, repeat themselves, or are copies."""
    draw = random.Random(5)
    words = ["la", "mer", "été", "house", "of", "tides", "zebra", "q"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [text(30) for _ in range(4)]
    rows = [(i, text(draw.randrange(60)) + draw.choice(shared) + text(draw.randrange(60))) for i in range(60)]
    rows += [(100, rows[3][1]), (101, "ab " * 200), (102, "ab " * 150), (103, None), (104, ""), (105, "x" * 99)]
    rows += [(106, shared[0][:50] + shared[1]), (107, "é" * 300), (-5, rows[7][1][20:])]
    return rows


@pytest.mark.parametrize("anchor_segments", [repeated_text.ANCHOR_SEGMENTS, 2])
def test_equals_brute_force(spark, anchor_segments):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in repeated_text.remove_repeats(docs, anchor_segments).collect()}
    expected = brute_force(rows)
    assert got.keys() == expected.keys()
    for doc_id, (gone, kept) in expected.items():
        row = got[doc_id]
        assert bytes(row.kept) == kept, doc_id
        assert {i for s in row.removed for i in range(s.start, s.end)} == gone
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_repeated_and_missing_ids(spark):
    long = "a passage that is longer than one hundred bytes, so that its second copy can be recognised as a repeat of it"
    rows = [(1, long), (1, long), (None, long), (2, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as kept", "1 as spans")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in repeated_text.remove_repeats(docs).collect())
    assert got == [(0, 0), (1, len(long)), (1, len(long)), (2, 5)]


def test_no_documents(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_merged_order_is_that_of_the_strings():
    """For few different bytes, where a step takes four of them, and for many, where it takes two."""
    import numpy as np

    from cellmeter.llm.repeated_text import merged_intervals, ranked_prefixes

    random = np.random.default_rng(1)
    for alphabet, width in ((3, 4), (256, 2)):
        part = random.integers(0, alphabet, 20_000).astype(np.uint8)
        text = np.concatenate([part, part[:500]])
        assert ranked_prefixes(text)[1] == width
        starts = np.arange(0, len(text) - 99)
        order, begins = merged_intervals(text, starts)
        strings = [text[i : i + 100].tobytes() for i in starts]
        assert order.tolist() == sorted(range(len(starts)), key=lambda i: (strings[i], i))
        assert len(begins) == len(set(strings))
