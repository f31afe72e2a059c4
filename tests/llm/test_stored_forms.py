"""What the corpus operators store can be used without the texts. All texts are made up for the test."""

import random

import pytest

from cellmeter.llm.fingerprints import compare_fingerprints, fingerprint_strings, paragraph_digests
from cellmeter.llm.warc import write_captures


def test_stored_fingerprints_tell_how_documents_differ(spark):
    draw = random.Random(3)
    line = lambda: " ".join(str(draw.randrange(10**6)) for _ in range(5))
    base = [line() for _ in range(400)]
    texts = {"base": base, "same": base, "few": base[2:] + [line()], "other": [line() for _ in range(300)], "empty": [], "one": [line()]}
    texts = {name: "\n".join(lines) for name, lines in texts.items()}
    prints = dict(zip(texts, fingerprint_strings(list(texts.values()), [paragraph_digests(t) for t in texts.values()])))
    pairs = [("base", "same"), ("base", "few"), ("few", "base"), ("base", "other"), ("empty", "empty"), ("empty", "one"), ("base", "none")]
    rows = [(i, prints[a], prints.get(b), "kept") for i, (a, b) in enumerate(pairs)]
    stored = spark.createDataFrame(rows, "n long, a string, b string, LIKENESS string")
    found = compare_fingerprints(stored, "a", "b")
    assert found.columns[:6] == ["n", "a", "b", "LIKENESS", "only_first", "only_second"]
    found = [tuple(r)[4:] for r in found.orderBy("n").collect()]
    assert found[0] == (0, 0, 1.0) and found[4] == (0, 0, 1.0) and found[5] == (0, 1, 0.0)
    assert found[1] == (2, 1, pytest.approx(398 / 401)) and found[2] == (1, 2, pytest.approx(398 / 401))
    assert found[3] == found[6] == (None, None, None)
    assert compare_fingerprints(stored.limit(0), "a", "b").count() == 0


def test_revisits_name_their_profile(spark, tmp_path):
    pages = [(1, "http://a.example/", "x" * 200), (2, "http://b.example/", "x" * 200), (3, "http://c.example/", "y" * 200)]
    write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"), "2026-03-01T00:00:00Z", "none")
    text = "".join(p.read_text() for p in (tmp_path / "warc").glob("*.txt"))
    profiled = [r for r in text.split("WARC/1.1") if "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" in r]
    assert len(profiled) == 1 and "WARC-Type: revisit" in profiled[0] and "http://b.example/" in profiled[0]
