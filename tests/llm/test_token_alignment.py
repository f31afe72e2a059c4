"""Token alignment against a plain version that encodes whole texts and compares all tokens of a group."""

import random
from bisect import bisect_left
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece

from cellmeter.llm import token_alignment
from cellmeter.llm.token_alignment import align_texts, score_links
from cellmeter.llm.vocabularies import byte_encoding, vocabulary_bytes

PARTS = ["a", "b", " ", " ", "  ", "\n", "\t", "'s", "é", "日", "▁", "\x1c", "\x85", "　", "!", "12", "the ", "\U0001f600", "<0x41>", "<s>", "\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def files():
    return vocabulary_bytes("byte_bpe_50k.tiktoken"), vocabulary_bytes("piece_bpe_32k.model")


def plainly(text, ranks, model):
    encoding, pieces = byte_encoding(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
    spell = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    a, b = encoding.encode_ordinary(" " + text), pieces.encode(text)
    if not text or b"".join(map(spell, b)) != b" " + text.encode():
        return (0, 0, 0, 0, ""), {}
    ends_a = list(accumulate(len(encoding.decode_single_token_bytes(i)) for i in a))
    ends_b = list(accumulate(len(spell(i)) for i in b))
    cuts = sorted(set(ends_a) & set(ends_b))
    groups = [([], []) for _ in cuts]
    for side, (ids, ends) in enumerate([(a, ends_a), (b, ends_b)]):
        for i, end in zip(ids, ends):
            groups[bisect_left(cuts, end)][side].append(i)
    links = Counter((i, j) for x, y in groups for i in x for j in y)
    text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
    return (len(a), len(b), len(groups), sum(links.values()), sha256(text.encode()).hexdigest()), dict(links)


def test_texts_equal_the_plain_version(files):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(2000)] + ["a" * 20_000, " " * 3000, "word " * 5000]
    found, links = align_texts(texts, *files)
    own = [{} for _ in texts]
    for text, a, b, n in zip(*(x.tolist() for x in links)):
        own[text][a, b] = n
    assert sum(row[0] > 0 for row in found) > 800
    for text, row, linked in zip(texts, found, own):
        assert (row, linked) == plainly(text, *files)


@pytest.mark.parametrize("sent", [0, 1000])
def test_scores_over_the_corpus(spark, files, monkeypatch, sent):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
    texts = [None, "", "the cats sat", "the cats sat", "the cat's hat ▁", "internationalisation of the cats", "日本 cats"]
    rows = [*enumerate(texts), (None, "the"), (2, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as links", "'x' as row", "2 as a")
    plain = [(i, *plainly(text or "", *files)) for i, text in rows]
    counts = Counter(pair for _, _, links in plain for pair in links)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    expected = Counter(
        (i, *row[:4], sum(n for p, n in links.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in links.items()), row[4])
        for i, row, links in plain
    )
    assert Counter(tuple(r) for r in score_links(docs, *files).collect()) == expected
    assert score_links(docs.limit(0), *files).count() == 0
