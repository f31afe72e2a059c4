"""Near-duplicate components, against all pairs of documents."""

import random

from cellmeter.llm import near_duplicates as nd


def brute_force(rows, settings):
    sets = [(i, nd.shingle_set(nd.words_of(t or ""), settings.shingle_words)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= settings.percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets}


def corpus():
    """Made-up texts: variants of a few originals that are missing themselves, so that chains of links arise."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    rows, doc_id = [], 0
    for length, variants in ((90, 150), (60, 40), (200, 25), (12, 12)):
        original = [draw.choice(words) for _ in range(length)]
        for _ in range(variants):
            text = list(original)
            for _ in range(draw.randrange(length // 8 + 1)):
                text[draw.randrange(length)] = draw.choice(words)
            if draw.random() < 0.3:
                del text[draw.randrange(length) : draw.randrange(length)]
            rows.append((doc_id, " ".join(text)))
            doc_id += 1
    rows += [(doc_id, None), (doc_id + 1, "  \t"), (doc_id + 2, "one"), (doc_id + 3, "ONE "), (doc_id + 4, "")]
    draw.shuffle(rows)
    return rows


def test_equals_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "2 as node")
    for settings in (nd.NearDuplicates(shingle_words=2), nd.NearDuplicates()):
        got = {r.doc_id: r for r in nd.near_duplicate_components(docs, settings).collect()}
        expected = brute_force(rows, settings)
        assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_row_of_each_component_stays(spark):
    text = "a b c d e f g h i j k l m n o p"
    rows = [(1, text, "x"), (1, text, "x"), (2, text, "y"), (3, None, "z"), (4, None, "z"), (None, text, "n"), (5, "q", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    got = nd.without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 3, 4, 5]


def test_pruning_keeps_pairs_at_the_threshold():
    settings = nd.NearDuplicates()
    limits = nd.pruning_limits(settings)
    assert len(limits) == 5 and limits == sorted(limits) and limits[-1] < 0.8 * settings.size
