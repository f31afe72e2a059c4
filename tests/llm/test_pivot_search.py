import numpy as np

from cellmeter.llm import pivot_search
from cellmeter.llm.pivot_search import top_k

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, queries, k):
    whole = lambda v: [int(np.floor(min(max(float(x) * 1024, -(2**27)), 2**27))) for x in v]
    usable = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    known = [(i, whole(np.float32(v))) for i, v, _ in rows if i is not None and usable(v)]
    found = set()
    for i, v in known:
        if i in queries:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in known if j != i)[:k]
            found |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)}
    return found


def check(spark, rows, queries, k=3):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = top_k(vectors, vectors.where(vectors.vec_id.isin(queries)), k).collect()
    assert {tuple(r) for r in found} == brute_force(rows, queries, k) and len(found) == len({tuple(r) for r in found})


def test_equals_brute_force_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "QUERIES", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + rng.normal(size=8) / 10).tolist(), i) for i in range(300)]
    check(spark, rows, list(range(0, 300, 9)), k=10)


def test_odd_rows(spark):
    rows = [
        (0, [0.5, -0.5], 1),
        (1, [0.5, -0.5], 1),
        (2, [0.5, -0.5], 1),
        (3, [1.0], 1),
        (4, [], 1),
        (5, None, 1),
        (6, [None, 1.0], 1),
        (7, [float("nan"), 1.0], 1),
        (8, [float("inf"), 1.0], 1),
        (9, [3e38, -3e38], 1),
        (None, [1.0, 1.0], 1),
    ]
    check(spark, rows, [0, 4, 5, 9], k=4)
    check(spark, rows[:1], [0])
    check(spark, [], [0])


def test_clustered_vectors_are_mostly_eliminated():
    rng = np.random.default_rng(2)
    points = np.floor(np.repeat(rng.normal(size=(20, 16)), 100, 0) * 1024 + rng.normal(size=(2000, 16)) * 20)
    pivots = points[::100]
    table, ids, best = pivot_search.distances(points, pivots), np.arange(2000), [pivot_search.Best(10)]
    compared = pivot_search.search_block(best, (ids[:1], points[:1], table[:1]), ids, points, table)
    scores = points @ points[0]
    assert best[0].scores.tolist() == sorted(scores[1:], reverse=True)[:10] and compared < 400
