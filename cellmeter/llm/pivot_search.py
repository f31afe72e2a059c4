"""Exact search for the vectors with the highest inner product, by elimination with pivots.

Every vector's distances to a few pivots are worked out once and stored beside it. By the triangle
inequality, the largest difference between a query's and a vector's distance to the same pivot is a lower bound of
their own distance, and with both lengths known, of how high their inner product can be at most. A query takes
vectors in the order of that bound and stops as soon as the next bound is below its k-th best score, so no
better vector is left out and most are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.common import bound_batches, saved

#: Components are multiplied by this and rounded down to integers.
SCALE = 1024
#: Larger components are held at this limit, so that a score always fits a long.
MOST = 1 << 27
PIVOTS = 32
#: Vectors among which pivots are chosen. Any choice gives the same result, a better one compares less.
SAMPLE = 2000
#: Queries that take part in one pass over all vectors; this bounds what a task and the driver hold.
QUERIES = 20_000
#: Vectors compared before the first look at the bound; twice as many before each further one.
STEP = 32


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with integer components, of the rows that have an id and only finite components."""
    number = lambda x: F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), x.cast("double") * SCALE))).cast("int")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", finite)
    return vectors.where(usable).select("vec_id", F.transform("embedding", number).alias("vector"))


def _matrix(column: pa.Array | list, width: int) -> np.ndarray:
    """The vectors as rows; missing components of a shorter one are 0."""
    column = column if isinstance(column, pa.Array) else pa.array(column, pa.list_(pa.int32()))
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def choose_pivots(vectors: DataFrame, width: int, pivots: int = PIVOTS) -> np.ndarray:
    """Vectors far from one another, out of a sample of at most ``SAMPLE`` taken by a hash of their ids."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).select("vector").collect()
    points = np.unique(_matrix([r.vector for r in sample], width), axis=0)
    chosen, nearest = [], np.full(len(points), np.inf)
    while len(chosen) < min(pivots, len(points)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((points - p) ** 2).sum(1)) for p in pivots], 1) if len(pivots) else np.zeros((len(points), 0))


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, vector) with each one's distances to the pivots."""
    bound_batches(vectors.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = distances(_matrix(rows.column("vector"), pivots.shape[1]), pivots)
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(pivots))
            column = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns, column], ["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, vector array<int>, to_pivots array<double>")


class Best:
    """The k best (score, id) of one query so far; of equal scores, the smaller id is better."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]

    def floor(self) -> float:
        """No vector with a lower score can get in."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf


def search_block(best: list[Best], queries: tuple, ids: np.ndarray, points: np.ndarray, to_pivots: np.ndarray) -> int:
    """Bring the best of every query up to date with a block of vectors; returns how many were compared."""
    squares, compared = (points**2).sum(1), 0
    for found, query_id, query, query_to_pivots in zip(best, *queries):
        apart = np.abs(to_pivots - query_to_pivots).max(1, initial=0)
        sums = squares + (query**2).sum()
        # Rounding must never lower the bound, so it is raised by more than any rounding error.
        most = (sums - apart**2) / 2 + 1e-9 * sums + 1
        # A product of floats is exact up to 2^53, which no partial sum of these can pass.
        kind = np.float64 if sums.max(initial=0) < 2**53 else np.int64
        left = np.flatnonzero((most >= found.floor()) & (ids != query_id))
        left = left[np.argsort(-most[left])]
        step = STEP
        while len(left) and most[left[0]] >= found.floor():
            taken, left = left[:step], left[step:]
            scores = (points[taken].astype(kind, copy=False) @ query.astype(kind, copy=False)).astype(np.int64)
            good = scores >= found.floor()
            found.add(scores[good], ids[taken[good]])
            compared, step = compared + len(taken), 2 * step
    return compared


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries``, the ``k`` ``vectors`` with the highest inner product.

    Both have (vec_id, embedding); other columns are ignored. Components are scaled by 1024 and rounded down, and
    those beyond 2^27 count as that. Ranks start at 1 and equal scores go to the smaller id. A query is
    not compared with rows of its own id. Rows without an id or a vector, or with a component that is null or not finite, take no
    part; a shorter vector counts as if it ended in zeros. A repeated row is a candidate of its own, and a query id
    that is repeated asks once, with its smallest vector. Fewer than ``k`` candidates are all returned; empty tables give no rows.

    All vectors are passed once for every ``QUERIES`` queries, and every task only keeps each query's ``k`` best.
    """
    spark = vectors.sparkSession
    everything = saved(integer_vectors(vectors), "vectors")
    asked = saved(integer_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    count = asked.count()
    width = everything.unionByName(asked).agg(F.max(F.size("vector"))).first()[0]
    pivots = choose_pivots(everything, width or 0)
    table = saved(pivot_table(everything, pivots), "pivot-table")
    bound_batches(spark)

    def pass_over(part: DataFrame) -> DataFrame:
        rows = part.toArrow()
        ids = rows.column("vec_id").to_numpy()
        points = _matrix(rows.column("vector").combine_chunks(), width)
        block = spark.sparkContext.broadcast((ids, points.astype(np.int32), pivots))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, points, pivots = block.value
            points = points.astype(np.float64)
            own = ids, points, distances(points, pivots)
            best = [Best(k) for _ in ids]
            for rows in batches:
                to_pivots = rows.column("to_pivots").flatten().to_numpy().reshape(-1, len(pivots))
                search_block(best, own, rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"), width), to_pivots)
            sizes = [len(b.ids) for b in best]
            columns = [np.repeat(ids, sizes), *(np.concatenate([getattr(b, x) for b in best]) for x in ("ids", "scores"))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        return table.mapInArrow(search, "query_id long, vec_id long, score long")

    parts = -(-count // QUERIES)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for i in range(parts):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == i)
        found = found.unionByName(pass_over(part))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
