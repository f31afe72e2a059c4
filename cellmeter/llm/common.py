"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter.session import work_dir

#: Rows and bytes of one Arrow batch handed to Python, which bound a task's memory.
BATCH_ROWS, BATCH_BYTES = 2000, 8 << 20

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MIX = np.uint64(0xBF58476D1CE4E5B9)


def bound_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Keep Arrow batches small, whatever the length of the texts in them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(
    df: DataFrame, batch: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table], schema: str | StructType
) -> DataFrame:
    """Apply ``batch`` to every Arrow batch of ``df``; batches hold few enough rows for long texts."""
    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                out = batch(rows)
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, keep: Callable[[list[str]], list[bool]]) -> DataFrame:
    """The rows of ``df`` whose ``text`` passes ``keep``, with all their columns; nothing is shuffled."""

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pa.array(keep(texts_of(rows)), pa.bool_()))

    return map_batches(df, batch, df.schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage: losing an executor later does not recompute what came before.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    # What follows reads the files, so the shuffles behind them need not stay on the executors' disks.
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have, whatever extra columns it carries."""
    taken = {c.lower() for c in df.columns}
    return stem if stem.lower() not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash by word, remembered for the words that come up again; bounded in size."""

    LIMIT = 300_000

    def __missing__(self, word: bytes | str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; fewer words than ``n`` have none."""
    count = max(0, len(words) - n + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(n):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mix64(mixed)


def texts_of(rows: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts; a missing text counts as empty."""
    return [t or "" for t in rows.column(column).to_pylist()]
