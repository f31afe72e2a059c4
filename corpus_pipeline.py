"""Prepares a corpus for training: from raw documents to token pieces.

Every stage takes all documents that the one before it kept. Between stages they are stored as Parquet
below the cluster's shared checkpoint folder, so a lost executor only costs the stage it worked on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import decontamination, language_id, near_duplicates, personal_data, pieces
from cellmeter.llm.common import saved
from cellmeter.llm.vocabularies import vocabulary_bytes
from cellmeter.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled documents are in; without labels, those without letters."""
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    return language_id.in_known_language(docs, language_id.KnownLanguages.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take personal data out of the texts."""
    return personal_data.sanitise_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with merge-dropout; ``text`` is what the pieces decode to."""
    return pieces.encode_documents(docs, vocabulary_bytes("piece_bpe_32k.model"), decoded=True)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("known_languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", sanitise),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``: (doc_id, pieces, text)."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
