"""The corpus operators applied to a folder of Parquet tables.

Each function takes (spark, data_dir), runs its operator over the whole table and returns
one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import (
    decontamination,
    fingerprints,
    language_id,
    near_duplicates,
    personal_data,
    pieces,
    pivot_search,
    repeated_text,
    secrets,
    token_alignment,
    token_counts,
    warc,
)
from cellmeter.llm.vocabularies import vocabulary_bytes
from cellmeter.session import work_dir
from cellmeter.sources.tables import read_table


def _listed(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, text), ",")


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare the fingerprints."""
    return fingerprints.fingerprint_versions(read_table(spark, data_dir, "documents"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC capture, read the archive back and report each capture."""
    archive = work_dir(spark, "warc")
    warc.write_captures(read_table(spark, data_dir, "pages"), archive, date="2026-03-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_records(spark, archive)).select(
        "capture_id",
        F.regexp_extract(F.decode(F.col("metadata")[0]["payload"], "UTF-8"), r"page-id: (-?\d+)", 1)
        .try_cast("long")
        .alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.when(F.col("response.record_type") == "response", F.sha2("response.payload", 256))
        .otherwise(F.substring_index("response.payload_digest", ":", -1))
        .alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("response.refers_to").alias("refers_to"),
    )
    first = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("first_page")
    )
    revisits = captures.where("record_type = 'revisit'").join(first, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    stored = captures.where("record_type = 'response'").select(*columns, F.lit(None).cast("long").alias("refers_to"))
    return stored.unionByName(revisits.select(*columns, F.col("first_page").alias("refers_to")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.scan_secrets(docs, vocabulary_bytes("byte_bpe_50k.tiktoken"))
    known = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[F.size(_of_kinds("secrets", k)).cast("long").alias(f"n_{k}") for k in known],
        F.sha2(_listed(_of_kinds("secrets", *known)), 256).alias("base_sha256"),
        _listed("secrets").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    models = language_id.learn_languages(docs.where(~held_out).select("text", "lang"))
    found = language_id.detect_languages(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document, by line."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, vocabulary_bytes("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents that share 80 % of their two-word shingles, and keep one of each component."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_components(docs, near_duplicates.NearDuplicates(shingle_words=2))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark item that a document contains."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), benchmark)


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with merge-dropout, decode it again, and compare."""
    docs = read_table(spark, data_dir, "documents")
    model = vocabulary_bytes("piece_bpe_32k.model")
    decoded = pieces.encode_documents(docs, model, decoded=True)
    return decoded.select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256")
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document, with the terms that disclose whose it is."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    known = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *[F.size(_of_kinds("spans", k)).cast("long").alias(f"n_{k}") for k in known],
        F.sha2(_listed(_of_kinds("spans", *known)), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the long passages that start earlier in the corpus."""
    found = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return pivot_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two vocabularies in every document, and compare its links with the whole corpus."""
    ranks, model = vocabulary_bytes("byte_bpe_50k.tiktoken"), vocabulary_bytes("piece_bpe_32k.model")
    return token_alignment.score_links(read_table(spark, data_dir, "documents"), ranks, model)
