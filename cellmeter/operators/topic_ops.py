"""Monitoring of the topic feed: offsets, lag, decode errors, drift and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.calendar import hour_start
from cellmeter.functions.decode import parse_payload, payload_text
from cellmeter.operators.decoding import decode
from cellmeter.schemas import EVENT_FIELDS

OFFSET_BUCKET = 1 << 20


def partition_offset_coverage(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, broker-time range
    and records that arrived earlier than the record with the next lower offset.

    The predecessor of each record is found inside fixed offset buckets, and the
    first record of a bucket takes the last record of the previous non-empty
    bucket, so no task ever sorts a whole topic partition.
    """
    m = messages.select(
        "kafka_partition", "kafka_offset", "ingest_ts", F.floor(F.col("kafka_offset") / bucket).alias("_b")
    )
    in_bucket = Window.partitionBy("kafka_partition", "_b").orderBy("kafka_offset")
    with_prev = m.withColumn("_prev", F.lag("ingest_ts").over(in_bucket))
    tails = m.groupBy("kafka_partition", "_b").agg(F.max_by("ingest_ts", "kafka_offset").alias("_tail"))
    prev_tail = tails.select(
        "kafka_partition",
        "_b",
        F.lag("_tail").over(Window.partitionBy("kafka_partition").orderBy("_b")).alias("_prev_tail"),
    )
    rows = with_prev.join(prev_tail, ["kafka_partition", "_b"]).withColumn(
        "_before", F.coalesce("_prev", "_prev_tail")
    )
    return rows.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count_distinct("kafka_offset")).alias("missing"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
        F.sum(F.coalesce(F.col("ingest_ts") < F.col("_before"), F.lit(False)).cast("long")).alias("out_of_order"),
    )


def ingest_lag_by_partition(messages: DataFrame) -> DataFrame:
    """Per partition and broker hour: records, median and p99 lag (s), late and ahead counts.

    Percentiles are exact nearest-rank values: the smallest lag whose running
    count reaches q of the group's records. Lags are first counted per distinct
    value, so the ranking window spans a group's distinct lags, not its records,
    and every output column comes from that one ranked histogram.
    """
    decoded = decode(messages, keep=("kafka_partition", "ingest_ts")).where(F.col("timestamp").isNotNull())
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    rows = decoded.select("kafka_partition", hour_start(F.col("ingest_ts")).alias("hour"), lag.alias("lag"))
    group = ["kafka_partition", "hour"]
    counts = rows.groupBy(*group, "lag").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy(*group).orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_run", F.sum("n").over(ordered)).withColumn(
        "_tot", F.sum("n").over(Window.partitionBy(*group))
    )
    return ranked.groupBy(*group).agg(
        F.max("_tot").alias("records"),
        F.min(F.when(F.col("_run") * 2 >= F.col("_tot"), F.col("lag"))).alias("median_lag"),
        F.min(F.when(F.col("_run") * 100 >= F.col("_tot") * 99, F.col("lag"))).alias("p99_lag"),
        F.sum(F.when(F.col("lag") > 60, F.col("n")).otherwise(0)).alias("late_60s"),
        F.sum(F.when(F.col("lag") < 0, F.col("n")).otherwise(0)).alias("ahead"),
    )


def decode_errors_by_hour(messages: DataFrame) -> DataFrame:
    """Per partition and broker hour: records, unparseable, incomplete and bad_time counts."""
    d = decode(messages, keep=("kafka_partition", "ingest_ts"), diagnostics=True)
    any_null = F.lit(False)
    for f in EVENT_FIELDS:
        any_null = any_null | F.col(f).isNull()
    # A JSON null member is typed VOID (or NULL); a missing member has no type.
    present = F.col("timestamp_kind").isNotNull() & ~F.col("timestamp_kind").isin("NULL", "VOID")
    return d.groupBy("kafka_partition", hour_start(F.col("ingest_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((~F.col("parsed")).cast("long")).alias("unparseable"),
        F.sum((F.col("parsed") & any_null).cast("long")).alias("incomplete"),
        F.sum((F.col("parsed") & present & F.col("timestamp").isNull()).cast("long")).alias("bad_time"),
    )


def duplicate_payload_report(messages: DataFrame) -> DataFrame:
    """Payloads held by two or more records, byte for byte."""
    rows = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    groups = rows.groupBy("value").agg(
        F.min(F.struct("kafka_partition", "kafka_offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("kafka_partition").alias("partitions"),
        ((F.unix_micros(F.max("ingest_ts")) - F.unix_micros(F.min("ingest_ts"))) / 1000).cast("long").alias("span_ms"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.kafka_partition").alias("first_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
        "copies",
        "partitions",
        "span_ms",
    )


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Per broker day and top-level member name: records, in_schema, non_scalar."""
    objects = messages.select(F.to_date("ingest_ts").alias("day"), parse_payload(F.col("value")).alias("_obj"))
    as_map = F.try_variant_get("_obj", "$", "map<string,variant>")
    members = objects.where(F.col("_obj").isNotNull()).select("day", F.explode(as_map).alias("field", "_value"))
    kind = F.schema_of_variant("_value")
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    agg = members.groupBy("day", "field").agg(
        F.count(F.lit(1)).alias("records"), F.sum(nested.cast("long")).alias("non_scalar")
    )
    return agg.select("day", "field", "records", F.col("field").isin(*EVENT_FIELDS).alias("in_schema"), "non_scalar")


def quarantine_reason(decoded: DataFrame, guard: str = "1 hour") -> DataFrame:
    """Decoded records (with diagnostics and ingest_ts) plus the first failed check, or NULL."""
    any_null = F.lit(False)
    for f in EVENT_FIELDS:
        any_null = any_null | F.col(f).isNull()
    reason = (
        F.when(~F.col("parsed"), "unparseable")
        .when(any_null, "missing_field")
        .when(F.col("bytes") < 0, "negative_bytes")
        .when(F.col("timestamp") > F.col("ingest_ts") + F.expr(f"INTERVAL {guard}"), "future_time")
    )
    return decoded.withColumn("reason", reason)


def raw_text(value_col: str = "value"):
    return payload_text(F.col(value_col))
