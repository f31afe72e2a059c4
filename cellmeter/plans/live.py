"""Live-layer queries: what the streaming job emits for the recorded topic.

The totals, alerts and jobs run as streams (see :mod:`cellmeter.streaming.topic_replay`). Where a query
asks what the stream dropped or how it was made up, it restates the micro-batch rules over the recorded
topic (see :mod:`cellmeter.streaming.replay`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators.decoding import decode
from cellmeter.operators.enrich import enrich, enrich_archive, known_ids
from cellmeter.schemas import LIVE_TABLES
from cellmeter.session import prepare, work_dir
from cellmeter.sources import tables
from cellmeter.sources.jdbc import JdbcTarget, read_table, target_from_env
from cellmeter.sources.topic import topic_file_stream, topic_table_stream
from cellmeter.streaming import replay
from cellmeter.streaming.live import REPORT_KEYS, REPORT_TABLES, LiveJobConfig, counted_events, live_aggregate
from cellmeter.streaming.outages import outage_alerts, outages
from cellmeter.streaming.stateful import quota_alerts, user_sessions
from cellmeter.streaming.topic_replay import minute_watermarks, on_time, run_live_job, run_to_files, with_watermarks

LOAD_THRESHOLD = 20_000_000


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return replay.live_enriched(tables.messages(spark, data_dir), tables.subscribers(spark, data_dir))


def _marks_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counted records decoded with only timestamp and id, for the watermarks."""
    return replay.live_enriched(
        tables.messages(spark, data_dir), tables.subscribers(spark, data_dir), fields=("timestamp", "id")
    )


def _counted_stream(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The topic as a stream of the subscribers' events, with broker time and the event fields given."""
    prepare(spark)
    topic = topic_table_stream(spark, data_dir)
    decoded = decode(topic, keep=("ingest_ts",), fields=("timestamp", "id", *fields))
    return enrich(counted_events(decoded), tables.subscribers(spark, data_dir))


def _streamed_totals(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    """Stream the topic into one live report and return what it emitted."""
    key, total = REPORT_KEYS[report], LIVE_TABLES[REPORT_TABLES[report]][1]
    events = _counted_stream(spark, data_dir, "bytes", key)
    watermarks = minute_watermarks(tables.messages(spark, data_dir), tables.subscribers(spark, data_dir))
    return run_to_files(live_aggregate(on_time(events, watermarks), key, total), work_dir(spark, f"live-{report}"))


def live_antenna_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_totals(spark, data_dir, "antenna")


def live_user_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_totals(spark, data_dir, "user")


def live_app_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_totals(spark, data_dir, "app")


def live_late_events(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Events the live totals drop; the dropped-row count is observed as ``dropped``."""
    late = replay.late_events(_enriched(spark, data_dir), marks_from=_marks_source(spark, data_dir))
    obs = observation or Observation("live_late_events")
    return late.observe(obs, F.count(F.lit(1)).alias("dropped"))


def live_antenna_load_alerts(spark: SparkSession, data_dir: str, threshold: int = LOAD_THRESHOLD) -> DataFrame:
    """Closed 30-second antenna windows that carried more than ``threshold`` bytes."""
    rows = live_antenna_bytes(spark, data_dir).where(
        F.col("antenna_id").isNotNull() & (F.col("sum_antenna_bytes") > threshold)
    )
    return rows.withColumn("ratio", F.col("sum_antenna_bytes") / F.lit(float(threshold)))


def live_antenna_bytes_sliding(
    spark: SparkSession,
    data_dir: str,
    window: str = "5 minutes",
    slide: str = "1 minute",
    delay: str = "1 minute",
) -> DataFrame:
    """Bytes per antenna in sliding windows, each window judged late on its own."""
    totals = replay.live_totals(
        _enriched(spark, data_dir), ["antenna_id"], "bytes", window=window, slide=slide, delay=delay
    )
    return totals.select(
        "antenna_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "bytes",
    )


def live_distinct_users_per_antenna_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per antenna in closed 5-minute windows."""
    rows = replay.windowed_events(_enriched(spark, data_dir), window="5 minutes").where(~F.col("late"))
    agg = rows.groupBy("antenna_id", "window").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("users_estimate"),
        F.max("final_watermark").alias("_final"),
    )
    closed = agg.where(F.col("window.end") <= F.col("_final"))
    return closed.select("antenna_id", F.col("window.start").alias("date"), "users_estimate")


def live_metering_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three live serving tables as one: report, key, date, total.

    Each counted event is tagged with its antenna, user and app keys and the
    three totals come from one aggregation, so the topic is decoded once for
    the events (and once for the watermarks) rather than once per report.
    """
    rows = replay.windowed_events(_enriched(spark, data_dir), marks_from=_marks_source(spark, data_dir))
    rows = rows.where(~F.col("late"))
    keys = F.array(
        F.struct(F.lit("antenna").alias("report"), F.col("antenna_id").cast("string").alias("key")),
        F.struct(F.lit("user").alias("report"), F.col("id").cast("string").alias("key")),
        F.struct(F.lit("app").alias("report"), F.col("app").cast("string").alias("key")),
    )
    tagged = rows.select(F.inline(keys), "window", "bytes", "final_watermark")
    agg = tagged.groupBy("report", "key", "window").agg(
        F.sum("bytes").alias("total"), F.max("final_watermark").alias("_final")
    )
    closed = agg.where(F.col("window.end") <= F.col("_final"))
    return closed.select("report", "key", F.col("window.start").alias("date"), "total")


def live_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber-hours whose running bytes passed the quota, at the minute they did."""
    return run_to_files(quota_alerts(_counted_stream(spark, data_dir, "bytes")), work_dir(spark, "quota-alerts"))


def live_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each subscriber's events with more than five minutes of silence around them."""
    events = _counted_stream(spark, data_dir, "bytes")
    watermarks = minute_watermarks(tables.messages(spark, data_dir), tables.subscribers(spark, data_dir))
    return run_to_files(user_sessions(with_watermarks(events, watermarks)), work_dir(spark, "sessions"))


def live_antenna_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antennas that were silent for over two hours, and when they came back."""
    prepare(spark)
    topic = topic_table_stream(spark, data_dir)
    return outages(run_to_files(outage_alerts(topic), work_dir(spark, "outages")))


def live_hourly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly antenna bytes from the archived topic against the live totals rolled up.

    batch_bytes and live_bytes are NULL where that side has no row; diff counts
    an absent side as 0.
    """
    from cellmeter.operators import windowed
    from cellmeter.operators.decoding import to_archive_rows
    from cellmeter.operators.enrich import enrich_archive

    prepare(spark)
    archived = to_archive_rows(tables.messages(spark, data_dir))
    batch = windowed.bytes_per_antenna(enrich_archive(archived, tables.subscribers(spark, data_dir)))
    batch = batch.select("antenna_id", F.col("date").alias("hour"), F.col("sum_antenna_bytes").alias("batch_bytes"))
    live_rows = live_antenna_bytes(spark, data_dir)
    live_side = live_rows.groupBy("antenna_id", F.date_trunc("hour", "date").alias("hour")).agg(
        F.sum("sum_antenna_bytes").alias("live_bytes")
    )
    b = batch.withColumn("_b", F.lit(True)).alias("b")
    lv = live_side.withColumn("_l", F.lit(True)).alias("l")
    cond = F.col("b.antenna_id").eqNullSafe(F.col("l.antenna_id")) & (F.col("b.hour") == F.col("l.hour"))
    joined = b.join(lv, cond, "full_outer")
    batch_part = F.when(F.col("_b").isNull(), F.lit(0)).otherwise(F.col("batch_bytes"))
    live_part = F.when(F.col("_l").isNull(), F.lit(0)).otherwise(F.col("live_bytes"))
    return joined.select(
        F.coalesce(F.col("b.antenna_id"), F.col("l.antenna_id")).alias("antenna_id"),
        F.coalesce(F.col("b.hour"), F.col("l.hour")).alias("hour"),
        "batch_bytes",
        "live_bytes",
        (batch_part - live_part).alias("diff"),
    )


def live_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every topic record in the live totals, per hour of broker time: records and bytes by outcome.

    The first that fits counts: no_time, future (over an hour ahead of broker time), unknown_user, late (its window had
    closed), open (its window has not closed yet), or counted. A record counts once, however often its id is listed.
    """
    prepare(spark)
    messages, users = tables.messages(spark, data_dir), tables.subscribers(spark, data_dir)
    marks = replay.batch_watermarks(_marks_source(spark, data_dir)).withColumnRenamed("batch", "minute")
    known = known_ids(users).select(F.col("id").alias("known_id"))
    rows = decode(messages, keep=("ingest_ts",), fields=("bytes", "timestamp", "id"))
    rows = rows.join(known, F.col("id") == F.col("known_id"), "left")
    rows = rows.join(marks, F.date_trunc("minute", "ingest_ts") == F.col("minute"), "left")
    # Not by window(), which drops rows without a time.
    size = F.lit(30_000_000)
    micros = F.unix_micros("timestamp")
    rows = rows.withColumn("closes", F.timestamp_micros(micros - F.pmod(micros, size) + size))
    outcome = (
        F.when(F.col("timestamp").isNull(), "no_time")
        .when(F.col("timestamp") > F.col("ingest_ts") + F.expr(f"INTERVAL {replay.GUARD}"), "future")
        .when(F.col("known_id").isNull(), "unknown_user")
        .when(F.col("closes") <= F.col("watermark_before"), "late")
        .when(F.col("closes") > F.col("final_watermark"), "open")
        .otherwise("counted")
    )
    return rows.groupBy(F.date_trunc("hour", "ingest_ts").alias("hour"), outcome.alias("outcome")).agg(
        F.count("*").alias("records"), F.sum("bytes").alias("bytes")
    )


HANDED_OVER = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def lambda_hourly_totals(spark: SparkSession, data_dir: str, handed_over: dt.datetime = HANDED_OVER) -> DataFrame:
    """Hourly bytes by antenna, user and app: from the archive before ``handed_over``, from the live totals after it.

    ``handed_over`` is the first hour that the batch layer has not covered, so no hour mixes both layers.
    """
    prepare(spark)
    at = F.lit(handed_over)
    enriched = enrich_archive(tables.archive(spark, data_dir).where(F.col("timestamp") < at), tables.subscribers(spark, data_dir))
    keys = [F.struct(F.lit(report).alias("report"), F.col(key).alias("key")) for report, key in REPORT_KEYS.items()]
    # One row per app, user, antenna and hour first, so that only these are tripled.
    sums = enriched.groupBy(*REPORT_KEYS.values(), F.date_trunc("hour", "timestamp").alias("date")).agg(F.sum("bytes").alias("total"))
    batch = sums.select(F.inline(F.array(*keys)), "date", "total", F.lit("batch").alias("layer"))
    live = live_metering_totals(spark, data_dir).where(F.col("date") >= at)
    live = live.select("report", "key", F.date_trunc("hour", "date").alias("date"), "total", F.lit("live").alias("layer"))
    totals = batch.unionByName(live).groupBy("report", "key", "date", "layer").agg(F.sum("total").alias("total"))
    return totals.select("report", "key", "date", "total", "layer")


def _streamed(spark: SparkSession, data_dir: str, reports: tuple[str, ...], stop_after: dt.timedelta | None = None) -> JdbcTarget:
    """Run the live job over the recorded topic, stopped and restarted once if ``stop_after`` its first record is given."""
    prepare(spark)
    messages, users = tables.messages(spark, data_dir), tables.subscribers(spark, data_dir)
    root, target = work_dir(spark, "live-job"), target_from_env(spark, "live-serving")
    config = LiveJobConfig(f"{root}/archive", f"{root}/checkpoints", target, trigger={"availableNow": True})
    watermarks = minute_watermarks(messages, users)
    if stop_after is None:
        run_live_job(topic_table_stream(spark, data_dir), users, config, watermarks, reports)
        return target
    stop = messages.agg((F.date_trunc("hour", F.min("ingest_ts")) + F.lit(stop_after)).alias("stop"))
    early = messages.join(F.broadcast(stop), F.col("ingest_ts") < F.col("stop"), "left_semi")
    late = messages.join(F.broadcast(stop), F.col("ingest_ts") >= F.col("stop"), "left_semi")
    for part in (early, late):
        part.write.mode("append").parquet(f"{root}/topic")
        run_live_job(topic_file_stream(spark, f"{root}/topic"), users, config, watermarks, reports)
    return target


def _serving_union(spark: SparkSession, target, reports: tuple[str, ...]) -> DataFrame:
    parts = []
    for report in reports:
        table = REPORT_TABLES[report]
        key, total = REPORT_KEYS[report], LIVE_TABLES[table][1]
        df = read_table(spark, target, table)
        parts.append(
            df.select(
                F.lit(report).alias("report"), F.col(key).cast("string").alias("key"), "date", F.col(total).alias("total")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def live_metering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming live job over the recorded topic; return the three serving tables."""
    target = _streamed(spark, data_dir, ("antenna", "user", "app"))
    return _serving_union(spark, target, ("antenna", "user", "app"))


def live_metering_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """As live_metering_job, stopped after the first 24 broker hours and restarted."""
    target = _streamed(spark, data_dir, ("antenna", "user", "app"), stop_after=dt.timedelta(hours=24))
    return _serving_union(spark, target, ("antenna", "user", "app"))


def jdbc_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live per-app totals into a serving table; return the table."""
    target = _streamed(spark, data_dir, ("app",))
    return read_table(spark, target, "bytes_agg_app").select("app", "date", "sum_app_bytes")
