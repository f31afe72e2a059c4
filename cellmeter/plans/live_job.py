"""The live metering job: consume the usage topic until stopped.

Four streaming queries run together, each with its own checkpoint under
``--checkpoint-root``: the hour-partitioned archive of every decoded event, and
30-second byte totals per antenna, user id and app appended to their serving
tables. The subscriber table is read through JDBC on every micro-batch, so
operator edits reach the running job.

Run with spark-submit (the Kafka connector package must be on the classpath)::

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version> \\
        --py-files cellmeter.zip cellmeter/plans/live_job.py \\
        --bootstrap-servers broker:9092 --topic devices \\
        --archive-root s3a://bucket/usage --checkpoint-root s3a://bucket/checkpoints

``--topic-files DIR`` reads recorded topic files (Parquet with the message-source
columns) instead of Kafka; ``--available-now`` stops once they are consumed.
The serving database comes from CELLMETER_JDBC_URL / _USER / _PASSWORD.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cellmeter.session import prepare
from cellmeter.sources.jdbc import read_subscribers, target_from_env
from cellmeter.sources.topic import kafka_stream, topic_file_stream
from cellmeter.streaming.live import DELAY, GUARD, WINDOW, LiveJobConfig, start_live_job


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers")
    source.add_argument("--topic-files")
    parser.add_argument("--topic", default="devices")
    parser.add_argument("--starting-offsets", default="earliest")
    parser.add_argument("--archive-root", required=True)
    parser.add_argument("--checkpoint-root", required=True)
    parser.add_argument("--users-table", default="user_metadata")
    parser.add_argument("--window", default=WINDOW)
    parser.add_argument("--delay", default=DELAY)
    parser.add_argument("--guard", default=GUARD)
    parser.add_argument("--trigger-seconds", type=int, default=60)
    parser.add_argument("--available-now", action="store_true")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = prepare(existing or SparkSession.builder.appName("live-metering").getOrCreate())
    if args.topic_files:
        messages = topic_file_stream(spark, args.topic_files, max_files_per_trigger=1)
    else:
        messages = kafka_stream(spark, args.bootstrap_servers, args.topic, starting_offsets=args.starting_offsets)
    trigger = {"availableNow": True} if args.available_now else {"processingTime": f"{args.trigger_seconds} seconds"}
    target = target_from_env(spark)
    config = LiveJobConfig(
        archive_root=args.archive_root,
        checkpoint_root=args.checkpoint_root,
        target=target,
        window=args.window,
        delay=args.delay,
        guard=args.guard,
        trigger=trigger,
    )
    queries = start_live_job(messages, read_subscribers(spark, target, args.users_table), config)
    try:
        if args.available_now:
            for q in queries:
                q.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    main()
