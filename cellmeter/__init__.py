"""cellmeter: mobile data-usage metering on Spark.

Antennas report per-subscriber traffic as JSON messages on a topic. This package
decodes them, archives them as hour-partitioned Parquet, enriches them with the
subscriber table and totals bytes per antenna, user and application, both live
(Structured Streaming, watermarked event-time windows) and hourly (batch), writing
results to JDBC serving tables. Every transform is a DataFrame-to-DataFrame
function built from Spark's own expressions, so batch and streaming share them.
"""

__version__ = "0.1.0"
