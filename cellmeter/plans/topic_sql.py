"""Reference SQL (DuckDB dialect) for the topic queries."""

from cellmeter.plans.decoding_sql import DECODED

_HOUR = "time_bucket(INTERVAL 1 HOUR, ingest_ts)"

PARTITION_OFFSET_COVERAGE_SQL = """
WITH m AS (
  SELECT *, lag(ingest_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS prev
  FROM usage_messages
)
SELECT kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
       count(*) FILTER (WHERE ingest_ts < prev) AS out_of_order
FROM m GROUP BY kafka_partition"""

INGEST_LAG_BY_PARTITION_SQL = (
    "WITH"
    + DECODED
    + f""",
lags AS (
  SELECT kafka_partition, {_HOUR} AS hour,
         (epoch_us(ingest_ts) - epoch_us("timestamp")) / 1000000.0 AS lag
  FROM decoded WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kafka_partition, hour ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY kafka_partition, hour) AS n
  FROM lags
)
SELECT kafka_partition, hour, count(*) AS records,
       min(lag) FILTER (WHERE rn * 2 >= n) AS median_lag,
       min(lag) FILTER (WHERE rn * 100 >= 99 * n) AS p99_lag,
       count(*) FILTER (WHERE lag > 60) AS late_60s,
       count(*) FILTER (WHERE lag < 0) AS ahead
FROM ranked GROUP BY kafka_partition, hour"""
)

DECODE_ERRORS_BY_HOUR_SQL = (
    "WITH"
    + DECODED
    + f""",
flags AS (
  SELECT *, j IS NOT NULL AS parsed,
         coalesce(json_type(j, '$.timestamp'), 'NULL') <> 'NULL' AS ts_present
  FROM decoded
)
SELECT kafka_partition, {_HOUR} AS hour, count(*) AS records,
       count(*) FILTER (WHERE NOT parsed) AS unparseable,
       count(*) FILTER (WHERE parsed AND (bytes IS NULL OR "timestamp" IS NULL OR app IS NULL
                                          OR id IS NULL OR antenna_id IS NULL)) AS incomplete,
       count(*) FILTER (WHERE parsed AND ts_present AND "timestamp" IS NULL) AS bad_time
FROM flags GROUP BY kafka_partition, hour"""
)

DUPLICATE_PAYLOAD_REPORT_SQL = """
SELECT arg_min(kafka_partition, (kafka_partition, kafka_offset)) AS first_partition,
       arg_min(kafka_offset, (kafka_partition, kafka_offset)) AS first_offset,
       count(*) AS copies, count(DISTINCT kafka_partition) AS partitions,
       CAST((epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) / 1000 AS BIGINT) AS span_ms
FROM usage_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2"""

MESSAGE_SCHEMA_DRIFT_SQL = """
WITH objs AS (
  SELECT CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS day, decode(value) AS j FROM usage_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), members AS (SELECT day, j, unnest(json_keys(j)) AS field FROM objs)
SELECT day, field, count(*) AS records,
       field IN ('bytes', 'timestamp', 'app', 'id', 'antenna_id') AS in_schema,
       count(*) FILTER (WHERE json_type(j, '$."' || field || '"') IN ('OBJECT', 'ARRAY')) AS non_scalar
FROM members GROUP BY day, field"""

MESSAGE_QUARANTINE_SQL = (
    "WITH"
    + DECODED
    + """,
checked AS (
  SELECT kafka_partition, kafka_offset, value,
         CASE WHEN j IS NULL THEN 'unparseable'
              WHEN bytes IS NULL OR "timestamp" IS NULL OR app IS NULL OR id IS NULL
                   OR antenna_id IS NULL THEN 'missing_field'
              WHEN bytes < 0 THEN 'negative_bytes'
              WHEN "timestamp" > ingest_ts + INTERVAL 1 HOUR THEN 'future_time' END AS reason
  FROM decoded
)
SELECT kafka_partition, kafka_offset, reason, decode(value) AS raw FROM checked WHERE reason IS NOT NULL"""
)

MESSAGE_STREAM_REPLAY_SQL = "SELECT topic, kafka_partition, kafka_offset, ingest_ts, value FROM usage_messages"

ENRICH_STREAM_SQL = (
    "WITH"
    + DECODED
    + """
SELECT d.kafka_partition, d.kafka_offset, d.bytes, d."timestamp", d.app, d.id, d.antenna_id,
       s.name, s.email, s.quota
FROM decoded d JOIN subscribers s ON d.id = s.id"""
)

MESSAGE_DEDUP_STREAM_SQL = (
    "WITH"
    + DECODED
    + """
SELECT arg_min(kafka_partition, (ingest_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (ingest_ts, kafka_partition, kafka_offset)) AS kafka_offset,
       bytes, "timestamp", app, id, antenna_id, count(*) AS copies
FROM decoded WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
GROUP BY bytes, "timestamp", app, id, antenna_id"""
)
