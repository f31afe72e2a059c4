"""Reference SQL (DuckDB dialect) for decoding topic payloads."""

# The payload as text when it is one JSON object, else NULL.
_OBJECT = """
raw AS (
  SELECT kafka_partition, kafka_offset, ingest_ts, value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM usage_messages
)"""

_INTS = "('UBIGINT', 'BIGINT')"
_NUMS = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$'"
_ZONE = r"'(Z|[+-]\d{2}(:?\d{2})?)$'"


def _text(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' OR json_type(j, '$.{name}') IN {_NUMS} "
        f"THEN json_extract_string(j, '$.{name}') END AS {name}"
    )


DECODED = (
    _OBJECT
    + """,
decoded AS (
  SELECT kafka_partition, kafka_offset, ingest_ts, j, value,
    CASE WHEN json_type(j, '$.bytes') IN """
    + _INTS
    + """ THEN TRY_CAST(json_extract_string(j, '$.bytes') AS BIGINT) END AS bytes,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
              AND regexp_matches(json_extract_string(j, '$.timestamp'), """
    + _ISO
    + """)
         THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'), """
    + _ZONE
    + """)
                        THEN json_extract_string(j, '$.timestamp')
                        ELSE json_extract_string(j, '$.timestamp') || 'Z' END AS TIMESTAMPTZ)
         WHEN json_type(j, '$.timestamp') IN """
    + _NUMS
    + """
         THEN make_timestamp(CAST(trunc(CAST(json_extract_string(j, '$.timestamp') AS DECIMAL(38, 9)) * 1000000) AS BIGINT)) AT TIME ZONE 'UTC'
    END AS "timestamp",
    """
    + _text("app")
    + """,
    """
    + _text("id")
    + """,
    """
    + _text("antenna_id")
    + """
  FROM raw
)"""
)

DECODE_MESSAGES_SQL = (
    "WITH"
    + DECODED
    + """
SELECT kafka_partition, kafka_offset, bytes, "timestamp", app, id, antenna_id FROM decoded"""
)

CALENDAR_COLUMNS_SQL = (
    "WITH"
    + DECODED
    + """
SELECT kafka_partition, kafka_offset, bytes, "timestamp", app, id, antenna_id,
       CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM decoded"""
)
