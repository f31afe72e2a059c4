"""Reference SQL (DuckDB dialect) for the subscriber-table queries."""

_LAST_EDITS = """
edits AS (SELECT DISTINCT ON (edit_id) * FROM subscriber_edits{where} ORDER BY edit_id),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) AS r FROM edits
  ) WHERE r = 1
)"""


def _applied(where: str = "") -> str:
    return (
        "WITH"
        + _LAST_EDITS.format(where=where)
        + """
SELECT id, name, email, quota FROM subscribers WHERE id IS NULL OR id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, name, email, quota FROM last WHERE op IN ('insert', 'update')"""
    )


SUBSCRIBER_EDITS_APPLY_SQL = _applied()
SUBSCRIBERS_AS_OF_SQL = _applied(" WHERE edited_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00'")

# Subscriber rows in force over time, as [valid_from, valid_to) ranges.
_VERSIONS = """
edits AS (SELECT DISTINCT ON (edit_id) * FROM subscriber_edits ORDER BY edit_id),
moments AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, edited_at ORDER BY edit_id DESC) AS r FROM edits
  ) WHERE r = 1
),
timed AS (SELECT *, lead(edited_at) OVER (PARTITION BY id ORDER BY edited_at) AS nxt FROM moments),
firsts AS (SELECT id, min(edited_at) AS f FROM edits GROUP BY id),
versions AS (
  SELECT s.id, s.name, s.email, s.quota, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS valid_from,
         coalesce(f.f, TIMESTAMPTZ 'infinity') AS valid_to
  FROM subscribers s LEFT JOIN firsts f ON s.id = f.id
  UNION ALL
  SELECT id, name, email, quota, edited_at, coalesce(nxt, TIMESTAMPTZ 'infinity')
  FROM timed WHERE op IN ('insert', 'update')
)"""

USERS_OVER_QUOTA_AS_OF_SQL = (
    "WITH"
    + _VERSIONS
    + """
SELECT a.id, v.email, time_bucket(INTERVAL 1 HOUR, a."timestamp") AS date, v.quota,
       CAST(sum(a.bytes) AS BIGINT) AS sum_user_bytes
FROM usage_archive a JOIN versions v
  ON a.id = v.id AND v.valid_from <= time_bucket(INTERVAL 1 HOUR, a."timestamp")
 AND time_bucket(INTERVAL 1 HOUR, a."timestamp") < v.valid_to
WHERE a."timestamp" IS NOT NULL
GROUP BY a.id, v.email, v.quota, date
HAVING v.quota < sum(a.bytes)"""
)

SHARED_EMAIL_GROUPS_SQL = r"""
WITH rows AS (
  SELECT id, email, lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS norm
  FROM subscribers WHERE id IS NOT NULL AND email IS NOT NULL
)
SELECT norm AS email, count(DISTINCT id) AS ids, count(DISTINCT email) AS variants
FROM rows WHERE norm <> '' GROUP BY norm HAVING count(DISTINCT id) >= 2"""

SUBSCRIBER_QUALITY_REPORT_SQL = r"""
WITH per_row AS (SELECT id, name, email, quota, count(*) AS n FROM subscribers GROUP BY ALL),
per_id AS (
  SELECT id, count(*) AS n, count(DISTINCT (name, email, quota)) AS versions
  FROM subscribers WHERE id IS NOT NULL GROUP BY id
)
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM per_id) AS distinct_ids,
       (SELECT count(*) FROM per_id WHERE n > 1) AS repeated_ids,
       (SELECT count(*) FROM per_id WHERE versions > 1) AS conflicting_ids,
       (SELECT CAST(sum(n - 1) AS BIGINT) FROM per_row) AS identical_repeats,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE quota IS NULL) AS null_quota,
       count(*) FILTER (WHERE name IS NULL) AS null_name,
       count(*) FILTER (WHERE quota = 0) AS zero_quota,
       count(*) FILTER (WHERE regexp_matches(email, '^[\s\p{Z}]|[\s\p{Z}]$')) AS untrimmed_email,
       count(*) FILTER (WHERE name <> nfc_normalize(name)) AS non_nfc_name
FROM subscribers"""


def _enrich_as_of_ingest() -> str:
    from cellmeter.plans.decoding_sql import DECODED

    return (
        "WITH"
        + DECODED
        + ","
        + _VERSIONS
        + """
SELECT d.kafka_partition, d.kafka_offset, d.bytes, d."timestamp", d.app, d.id, d.antenna_id,
       v.name, v.email, v.quota
FROM decoded d JOIN versions v
  ON d.id = v.id AND v.valid_from <= d.ingest_ts AND d.ingest_ts < v.valid_to"""
    )


ENRICH_AS_OF_INGEST_SQL = _enrich_as_of_ingest()
