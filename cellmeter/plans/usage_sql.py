"""Reference SQL (DuckDB dialect) for the usage analytics."""

# The archive without its partition columns, so day/hour aliases are unambiguous.
_EVENTS = '(SELECT bytes, "timestamp", app, id, antenna_id FROM usage_archive)'
_HOUR = "time_bucket(INTERVAL 1 HOUR, \"timestamp\")"
_DAY = "CAST(\"timestamp\" AT TIME ZONE 'UTC' AS DATE)"

_KNOWN = f"""
known AS (
  SELECT * FROM {_EVENTS}
  WHERE "timestamp" IS NOT NULL AND id IN (SELECT id FROM subscribers WHERE id IS NOT NULL)
)"""

_OVER = f"""
over AS (
  SELECT a.id, s.email, s.quota, time_bucket(INTERVAL 1 HOUR, a."timestamp") AS hour,
         sum(a.bytes) AS total
  FROM {_EVENTS} a JOIN subscribers s ON a.id = s.id
  WHERE a."timestamp" IS NOT NULL
  GROUP BY a.id, s.email, s.quota, hour
  HAVING s.quota < sum(a.bytes)
)"""

DAILY_USER_BYTES_SQL = f"""WITH{_KNOWN}
SELECT id, {_DAY} AS day, count(*) AS events, CAST(sum(bytes) AS BIGINT) AS bytes
FROM known GROUP BY id, day"""

MONTHLY_USER_USAGE_SQL = f"""WITH{_KNOWN},{_OVER},
over_months AS (
  SELECT id, CAST(date_trunc('month', hour AT TIME ZONE 'UTC') AS DATE) AS month,
         count(DISTINCT hour) AS n
  FROM over GROUP BY id, month
),
usage AS (
  SELECT id, CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS events, CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT {_HOUR}) AS active_hours
  FROM known GROUP BY id, month
)
SELECT u.id, u.month, u.events, u.bytes, u.active_hours, coalesce(o.n, 0) AS over_quota_hours
FROM usage u LEFT JOIN over_months o ON u.id = o.id AND u.month = o.month"""

DAILY_ANTENNA_BYTES_SQL = f"""
SELECT antenna_id, {_DAY} AS day, count(*) AS events, count(DISTINCT id) AS users,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM {_EVENTS} WHERE "timestamp" IS NOT NULL GROUP BY antenna_id, day"""

HOURLY_ACTIVE_USERS_SQL = f"""
SELECT {_HOUR} AS hour, count(DISTINCT id) AS users,
       count(DISTINCT CASE WHEN id IN (SELECT id FROM subscribers WHERE id IS NOT NULL) THEN id END)
         AS known_users
FROM {_EVENTS} WHERE "timestamp" IS NOT NULL GROUP BY hour"""

ANTENNA_APP_SHARE_SQL = f"""
WITH per_app AS (
  SELECT antenna_id, {_DAY} AS day, app, CAST(sum(bytes) AS BIGINT) AS bytes
  FROM {_EVENTS}
  WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL AND bytes IS NOT NULL
  GROUP BY antenna_id, day, app
)
SELECT antenna_id, day, app, bytes,
       CASE WHEN sum(bytes) OVER (PARTITION BY antenna_id, day) <> 0
            THEN bytes / sum(bytes) OVER (PARTITION BY antenna_id, day) END AS share
FROM per_app"""

USER_TOP_APPS_SQL = f"""
WITH per_app AS (
  SELECT id, app, CAST(sum(bytes) AS BIGINT) AS bytes FROM {_EVENTS}
  WHERE app IS NOT NULL AND bytes IS NOT NULL
    AND id IN (SELECT id FROM subscribers WHERE id IS NOT NULL)
  GROUP BY id, app
), ranked AS (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY bytes DESC, app COLLATE "binary" ASC) AS INTEGER)
           AS rank, app, bytes
  FROM per_app
)
SELECT * FROM ranked WHERE rank <= 3"""

TOP_ANTENNAS_PER_HOUR_SQL = f"""
WITH per_hour AS (
  SELECT {_HOUR} AS hour, antenna_id, CAST(sum(bytes) AS BIGINT) AS bytes FROM {_EVENTS}
  WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL AND bytes IS NOT NULL
  GROUP BY hour, antenna_id
), ranked AS (
  SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY bytes DESC, antenna_id ASC) AS INTEGER)
           AS rank, antenna_id, bytes
  FROM per_hour
)
SELECT * FROM ranked WHERE rank <= 10"""

PEAK_HOUR_PER_ANTENNA_SQL = f"""
WITH hours AS (
  SELECT antenna_id, {_HOUR} AS hour, CAST(sum(bytes) AS BIGINT) AS bytes FROM {_EVENTS}
  WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL AND bytes IS NOT NULL
  GROUP BY antenna_id, hour
), ranked AS (
  SELECT antenna_id, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, hour, bytes,
         CAST(sum(bytes) OVER (PARTITION BY antenna_id, CAST(hour AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS day_bytes,
         row_number() OVER (PARTITION BY antenna_id, CAST(hour AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY bytes DESC, hour ASC) AS r
  FROM hours
)
SELECT antenna_id, day, hour AS peak_hour, bytes, day_bytes FROM ranked WHERE r = 1"""

UNKNOWN_USER_TRAFFIC_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS events, count(DISTINCT id) AS ids,
       CAST(sum(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ids,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM {_EVENTS}
WHERE "timestamp" IS NOT NULL
  AND (id IS NULL OR id NOT IN (SELECT id FROM subscribers WHERE id IS NOT NULL))
GROUP BY hour"""

IDLE_SUBSCRIBERS_SQL = f"""
SELECT id, count(*) AS listings FROM subscribers
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM {_EVENTS} WHERE id IS NOT NULL)
GROUP BY id"""

APP_DAY_OVER_DAY_SQL = f"""
WITH daily AS (
  SELECT app, {_DAY} AS day, CAST(sum(bytes) AS BIGINT) AS bytes FROM {_EVENTS}
  WHERE "timestamp" IS NOT NULL AND bytes IS NOT NULL GROUP BY app, day
)
SELECT d.app, d.day, d.bytes, p.bytes AS prev_bytes,
       CASE WHEN p.bytes <> 0 THEN (d.bytes - p.bytes) / p.bytes END AS change
FROM daily d LEFT JOIN daily p ON d.app IS NOT DISTINCT FROM p.app AND p.day = d.day - 1"""

BYTES_ROLLUP_ANTENNA_APP_SQL = f"""
WITH rows AS (SELECT {_DAY} AS day, antenna_id, app, bytes FROM {_EVENTS} WHERE "timestamp" IS NOT NULL)
SELECT day, 2 AS level, antenna_id, app, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS events
FROM rows GROUP BY day, antenna_id, app
UNION ALL
SELECT day, 1, antenna_id, NULL, CAST(sum(bytes) AS BIGINT), count(*) FROM rows GROUP BY day, antenna_id
UNION ALL
SELECT day, 0, NULL, NULL, CAST(sum(bytes) AS BIGINT), count(*) FROM rows GROUP BY day"""

OVER_QUOTA_HOURS_PER_USER_SQL = f"""WITH{_OVER}
SELECT id, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT hour) AS over_hours,
       CAST(max(total - quota) AS BIGINT) AS max_excess
FROM over GROUP BY id, day"""

OVER_QUOTA_STREAKS_SQL = f"""WITH{_OVER},
hours AS (SELECT DISTINCT id, hour FROM over),
islands AS (
  SELECT id, hour, epoch(hour) / 3600 - row_number() OVER (PARTITION BY id ORDER BY hour) AS g FROM hours
)
SELECT id, min(hour) AS start, max(hour) + INTERVAL 1 HOUR AS "end", count(*) AS hours
FROM islands GROUP BY id, g"""

FIRST_QUOTA_BREACH_PER_DAY_SQL = f"""
WITH rows AS (
  SELECT a.id, s.email, s.quota, {_HOUR} AS hour, a."timestamp", sum(a.bytes) AS bytes
  FROM {_EVENTS} a JOIN subscribers s ON a.id = s.id
  WHERE a."timestamp" IS NOT NULL AND a.bytes IS NOT NULL AND s.quota IS NOT NULL
  GROUP BY a.id, s.email, s.quota, hour, a."timestamp"
), running AS (
  SELECT *, sum(bytes) OVER (PARTITION BY id, email, quota, hour ORDER BY "timestamp"
                             ROWS UNBOUNDED PRECEDING) AS run
  FROM rows
), firsts AS (
  SELECT id, email, quota, hour, min("timestamp") AS t FROM running WHERE run > quota
  GROUP BY id, email, quota, hour
), breach AS (
  SELECT f.id, f.hour, f.t, r.run FROM firsts f JOIN running r
    ON f.id = r.id AND f.email IS NOT DISTINCT FROM r.email AND f.quota = r.quota
   AND f.hour = r.hour AND f.t = r."timestamp"
)
SELECT id, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, min(t) AS first_breach,
       CAST(arg_min(run, (t, run)) AS BIGINT) AS running_bytes
FROM breach GROUP BY id, day"""

QUOTA_UTILIZATION_BUCKETS_SQL = f"""
WITH groups AS (
  SELECT a.id, s.email, s.quota, {_HOUR} AS hour, sum(a.bytes) AS total
  FROM {_EVENTS} a JOIN subscribers s ON a.id = s.id
  WHERE a."timestamp" IS NOT NULL
  GROUP BY a.id, s.email, s.quota, hour
)
SELECT CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN total / quota < 0.5 THEN '<0.5' WHEN total / quota <= 1 THEN '0.5-1'
            WHEN total / quota <= 2 THEN '1-2' ELSE '>2' END AS bucket,
       count(*) AS groups
FROM groups WHERE quota IS NOT NULL AND quota <> 0 AND total IS NOT NULL
GROUP BY day, bucket"""

USER_CUMULATIVE_DAILY_BYTES_SQL = f"""WITH{_KNOWN},
hourly AS (SELECT id, {_HOUR} AS hour, CAST(sum(bytes) AS BIGINT) AS bytes FROM known
           WHERE bytes IS NOT NULL GROUP BY id, hour)
SELECT id, hour, bytes,
       CAST(sum(bytes) OVER (PARTITION BY id, CAST(hour AT TIME ZONE 'UTC' AS DATE) ORDER BY hour
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS day_to_date
FROM hourly"""

ANTENNA_TRAFFIC_ANOMALIES_SQL = f"""
WITH hours AS (
  SELECT antenna_id, {_HOUR} AS hour, sum(bytes) AS bytes FROM {_EVENTS}
  WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL AND bytes IS NOT NULL
  GROUP BY antenna_id, hour
), span AS (SELECT antenna_id, min(hour) AS f, max(hour) AS l FROM hours GROUP BY antenna_id),
grid AS (SELECT antenna_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour FROM span),
series AS (
  SELECT g.antenna_id, g.hour, coalesce(h.bytes, 0) AS bytes
  FROM grid g LEFT JOIN hours h ON g.antenna_id = h.antenna_id AND g.hour = h.hour
), stats AS (
  SELECT antenna_id, hour, bytes,
         avg(bytes) OVER w AS mean, stddev_pop(bytes) OVER w AS stddev, count(*) OVER w AS n
  FROM series
  WINDOW w AS (PARTITION BY antenna_id ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT antenna_id, hour, CAST(bytes AS BIGINT) AS bytes, mean, stddev FROM stats
WHERE n = 24 AND bytes > mean + 3 * stddev"""

ANTENNA_HANDOVERS_SQL = """
WITH steps AS (
  SELECT id, antenna_id AS from_antenna, "timestamp" AS moment,
         lead(antenna_id) OVER w AS to_antenna, lead("timestamp") OVER w AS next_at
  FROM (SELECT DISTINCT id, antenna_id, "timestamp" FROM usage_archive
        WHERE id IS NOT NULL AND antenna_id IS NOT NULL AND "timestamp" IS NOT NULL)
  WINDOW w AS (PARTITION BY id ORDER BY "timestamp", antenna_id)
)
SELECT from_antenna, to_antenna, count(*) AS handovers, count(DISTINCT id) AS subscribers
FROM steps WHERE from_antenna <> to_antenna AND next_at <= moment + INTERVAL 1 HOUR
GROUP BY from_antenna, to_antenna"""
