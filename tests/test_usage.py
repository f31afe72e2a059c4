import re

import pytest

from cellmeter.operators import usage as operators
from cellmeter.operators.mobility import antenna_handovers
from cellmeter.operators.usage import antenna_traffic_anomalies
from cellmeter.plans import usage, usage_sql
from tests.oracle import assert_same, duckdb_for

NAMES = [
    "daily_user_bytes", "monthly_user_usage", "daily_antenna_bytes", "hourly_active_users",
    "antenna_app_share", "user_top_apps", "top_antennas_per_hour", "peak_hour_per_antenna",
    "unknown_user_traffic", "idle_subscribers", "app_day_over_day", "bytes_rollup_antenna_app",
    "over_quota_hours_per_user", "over_quota_streaks", "first_quota_breach_per_day",
    "quota_utilization_buckets", "user_cumulative_daily_bytes", "antenna_traffic_anomalies", "antenna_handovers",
]


@pytest.mark.parametrize("name", NAMES)
def test_usage_matches_reference_sql(spark, odd, name):
    query = getattr(usage, name)
    sql = getattr(usage_sql, name.upper() + "_SQL")
    assert assert_same(query(spark, odd), duckdb_for(odd), sql) > 0


def test_a_far_future_event_adds_no_hours_in_between(spark):
    """Made-up traffic: a burst after a silent day, and one event in the year 50,000."""
    hours = spark.range(60).selectExpr("timestamp'2026-03-02 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int)) as timestamp", "if(id = 50, 900L, 1L) as bytes", "id")
    future = spark.sql("select timestamp_seconds(1515000000000L) as timestamp, 5L as bytes, 0L as id")
    rows = hours.where("id < 25 or id = 50").union(future).selectExpr("bytes", "timestamp", "'A' as app", "'u' as id", "'n' as antenna_id")
    found = antenna_traffic_anomalies(rows).selectExpr("bytes", "mean", "stddev").collect()
    assert sorted(tuple(r) for r in found) == [(5, 0.0, 0.0), (900, 0.0, 0.0)]


def test_handovers_across_time_ranges(spark):
    """Made-up moves of one subscriber: exactly an hour apart, a second more, and two antennas at one moment."""
    at = ["10:00:00", "11:00:00", "12:00:01", "12:00:01", "12:05:00"]
    rows = [(f"2026-03-02 {time}", antenna) for time, antenna in zip(at, "abcdd")] + [("2026-03-02 10:00:00", "a"), (None, "z")]
    events = spark.createDataFrame(rows, "time string, antenna_id string").selectExpr("cast(time as timestamp) as timestamp", "antenna_id", "'u' as id")
    found = antenna_handovers(events).collect()
    assert sorted(tuple(r) for r in found) == [("a", "b", 1, 1), ("c", "d", 1, 1)]


@pytest.mark.parametrize("name", ["user_cumulative_daily_bytes", "monthly_user_usage", "over_quota_hours_per_user"])
def test_a_very_active_subscriber_is_added_up_before_it_is_joined(spark, name):
    """Made-up traffic of two ids, one of them a subscriber: 5,000 events in two hours."""
    events = spark.range(5000).selectExpr("1L as bytes", "timestamp_seconds(id + 1772409600) as timestamp", "string(id % 2) as id")
    users = spark.createDataFrame([("1", "n", "e", 5)], "id string, name string, email string, quota long")
    found = getattr(operators, name)(events, users)
    assert found.count() > 0
    steps = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if re.search("Join|Aggregate|Range", line)]
    above = [steps[i - 1] for i, line in enumerate(steps) if "Range" in line]
    assert above and all("Aggregate" in line for line in above)


def test_hours_over_quota_are_grouped_only_before_the_join(spark):
    """Made-up traffic of 30 bytes in one hour, and subscribers of whom one is listed twice and one has two quotas."""
    events = spark.range(90).selectExpr("1L as bytes", "timestamp_seconds(id + 1772409600) as timestamp", "string(id % 3) as id")
    listings = [("0", "n", "e", 40), ("0", "m", "e", 40), ("1", "n", None, 29), ("1", "n", None, 30), ("2", "n", "f", None), (None, "n", "g", 1)]
    found = operators.over_quota_groups(events, spark.createDataFrame(listings, "id string, name string, email string, quota long"))
    assert sorted((r.id, r.email, r.quota, r.sum_user_bytes) for r in found.collect()) == [("0", "e", 40, 60), ("1", None, 29, 30)]
    steps = re.findall("Join|Aggregate", found._jdf.queryExecution().optimizedPlan().toString())
    assert steps[0] == "Join"
