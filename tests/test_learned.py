"""Learned queries are held against simple rules on days that they have not seen."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cellmeter.operators.breaches import quota_breach_prediction
from cellmeter.operators.clusters import user_usage_clusters
from cellmeter.plans import learned
from cellmeter.sources import tables
from tests.conftest import DATA_ROOT

LARGE = f"{DATA_ROOT}/sf0.1"


@pytest.mark.parametrize("day", [dt.date(2026, 2, 27), dt.date(2026, 3, 1)])
def test_forecast_beats_the_same_hour_of_yesterday(spark, day):
    found = learned.antenna_traffic_forecast(spark, LARGE, day)
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    real = tables.history(spark, LARGE).groupBy("antenna_id", hour).agg(F.sum("bytes").alias("real"))
    yesterday = real.selectExpr("antenna_id", "hour + interval 1 day as hour", "real as yesterday")
    both = found.join(real, ["antenna_id", "hour"], "left").join(yesterday, ["antenna_id", "hour"], "left").fillna(0)
    rows, error, simple = both.selectExpr("count(*)", "sum(abs(bytes - real))", "sum(abs(yesterday - real))").first()
    antennas = found.select("antenna_id").distinct().count()
    assert rows == 24 * antennas > 0
    assert error < 0.9 * simple


def test_an_antenna_with_a_daily_pattern(spark):
    """Made-up traffic: 100 bytes at noon on working days and 10 on weekends, and one event far in the future."""
    rows = spark.range(28).selectExpr("timestamp'2026-02-02 12:00:00' + make_interval(0, 0, 0, cast(id as int)) as timestamp")
    rows = rows.selectExpr("timestamp", "if(dayofweek(timestamp) in (1, 7), 10L, 100L) as bytes", "'n' as antenna_id")
    rows = rows.union(spark.sql("select timestamp_seconds(1515000000000L), 5L, 'far'"))
    from cellmeter.operators.forecast import antenna_traffic_forecast

    found = {r.hour.hour: r.bytes for r in antenna_traffic_forecast(rows, dt.date(2026, 3, 2)).collect()}
    assert len(found) == 24 and found.pop(12) == pytest.approx(100, rel=0.2) and max(found.values()) < 10
    assert antenna_traffic_forecast(rows.limit(0), dt.date(2026, 3, 2)).count() == 0


def average_precision(rows, score):
    hits, total = 0, 0.0
    for place, row in enumerate(sorted(rows, key=score, reverse=True), 1):
        if row.breached:
            hits += 1
            total += hits / place
    return total / hits


def test_breach_prediction_beats_the_share_of_quota_used(spark):
    rows = learned.quota_breach_prediction(spark, LARGE).collect()
    assert min(r.hour for r in rows) >= dt.datetime(2026, 2, 23)
    assert all(r.early_bytes <= r.quota and 0 <= r.probability <= 1 for r in rows)
    simple = average_precision(rows, lambda r: r.early_bytes / max(r.quota, 1))
    assert average_precision(rows, lambda r: r.probability) > 1.2 * simple
    guessed = sum((r.probability >= 0.5) == r.breached for r in rows)
    assert guessed > sum(not r.breached for r in rows) and guessed > sum((3 * r.early_bytes > r.quota) == r.breached for r in rows)


def test_no_predictions_without_earlier_hours(spark):
    assert learned.quota_breach_prediction(spark, LARGE, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).count() == 0


def test_breaches_are_predicted_in_a_session_with_an_observed_query(spark):
    """Made-up traffic: an event in each hour of four days, and every third hour goes on beyond the quota."""
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    hours = spark.range(96).selectExpr("id as n", "timestamp'2026-02-02 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int)) as hour")
    events = hours.selectExpr("'a' as id", "hour + interval 5 minutes as timestamp", "if(n % 3 = 0, 50L, 10L) as bytes")
    events = events.union(hours.where("n % 3 = 0").selectExpr("'a'", "hour + interval 40 minutes", "60L"))
    users = spark.sql("select 'a' as id, 100L as quota")
    rows = quota_breach_prediction(events, users, dt.datetime(2026, 2, 5, tzinfo=dt.timezone.utc)).collect()
    assert len(rows) == 24 and all((r.probability > 0.5) == r.breached == (r.hour.hour % 3 == 0) for r in rows)


def test_clusters_are_distinct_and_stable(spark):
    found = learned.user_usage_clusters(spark, LARGE).cache()
    events, users = tables.history(spark, LARGE), tables.subscribers(spark, LARGE)
    again = user_usage_clusters(events.repartition(5), users).select("id", "cluster")
    assert found.select("id", "cluster").exceptAll(again).count() == 0
    features = found.withColumn("features", array_to_vector("profile"))
    assert ClusteringEvaluator(predictionCol="cluster").evaluate(features) > 0.5
    sizes = [r["count"] for r in found.groupBy("cluster").count().orderBy("cluster").collect()]
    assert len(sizes) == 6 and sizes == sorted(sizes, reverse=True)
    assert user_usage_clusters(events.limit(0), users).count() == 0
