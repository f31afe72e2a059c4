"""Approximate queries checked against exact answers within their stated error."""

from pyspark.sql import functions as F

from cellmeter.operators import usage
from cellmeter.plans import approx
from cellmeter.sources import tables


def test_hourly_active_users_within_five_percent(spark, sf_mid):
    est = approx.hourly_active_users_approx(spark, sf_mid)
    exact = usage.hourly_active_users(tables.archive(spark, sf_mid), tables.subscribers(spark, sf_mid))
    rows = est.join(exact, "hour", "full_outer").collect()
    assert rows
    for r in rows:
        assert abs(r["users_estimate"] - r["users"]) <= 0.05 * r["users"]


def test_quantiles_are_present_values_within_rank_error(spark, sf_mid):
    q = approx.app_bytes_quantiles_approx(spark, sf_mid)
    rows = tables.archive(spark, sf_mid).where(F.col("timestamp").isNotNull() & F.col("bytes").isNotNull())
    rows = rows.select("app", F.to_date("timestamp").alias("day"), "bytes")
    joined = rows.join(q, [rows["app"].eqNullSafe(q["app"]), rows["day"] == q["day"]]).groupBy(
        q["app"], q["day"], "events", "p50", "p95"
    ).agg(
        F.sum((F.col("bytes") < F.col("p50")).cast("long")).alias("below50"),
        F.sum((F.col("bytes") <= F.col("p50")).cast("long")).alias("upto50"),
        F.sum((F.col("bytes") < F.col("p95")).cast("long")).alias("below95"),
        F.sum((F.col("bytes") <= F.col("p95")).cast("long")).alias("upto95"),
        F.sum((F.col("bytes") == F.col("p50")).cast("long")).alias("hit50"),
        F.sum((F.col("bytes") == F.col("p95")).cast("long")).alias("hit95"),
    )
    checked = 0
    for r in joined.collect():
        n = r["events"]
        assert r["hit50"] > 0 and r["hit95"] > 0
        # Some rank of the returned value lies within 1% of n from the target rank.
        assert r["below50"] - 0.01 * n <= 0.5 * n <= r["upto50"] + 0.01 * n
        assert r["below95"] - 0.01 * n <= 0.95 * n <= r["upto95"] + 0.01 * n
        checked += 1
    assert checked == q.count()


def test_heavy_users_meet_share_bounds(spark, sf_mid):
    got = {(r["id"], r["day"]): r["share_estimate"] for r in approx.heavy_users_approx(spark, sf_mid).collect()}
    rows = tables.archive(spark, sf_mid).where(
        F.col("timestamp").isNotNull() & F.col("id").isNotNull() & (F.col("bytes") > 0)
    ).withColumn("day", F.to_date("timestamp"))
    per = rows.groupBy("day", "id").agg(F.sum("bytes").alias("b"))
    tot = per.groupBy("day").agg(F.sum("b").alias("t"))
    exact = {(r["id"], r["day"]): r["b"] / r["t"] for r in per.join(tot, "day").collect()}
    for key, share in exact.items():
        if share >= 0.01:
            assert key in got and abs(got[key] - share) <= 0.002
    for key, est in got.items():
        assert exact[key] >= 0.005
