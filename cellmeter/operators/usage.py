"""Usage analytics over the archive: daily, monthly, ranked and quota views.

Aggregations run before any window function, so a window only ever spans an
already-aggregated group (the apps of one user, the antennas of one hour, the
hours of one antenna), whose size is bounded by the number of distinct keys
rather than by traffic volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.calendar import day_of, hour_start
from cellmeter.operators import windowed
from cellmeter.operators.enrich import enrich_archive, known_ids

HOUR_SECONDS = 3600


def timed(archive: DataFrame) -> DataFrame:
    """Archive rows with a known event time."""
    return archive.where(F.col("timestamp").isNotNull())


def known_user_rows(archive: DataFrame, users: DataFrame) -> DataFrame:
    """Archive rows whose id is a subscriber id, each counted once."""
    # Not a semi join, which Spark would move ahead of an aggregation by id, so that it met every event.
    return archive.join(known_ids(users), "id")


def user_hours(archive: DataFrame) -> DataFrame:
    """Events and bytes of each id in each clock hour, which is their ``timestamp``.

    To be joined with subscribers in place of the events: a very active id has no more rows than there are hours.
    """
    return timed(archive).groupBy("id", hour_start(F.col("timestamp")).alias("timestamp")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("bytes").alias("bytes")
    )


def daily_user_bytes(archive: DataFrame, users: DataFrame) -> DataFrame:
    rows = known_user_rows(timed(archive), users)
    return rows.groupBy("id", day_of(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("bytes").alias("bytes")
    )


def over_quota_groups(archive: DataFrame, users: DataFrame) -> DataFrame:
    """users_over_quota groups with their id: id, email, quota, date, sum_user_bytes."""
    # Each listing of a subscriber counts the events once more, so an id's hours need not be added up again after the join.
    listed = users.where(F.col("id").isNotNull()).groupBy("id", "email", "quota").agg(F.count(F.lit(1)).alias("listings"))
    total = (F.col("bytes") * F.col("listings")).alias("sum_user_bytes")
    hours = user_hours(archive).join(listed, "id")
    return windowed.over_quota(hours.select("id", "email", "quota", F.col("timestamp").alias("date"), total))


def monthly_user_usage(archive: DataFrame, users: DataFrame) -> DataFrame:
    hours = known_user_rows(user_hours(archive), users)
    month = F.trunc(day_of(F.col("timestamp")), "month")
    usage = hours.groupBy("id", month.alias("month")).agg(
        F.sum("events").alias("events"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("active_hours")
    )
    over = (
        over_quota_groups(archive, users)
        .select("id", "date")
        .distinct()
        .groupBy("id", F.trunc(day_of(F.col("date")), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("over_quota_hours"))
    )
    joined = usage.join(over, ["id", "month"], "left")
    return joined.select(
        "id", "month", "events", "bytes", "active_hours", F.coalesce("over_quota_hours", F.lit(0)).alias("over_quota_hours")
    )


def daily_antenna_bytes(archive: DataFrame) -> DataFrame:
    return timed(archive).groupBy("antenna_id", day_of(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("id").alias("users"), F.sum("bytes").alias("bytes")
    )


def hourly_active_users(archive: DataFrame, users: DataFrame) -> DataFrame:
    pairs = (
        timed(archive)
        .select(hour_start(F.col("timestamp")).alias("hour"), "id")
        .distinct()
    )
    flagged = pairs.join(known_ids(users).withColumn("_known", F.lit(1)), "id", "left")
    # An hour whose rows all lack an id stays, with no users.
    return flagged.groupBy("hour").agg(
        F.count("id").alias("users"), F.count("_known").alias("known_users")
    )


def antenna_app_share(archive: DataFrame) -> DataFrame:
    rows = timed(archive).where(F.col("antenna_id").isNotNull() & F.col("bytes").isNotNull())
    per_app = rows.groupBy("antenna_id", day_of(F.col("timestamp")).alias("day"), "app").agg(
        F.sum("bytes").alias("bytes")
    )
    total = F.sum("bytes").over(Window.partitionBy("antenna_id", "day"))
    share = F.when(total != 0, F.col("bytes") / total)
    return per_app.select("antenna_id", "day", "app", "bytes", share.alias("share"))


def user_top_apps(archive: DataFrame, users: DataFrame, top: int = 3) -> DataFrame:
    rows = known_user_rows(archive.where(F.col("app").isNotNull() & F.col("bytes").isNotNull()), users)
    per_app = rows.groupBy("id", "app").agg(F.sum("bytes").alias("bytes"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("bytes").desc(), F.col("app").asc()))
    ranked = per_app.withColumn("rank", rank)
    return ranked.where(F.col("rank") <= top).select("id", "rank", "app", "bytes")


def top_antennas_per_hour(archive: DataFrame, top: int = 10) -> DataFrame:
    rows = timed(archive).where(F.col("antenna_id").isNotNull() & F.col("bytes").isNotNull())
    per_hour = rows.groupBy(hour_start(F.col("timestamp")).alias("hour"), "antenna_id").agg(
        F.sum("bytes").alias("bytes")
    )
    rank = F.row_number().over(
        Window.partitionBy("hour").orderBy(F.col("bytes").desc(), F.col("antenna_id").asc())
    )
    ranked = per_hour.withColumn("rank", rank)
    return ranked.where(F.col("rank") <= top).select("hour", "rank", "antenna_id", "bytes")


def antenna_hours(archive: DataFrame) -> DataFrame:
    """Bytes per antenna and clock hour over rows with time, antenna and bytes."""
    rows = timed(archive).where(F.col("antenna_id").isNotNull() & F.col("bytes").isNotNull())
    return rows.groupBy("antenna_id", hour_start(F.col("timestamp")).alias("hour")).agg(
        F.sum("bytes").alias("bytes")
    )


def peak_hour_per_antenna(archive: DataFrame) -> DataFrame:
    hours = antenna_hours(archive).withColumn("day", day_of(F.col("hour")))
    per_day = Window.partitionBy("antenna_id", "day")
    rank = F.row_number().over(per_day.orderBy(F.col("bytes").desc(), F.col("hour").asc()))
    ranked = hours.withColumn("day_bytes", F.sum("bytes").over(per_day)).withColumn("_rank", rank)
    return ranked.where(F.col("_rank") == 1).select(
        "antenna_id", "day", F.col("hour").alias("peak_hour"), "bytes", "day_bytes"
    )


def unknown_user_traffic(archive: DataFrame, users: DataFrame) -> DataFrame:
    rows = timed(archive).join(known_ids(users), "id", "left_anti")
    return rows.groupBy(hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("id").alias("ids"),
        F.sum(F.col("id").isNull().cast("long")).alias("null_ids"),
        F.sum("bytes").alias("bytes"),
    )


def idle_subscribers(archive: DataFrame, users: DataFrame) -> DataFrame:
    listed = users.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("listings"))
    active = archive.select("id").where(F.col("id").isNotNull()).distinct()
    return listed.join(active, "id", "left_anti")


def app_day_over_day(archive: DataFrame) -> DataFrame:
    rows = timed(archive).where(F.col("bytes").isNotNull())
    daily = rows.groupBy("app", day_of(F.col("timestamp")).alias("day")).agg(F.sum("bytes").alias("bytes"))
    prev = daily.select(
        F.col("app").alias("_app"), F.date_add("day", 1).alias("_day"), F.col("bytes").alias("prev_bytes")
    )
    joined = daily.join(prev, daily["app"].eqNullSafe(prev["_app"]) & (daily["day"] == prev["_day"]), "left")
    change = F.when(F.col("prev_bytes") != 0, (F.col("bytes") - F.col("prev_bytes")) / F.col("prev_bytes"))
    return joined.select("app", "day", "bytes", "prev_bytes", change.alias("change"))


def bytes_rollup_antenna_app(archive: DataFrame) -> DataFrame:
    rows = timed(archive).withColumn("day", day_of(F.col("timestamp")))
    agg = rows.rollup("day", "antenna_id", "app").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return agg.where(F.col("_gid").isin(0, 1, 3)).select(
        "day", level.cast("int").alias("level"), "antenna_id", "app", "bytes", "events"
    )


def over_quota_hours_per_user(archive: DataFrame, users: DataFrame) -> DataFrame:
    groups = over_quota_groups(archive, users)
    return groups.groupBy("id", day_of(F.col("date")).alias("day")).agg(
        F.count_distinct("date").alias("over_hours"),
        F.max(F.col("sum_user_bytes") - F.col("quota")).alias("max_excess"),
    )


def over_quota_streaks(archive: DataFrame, users: DataFrame) -> DataFrame:
    hours = over_quota_groups(archive, users).select("id", F.col("date").alias("hour")).distinct()
    index = (F.unix_seconds("hour") / HOUR_SECONDS).cast("long")
    seq = F.row_number().over(Window.partitionBy("id").orderBy("hour"))
    islands = hours.withColumn("_island", index - seq)
    return islands.groupBy("id", "_island").agg(
        F.min("hour").alias("start"),
        (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("end"),
        F.count(F.lit(1)).alias("hours"),
    ).drop("_island")


def first_quota_breach_per_day(archive: DataFrame, users: DataFrame) -> DataFrame:
    """Per id and day, the first event time at which a subscriber-hour's running bytes passed its quota.

    Running sums are exact (bytes may be negative, so a sum can pass the quota
    inside a minute and fall back) but no window spans a whole subscriber-hour:
    minute totals give each minute's starting sum, and the running sum is then
    taken over the events of one minute only. A hot subscriber therefore never
    puts an hour of its traffic into one sort.
    """
    rows = enrich_archive(archive, users).where(
        F.col("timestamp").isNotNull() & F.col("bytes").isNotNull() & F.col("quota").isNotNull()
    )
    group = ["id", "email", "quota", "hour"]
    # Rows with equal timestamps are added together before the running sum.
    per_ts = rows.groupBy(
        "id",
        "email",
        "quota",
        hour_start(F.col("timestamp")).alias("hour"),
        F.date_trunc("minute", "timestamp").alias("minute"),
        "timestamp",
    ).agg(F.sum("bytes").alias("bytes"))
    per_minute = per_ts.groupBy(*group, "minute").agg(F.sum("bytes").alias("_minute_bytes"))
    before = Window.partitionBy(*group).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_minute.select(
        *group, "minute", F.coalesce(F.sum("_minute_bytes").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(*group, "minute").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # email may be NULL, so the columns are matched NULL-safely.
    s_ = starts.select(*[F.col(c).alias(f"_s_{c}") for c in (*group, "minute")], "_start")
    cond = [per_ts[c].eqNullSafe(s_[f"_s_{c}"]) for c in (*group, "minute")]
    joined = per_ts.join(s_, cond).drop(*[f"_s_{c}" for c in (*group, "minute")])
    running = joined.withColumn("running_bytes", F.col("_start") + F.sum("bytes").over(within))
    breaches = running.where(F.col("running_bytes") > F.col("quota"))
    first = breaches.groupBy(*group).agg(F.min(F.struct("timestamp", "running_bytes")).alias("_b"))
    per_day = first.groupBy("id", day_of(F.col("hour")).alias("day")).agg(F.min("_b").alias("_b"))
    return per_day.select(
        "id", "day", F.col("_b.timestamp").alias("first_breach"), F.col("_b.running_bytes").alias("running_bytes")
    )


def quota_utilization_buckets(archive: DataFrame, users: DataFrame) -> DataFrame:
    totals = windowed.user_hour_totals(enrich_archive(archive, users)).where(
        F.col("quota").isNotNull() & (F.col("quota") != 0) & F.col("sum_user_bytes").isNotNull()
    )
    u = F.col("sum_user_bytes") / F.col("quota")
    bucket = F.when(u < 0.5, "<0.5").when(u <= 1, "0.5-1").when(u <= 2, "1-2").otherwise(">2")
    return totals.groupBy(day_of(F.col("date")).alias("day"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("groups")
    )


def user_cumulative_daily_bytes(archive: DataFrame, users: DataFrame) -> DataFrame:
    hours = user_hours(archive.where(F.col("bytes").isNotNull()))
    hourly = known_user_rows(hours, users).withColumnRenamed("timestamp", "hour")
    day_so_far = Window.partitionBy("id", day_of(F.col("hour"))).orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hourly.select("id", "hour", "bytes", F.sum("bytes").over(day_so_far).alias("day_to_date"))


def antenna_traffic_anomalies(archive: DataFrame, history: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Antenna-hours above the trailing ``history``-hour mean by more than ``sigmas`` deviations.

    The hourly series of each antenna runs from its first to its last active
    hour, with 0 for silent hours in between. Of a long silence, only the ``history`` hours at either end are built: those in
    between have nothing but silence before them.
    """
    one, reach = F.expr("INTERVAL 1 HOUR"), F.expr(f"INTERVAL {history} HOURS")
    following = F.lead("hour").over(Window.partitionBy("antenna_id").orderBy("hour"))
    hours = antenna_hours(archive).withColumn("_next", following)
    after = F.least(F.col("hour") + reach, F.col("_next") - one)
    resumes = F.greatest(F.col("_next") - reach, after + one)
    silent = F.when(F.col("_next") > F.col("hour") + one, F.sequence(F.col("hour") + one, after, one))
    before_next = F.when(resumes < F.col("_next"), F.sequence(resumes, F.col("_next") - one, one))
    point = lambda judged: lambda hour: F.struct(hour.alias("hour"), F.lit(0).cast("long").alias("bytes"), F.lit(judged).alias("_judged"))
    none = F.array().cast("array<struct<hour: timestamp, bytes: bigint, _judged: boolean>>")
    points = F.concat(
        F.array(F.struct("hour", F.col("bytes").cast("long").alias("bytes"), F.lit(True).alias("_judged"))),
        F.coalesce(F.transform(silent, point(True)), none),
        F.coalesce(F.transform(before_next, point(False)), none),
    )
    series = hours.select("antenna_id", F.inline(points))
    before = Window.partitionBy("antenna_id").orderBy("hour").rowsBetween(-history, -1)
    stats = series.select(
        "antenna_id",
        "hour",
        "bytes",
        F.avg("bytes").over(before).alias("mean"),
        F.stddev_pop("bytes").over(before).alias("stddev"),
        F.count(F.lit(1)).over(before).alias("_n"),
        "_judged",
    )
    return stats.where(
        F.col("_judged") & (F.col("_n") == history) & (F.col("bytes") > F.col("mean") + sigmas * F.col("stddev"))
    ).drop("_n", "_judged")
