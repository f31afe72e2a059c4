"""Groups of subscribers with like habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.operators.enrich import known_ids

#: Hours of the day that count as one part of it.
PART_HOURS = 3
#: Rows are dealt over this many partitions by id, because the clustering's random choices depend on where a row lies.
PARTITIONS = 64


def usage_profiles(archive: DataFrame, users: DataFrame, apps: int = 20) -> DataFrame:
    """(id, events, profile): the square roots of each subscriber's shares of events by application and by part of the day.

    Between such roots, the Euclidean distance compares shares fairly, however large they are. The ``apps`` applications with the most subscribers
    count, in lower case and without outer spaces; all others are one. Working days and weekends have parts of their own.
    """
    app = F.coalesce(F.lower(F.trim("app")), F.lit(""))
    part = F.floor(F.hour("timestamp") / PART_HOURS) + F.when(F.dayofweek("timestamp").isin(1, 7), 24 // PART_HOURS).otherwise(0)
    events = archive.where("timestamp is not null").join(known_ids(users), "id", "left_semi")
    counts = events.groupBy("id", app.alias("app"), part.alias("part")).agg(F.count("*").alias("n"))
    by_use = counts.groupBy("app").agg(F.count_distinct("id").alias("users")).orderBy(F.desc("users"), "app")
    known = [r.app for r in by_use.limit(apps).collect()]
    total = F.sum("n")
    share = lambda inside: F.sqrt(F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)) / total)
    shares = [share(F.col("app") == a) for a in known] + [share(~F.col("app").isin(known))]
    shares += [share(F.col("part") == p) for p in range(2 * 24 // PART_HOURS)]
    return counts.groupBy("id").agg(total.alias("events"), F.array(*shares).alias("profile"))


def user_usage_clusters(archive: DataFrame, users: DataFrame, clusters: int = 6, seed: int = 1) -> DataFrame:
    """(id, cluster, events, profile) for every subscriber with traffic; cluster 0 has the most subscribers.

    The same rows and seed give the same clusters, in whatever order the rows are stored.
    """
    profiles = usage_profiles(archive, users).repartition(PARTITIONS, "id").sortWithinPartitions("id")
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        return profiles.select("id", F.lit(0).alias("cluster"), "events", "profile")
    found = KMeans(k=clusters, seed=seed, maxIter=50, predictionCol="found").fit(profiles).transform(profiles)
    # One row for each cluster.
    sizes = found.groupBy("found").agg(F.count("*").alias("size"), F.min("id").alias("first"))
    order = sizes.select("found", (F.row_number().over(Window.orderBy(F.desc("size"), "first")) - 1).alias("cluster"))
    return found.join(F.broadcast(order), "found").select("id", "cluster", "events", "profile")
