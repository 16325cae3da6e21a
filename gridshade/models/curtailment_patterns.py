"""Cluster stations that are curtailed on the same days, which suggests a shared grid bottleneck."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.clock import RunClock, calendar
from gridshade.functions.values import array_sum, collect_ordered_list
from gridshade.operators.scope import is_curtailed, log_window
from gridshade.scratch import materialize

MAX_GROUPS = 8

_SEED = 7
_MAX_ITERATIONS = 100
_TOLERANCE = 0.01


def cluster_stations(
    log: DataFrame, clock: RunClock, max_clusters: int = MAX_GROUPS
) -> DataFrame:
    """Run k-means on each station's pattern: 1 per curtailed date in the approved `log`, else 0.

    `squared_distance` is measured to the exact centroid, recomputed from the final assignments.
    """
    num_days = len(calendar(clock.window_start, clock.today))
    day_offsets = F.collect_set(F.datediff("report_date", F.lit(clock.window_start)))
    pattern = F.transform(
        F.sequence(F.lit(0), F.lit(num_days - 1)),
        lambda offset: F.array_contains("places", offset).cast("double"),
    )
    stations = materialize(
        log_window(log, clock)
        .where(is_curtailed())
        .groupBy("station_code")
        .agg(day_offsets.alias("places"))
        .select(
            "station_code",
            F.array_size("places").cast("bigint").alias("curtailed_dates"),
            pattern.alias("pattern"),
        ),
        "patterns",
    )
    assignments = _assign_clusters(stations, max_clusters)
    centroids = (
        assignments.select(
            "cluster_id", F.posexplode("pattern").alias("place", "is_curtailed")
        )
        .groupBy("cluster_id", "place")
        .agg(F.avg("is_curtailed").alias("share"))
        .groupBy("cluster_id")
        .agg(collect_ordered_list("share", by="place").alias("mean"))
    )
    squared_diffs = F.zip_with(
        "pattern", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    squared_distance = array_sum(squared_diffs)
    # Safe to broadcast: there are at most `max_clusters` centroids.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "station_code",
        "curtailed_dates",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def _assign_clusters(stations: DataFrame, max_clusters: int) -> DataFrame:
    if max_clusters < 2 or stations.isEmpty():
        return stations.withColumn("cluster_id", F.lit(0))
    vectors = stations.withColumn("features", array_to_vector("pattern"))
    k_means = KMeans(
        k=max_clusters, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    return (
        k_means.fit(vectors)
        .setPredictionCol("cluster_id")
        .transform(vectors)
        .drop("features")
    )
