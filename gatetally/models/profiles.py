"""Cluster stations by their time-of-day entry profiles on weekdays and weekends."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    get,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from gatetally.functions.clock import (
    AUDIT_INTERVAL,
    DAY,
    audit_block,
    is_weekend,
    start_of_day,
)
from gatetally.models.training import repartition_deterministically
from gatetally.operators.ridership import get_device_station_ids, aggregate_by_device
from gatetally.scratch import materialize
from gatetally.session import run_concurrently

_BLOCKS_PER_DAY = DAY // AUDIT_INTERVAL
_PROFILE_LENGTH = 2 * _BLOCKS_PER_DAY


def build_station_profiles(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each station's share of entries per four-hour block: six weekday blocks, then six weekend blocks."""
    ts = col("ts")
    block = audit_block(ts) + when(
        is_weekend(start_of_day(ts)), _BLOCKS_PER_DAY
    ).otherwise(0)
    entries = [
        F.sum(when(col("block") == i, col("entries")).otherwise(0))
        for i in range(_PROFILE_LENGTH)
    ]
    return (
        aggregate_by_device(counts, block=block)
        .join(get_device_station_ids(devices), "device_id")
        .groupBy("station_id")
        .agg(array(*entries).alias("blocks"), F.sum("entries").alias("total"))
        .where(col("total") > 0)
        .select(
            "station_id",
            transform("blocks", lambda x: x / col("total")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, restarts: int = 4
) -> DataFrame:
    """Add each profile's ``cluster_no`` and its distance to the cluster centroid.

    Runs k-means concurrently with several seeds and keeps the model with the lowest training cost.
    """
    profiles = materialize(profiles)
    station_count, profiles_differ = profiles.agg(
        count("*"), F.min("profile") != F.max("profile")
    ).first()
    if not profiles_differ:
        return profiles.withColumns({"cluster_no": lit(0), "centre_distance": lit(0.0)})

    points = profiles.withColumn("features", array_to_vector(col("profile")))
    training = repartition_deterministically(points, ["station_id"], station_count)
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, training) for estimator in estimators),
    )
    # Round the cost so that floating-point summation order cannot break ties between equivalent clusterings.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )

    assigned = best_model.transform(points).drop("features")
    centroid = array(*(avg(get("profile", i)) for i in range(_PROFILE_LENGTH)))
    # Small enough to broadcast: one row per cluster.
    centroids = broadcast(assigned.groupBy("cluster_no").agg(centroid.alias("centre")))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return assigned.join(centroids, "cluster_no").select(
        "station_id",
        "profile",
        "cluster_no",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )
