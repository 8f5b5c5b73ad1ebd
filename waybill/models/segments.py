"""Cluster drivers by workload, pace and fuel consumption, for coaching."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import stable_ratio, safe_divide
from waybill.session import checkpoint
from waybill.sources import files

PROFILE_FEATURES = ("trips", "pace", "liters_per_100_km")
_MODEL_FILE = "clusters.json"


def driver_profiles(
    drivers: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute each driver's ``PROFILE_FEATURES`` from trips with valid timestamps, fuel and route data."""
    total_seconds = F.sum(
        clock.exact_seconds_between("departure_datetime", "arrival_datetime")
    )
    return (
        trips.filter(
            "arrival_datetime > departure_datetime AND fuel_consumed_liters > 0"
        )
        .join(
            routes.filter("distance_km > 0 AND estimated_duration_hours > 0"),
            "route_id",
        )
        .groupBy("driver_id")
        .agg(
            F.expr("count(*) AS trips"),
            safe_divide(total_seconds, F.sum("estimated_duration_hours") * 3600).alias(
                "pace"
            ),
            (
                stable_ratio(F.sum("fuel_consumed_liters"), F.sum("distance_km")) * 100
            ).alias("liters_per_100_km"),
        )
        .join(drivers.select("driver_id"), "driver_id")
    )


def _standardize_features(scaling: dict[str, dict[str, float]]) -> list[Column]:
    """Return each feature's z-score, or 0 for a feature with zero variance."""
    return [
        (
            (F.col(feature) - stats["mean"]) / stats["deviation"]
            if stats["deviation"]
            else F.lit(0.0)
        )
        for feature, stats in scaling.items()
    ]


def train_clusters(
    profiles: DataFrame, folder: str, num_clusters: int = 4, seed: int = 42
) -> None:
    """Fit k-means on the standardised profiles, and save the scaling parameters and centroids."""
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({c}) AS mean, stddev_pop({c}) AS deviation) AS {c}"
            for c in PROFILE_FEATURES
        )
    )
    scaling = feature_stats.first().asDict(recursive=True)
    centroids = [[0.0] * len(PROFILE_FEATURES)]
    if any(stats["deviation"] for stats in scaling.values()):
        features = profiles.select(
            array_to_vector(F.array(*_standardize_features(scaling))).alias("features")
        )
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=2e-3).fit(features)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    files.write_json(
        profiles.sparkSession,
        f"{folder}/{_MODEL_FILE}",
        {"scaling": scaling, "centres": centroids},
    )


def assign_clusters(profiles: DataFrame, folder: str) -> DataFrame:
    """Add ``cluster``, the index of the nearest saved centroid."""
    model = files.read_json(profiles.sparkSession, f"{folder}/{_MODEL_FILE}")
    features = _standardize_features(model["scaling"])
    candidates = [
        F.struct(
            sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True)),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(model["centres"])
    ]
    return profiles.withColumn("cluster", F.array_min(F.array(*candidates))["cluster"])


def driver_clusters(
    drivers: DataFrame, trips: DataFrame, routes: DataFrame, folder: str
) -> DataFrame:
    """Train a clustering model, save it in ``folder``, and return each driver's profile and cluster."""
    profiles = checkpoint(driver_profiles(drivers, trips, routes))
    train_clusters(profiles, folder)
    return assign_clusters(profiles, folder)
