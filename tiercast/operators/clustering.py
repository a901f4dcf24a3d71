"""Cluster series by weekday profile using k-means.

MLlib's k-means samples initial centroids per partition and may return empty clusters. A hierarchy
level must be deterministic and have no empty nodes, so this implementation selects initial
centroids by hash and reinitializes empty clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.arrays import sum_of_squares
from tiercast.functions.numbers import floor_at_zero, sum_where
from tiercast.operators.series import PAIR_KEYS, aggregate_daily
from tiercast.runtime.workspace import checkpoint

DAYS_PER_WEEK = 7
MAX_ITERATIONS = 300
# Profiles are compared at this precision so that summation order never affects tie-breaking.
DECIMALS = 12

Centroids = list[list[float]]


def compute_weekday_profiles(
    panel: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Compute each series' share of positive daily sales by weekday (Monday first); null if none."""
    units_sold = floor_at_zero("y")
    total = F.sum(units_sold)
    shares = [
        F.try_divide(sum_where(F.weekday("ds") == i, units_sold), total)
        for i in range(DAYS_PER_WEEK)
    ]
    profile = F.when(
        total > 0, F.array(*[F.round(share, DECIMALS) for share in shares])
    )
    return aggregate_daily(panel, keys).groupBy(*keys).agg(profile.alias("profile"))


def _centroids_literal(centroids: Centroids) -> Column:
    rows = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in row)})" for row in centroids
    )
    return F.expr(f"CAST(array({rows}) AS array<array<double>>)")


def _squared_distance(centroid: Column) -> Column:
    return sum_of_squares(F.zip_with("profile", centroid, lambda x, y: x - y))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_id``."""

    def to_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(centroid).alias("distance"), index.alias("cluster_id")
        )

    rounded = [[round(share, DECIMALS) for share in centroid] for centroid in centroids]
    return F.array_min(F.transform(_centroids_literal(rounded), to_candidate))


def _run_kmeans(
    points: DataFrame, num_clusters: int, tolerance: float
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm. Return the final assignment's centroids and the resulting means."""
    seeds = (
        points.distinct().orderBy(F.xxhash64("profile"), "profile").limit(num_clusters)
    )
    centroids = [seed.profile for seed in seeds.collect()]
    previous = None
    mean = F.array(*[F.avg(F.col("profile")[i]) for i in range(DAYS_PER_WEEK)]).alias(
        "mean"
    )
    for _ in range(MAX_ITERATIONS):
        is_reassigned = (
            F.col("cluster_id")
            != _nearest_centroid(previous or centroids)["cluster_id"]
        )
        stats = (
            points.withColumn("cluster_id", _nearest_centroid(centroids)["cluster_id"])
            .groupBy("cluster_id")
            .agg(
                mean,
                F.count("*").alias("size"),
                F.count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        num_reassigned = sum(row.moved for row in stats)
        num_points = sum(row.size for row in stats)
        if previous is not None and num_reassigned <= tolerance * num_points:
            return previous, centroids
        means = [row.mean for row in sorted(stats)]
        previous = centroids if len(means) == len(centroids) else None
        while len(means) < len(centroids):
            farthest = F.max(F.struct(_nearest_centroid(means)["distance"], "profile"))
            means.append(points.agg(farthest).first()[0].profile)
        centroids = means
    raise RuntimeError(f"clustering did not settle in {MAX_ITERATIONS} iterations")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, tolerance: float = 0.005
) -> tuple[DataFrame, Centroids]:
    """Return each series' ``cluster_id`` and ``distance`` to its cluster mean, plus the means.

    Iteration stops when the fraction of series closer to another mean is at most ``tolerance``.
    With fewer than ``num_clusters`` distinct profiles, each forms its own cluster. Null profiles
    get a null ``cluster_id`` and ``distance``.
    """
    profiles = checkpoint(profiles)
    has_profile = F.col("profile").isNotNull()
    points = profiles.filter(has_profile).select("profile")
    centroids, means = _run_kmeans(points, num_clusters, tolerance)
    cluster_mean = F.get(_centroids_literal(means), F.col("cluster_id"))
    clustered = (
        profiles.withColumn(
            "cluster_id",
            F.when(has_profile, _nearest_centroid(centroids)["cluster_id"]),
        )
        .withColumn("distance", F.sqrt(_squared_distance(cluster_mean)))
        .drop("profile")
    )
    return clustered, means
