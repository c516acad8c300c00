"""Cluster instances by their hour-of-day usage profiles.

Instances with flat profiles are candidates for reservations, and those with office-hours profiles for nightly
shutdown. This is k-means with two additions for recurring reports: results are independent of partitioning,
and multiple restarts are used because a single run often converges to a poor local optimum.
All restarts run together over all profiles, and only per-cluster results are collected to the driver.
"""

import json
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.files import materialize, materialize_with_metrics
from costloom.functions.usage import is_instance_hour
from costloom.settings import shuffle_partitions
from costloom.sources.inputs import Inputs
from costloom.sources.stored import storage_root, store_table

HOURS_PER_DAY = 24

_NUM_RESTARTS = 32


def build_hourly_profiles(
    bill_df: DataFrame, min_lines: int = HOURS_PER_DAY
) -> DataFrame:
    """Compute `profile`, the share of line items per hour of day, for instances with at least `min_lines` of them."""
    lines_df = bill_df.where(
        is_instance_hour() & F.isnotnull("resource_id")
    ).withColumn("hour", F.hour("usage_start"))
    counts_df = lines_df.groupBy("resource_id").agg(
        F.count("hour").alias("line_count"),
        F.array(
            *[F.count_if(F.col("hour") == hour) for hour in range(HOURS_PER_DAY)]
        ).alias("counts"),
    )
    profile = F.transform(
        "counts", lambda hourly_count: hourly_count / F.col("line_count")
    )
    eligible_df = counts_df.where(F.col("line_count") >= min_lines)
    return eligible_df.select("resource_id", "line_count", profile.alias("profile"))


def fit_centroids(
    profiles_df: DataFrame, n_clusters: int, tolerance: float = 0.005
) -> np.ndarray:
    """Return the lowest-inertia restart's centroids. Each runs until its relative improvement is within `tolerance`."""
    distinct_df = profiles_df.groupBy("profile").agg(F.count("*").alias("weight"))
    n_partitions = shuffle_partitions(profiles_df.sparkSession)
    distinct_df, n_profiles = materialize_with_metrics(
        distinct_df.repartition(n_partitions), F.count("*")
    )
    if not n_profiles:
        return np.empty((0, HOURS_PER_DAY))
    centroids = _init_centroids(distinct_df, min(n_clusters, n_profiles))
    inertias = np.zeros(_NUM_RESTARTS)
    active_restarts = list(range(_NUM_RESTARTS))
    while active_restarts:
        improvements, inertias[active_restarts] = np.zeros(_NUM_RESTARTS), 0
        for row in sorted(
            compute_cluster_stats(
                _replicate_per_restart(distinct_df, active_restarts), centroids
            ).collect()
        ):
            improvements[row.start] += (
                row.size
                * ((row.mean_profile - centroids[row.start, row.cluster_no]) ** 2).sum()
            )
            inertias[row.start] += row.spread
            centroids[row.start, row.cluster_no] = row.mean_profile
        active_restarts = np.flatnonzero(
            improvements > tolerance * inertias + 1e-12
        ).tolist()
    return centroids[inertias.argmin()]


def assign_clusters(profiles_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's `cluster_no` and squared distance `to_centre`, for each row's restart (`start`)."""
    centroids_col = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    distances_df = profiles_df.withColumn(
        "distances", F.transform(centroids_col[F.col("start")], _squared_distance)
    )
    min_distance = F.array_min("distances")
    cluster_no = (F.array_position("distances", min_distance) - 1).cast("int")
    return distances_df.withColumns(
        {"cluster_no": cluster_no, "to_centre": min_distance}
    ).drop("distances")


def compute_cluster_stats(profiles_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Compute the weighted `size`, `mean_profile` and inertia (`spread`) of each non-empty cluster per restart."""

    def exact_weighted_sum(expr: str) -> str:
        return f"double(sum(cast({expr} * weight AS decimal(27,15))))"

    means_sql = ", ".join(
        f"{exact_weighted_sum(f'profile[{hour}]')} / sum(weight)"
        for hour in range(HOURS_PER_DAY)
    )
    cluster_groups = assign_clusters(profiles_df, centroids).groupBy(
        "start", "cluster_no"
    )
    return cluster_groups.agg(
        F.sum("weight").alias("size"),
        F.expr(f"array({means_sql})").alias("mean_profile"),
        F.expr(exact_weighted_sum("to_centre")).alias("spread"),
    )


def _replicate_per_restart(
    profiles_df: DataFrame, restart_ids: Iterable[int]
) -> DataFrame:
    return profiles_df.withColumn("start", F.explode(F.lit(list(restart_ids))))


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with(
        "profile", centre, lambda share, mean: (share - mean) * (share - mean)
    )
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _init_centroids(distinct_df: DataFrame, n_clusters: int) -> np.ndarray:
    """Run k-means++ for all restarts, one pass per centroid. Weighted sampling uses hash-based exponential variates."""
    candidates_df = _replicate_per_restart(distinct_df, range(_NUM_RESTARTS))
    centroids = np.empty((_NUM_RESTARTS, 0, HOURS_PER_DAY))
    for cluster_no in range(n_clusters):
        uniform = (
            F.pmod(F.xxhash64("profile", "start", F.lit(cluster_no)), F.lit(2**52))
            + 0.5
        ) / 2**52
        sampling_key = (
            F.col("weight") * F.coalesce("to_centre", F.lit(1.0)) / -F.log(uniform)
        )
        sampled_df = (
            assign_clusters(candidates_df, centroids)
            .groupBy("start")
            .agg(F.max(F.struct(sampling_key, "profile")))
        )
        centroids = np.concatenate(
            [
                centroids,
                [[sample.profile] for _, sample in sorted(sampled_df.collect())],
            ],
            axis=1,
        )
    return centroids


def cluster_usage_profiles(
    spark: SparkSession, data_dir: str, root: str | None = None, n_clusters: int = 4
) -> DataFrame:
    """Return each instance's usage cluster and squared distance to its mean. Persists the cluster means and sizes."""
    profiles_df = materialize(build_hourly_profiles(Inputs(spark, data_dir).raw_bill()))
    centroids = fit_centroids(profiles_df, n_clusters)[None]
    profiles_df = profiles_df.withColumns({"start": F.lit(0), "weight": F.lit(1)})
    stats_df = store_table(
        compute_cluster_stats(profiles_df, centroids).drop("start"),
        f"{storage_root(spark, root)}/usage_clusters",
    )
    # Safe to broadcast: `stats_df` has one row per cluster.
    assignments_df = assign_clusters(profiles_df, centroids).join(
        F.broadcast(stats_df), "cluster_no"
    )
    distance = _squared_distance(F.col("mean_profile")).alias("squared_distance")
    return assignments_df.select("resource_id", "line_count", "cluster_no", distance)
