"""Cluster grid squares by their hourly demand profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.logic import sum_if
from kerbheat.grid import CITY_GRID, Grid
from kerbheat.learning.kmeans import (
    Cluster,
    assign_centres,
    fill_empty_clusters,
    fit_centres,
)
from kerbheat.operators.cells import count_by_cell
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import run_concurrently

_HOURS = range(24)


def cluster_hourly_profiles(
    events: DataFrame,
    grid: Grid = CITY_GRID,
    k: int = 4,
    min_count: int = 20,
    num_runs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Group squares with at least ``min_count`` events into ``k`` clusters by their share of events in each hour.

    Squares are weighted equally, so clusters reflect the shape of the daily profile rather than its volume. Sparse
    squares have noisy profiles that easily trap k-means in local minima, so the best of ``num_runs`` runs is kept.
    """
    hourly_counts = count_by_cell(events, grid, by=[F.hour("ts").alias("hour")])
    count = F.col("point_count")
    total = F.sum("point_count")
    shares = {
        f"share_{hour}": sum_if(F.col("hour") == hour, count) / total for hour in _HOURS
    }
    squares = hourly_counts.groupBy("x", "y").agg(
        total.alias("point_count"),
        *(share.alias(name) for name, share in shares.items()),
    )
    profiles = materialise(squares.filter(count >= min_count))
    features = list(shares)

    def fit(run_index: int) -> list[Cluster]:
        return fill_empty_clusters(
            profiles, features, fit_centres(profiles, features, k, seed + run_index), k
        )

    clusterings = run_concurrently(events.sparkSession, fit, range(num_runs))
    best_clusters = min(
        clusterings,
        key=lambda clusters: sum(cluster.squared_error for cluster in clusters),
    )
    peak_hour = F.array_position(F.array(features), F.greatest(*features)) - 1
    return assign_centres(
        profiles, features, [cluster.centre for cluster in best_clusters]
    ).select(
        "x",
        "y",
        count,
        peak_hour.alias("peak_hour"),
        F.col("centre").alias("cluster_id"),
    )
