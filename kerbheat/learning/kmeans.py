"""Weighted k-means on Spark MLlib, with reseeding of empty clusters."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centre = tuple[float, ...]

_PARTS_OF_MEAN_ROW = 3


class Cluster(NamedTuple):
    """A cluster centre with the total weight, sum of squared distances and mean of its assigned rows."""

    centre: Centre
    size: int
    squared_error: float
    mean: Centre


def fit_centres(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    max_iter: int = 20,
    weight: str | None = None,
) -> list[Centre]:
    """Fit up to ``k`` cluster centres. ``df`` is scanned several times, so checkpoint it first.

    MLlib ignores weights during initialisation, so high-weight rows are replicated, with the weight split evenly
    between the copies.
    """
    vector = F.array(*features)
    row_weight = F.col(weight) if weight else F.lit(1)
    min_vector, max_vector, mean_weight = df.agg(
        F.min(vector), F.max(vector), F.avg(row_weight)
    ).first()
    if min_vector == max_vector:
        # MLlib fails with fewer than two distinct rows.
        return [tuple(min_vector)] if min_vector else []
    num_copies = F.ceil(row_weight * _PARTS_OF_MEAN_ROW / mean_weight).cast("int")
    train_df = df.select(
        array_to_vector(vector).alias("features"),
        F.explode(F.array_repeat(row_weight / num_copies, num_copies)).alias("weight"),
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="weight").fit(train_df)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def refine_clusters(
    df: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    k: int,
    weight: str | None = None,
    tolerance: float = 1e-3,
) -> list[Cluster]:
    """Run Lloyd's algorithm from ``centres`` until the relative error reduction is at most ``tolerance``.

    Each iteration normally takes one pass over ``df``.
    """
    clusters = fill_empty_clusters(df, features, centres, k, weight)
    while prev_error := sum(cluster.squared_error for cluster in clusters):
        clusters = fill_empty_clusters(
            df, features, [cluster.mean for cluster in clusters], k, weight
        )
        if (
            sum(cluster.squared_error for cluster in clusters)
            >= (1 - tolerance) * prev_error
        ):
            break
    return clusters


def fill_empty_clusters(
    df: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    k: int,
    weight: str | None = None,
) -> list[Cluster]:
    """Return ``k`` non-empty clusters sorted by centre, or one per distinct row if there are fewer than ``k``.

    MLlib may return too few centres, or centres with no assigned rows. These are reseeded one at a time with the
    row farthest from its nearest centre. Usually no reseeding is needed and this takes a single pass.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    weighted_means = [
        F.sum(row_weight * F.col(name)) / F.sum(row_weight) for name in features
    ]
    while centres:
        centres = sorted(centres)
        grouped = assign_centres(df, features, centres).groupBy("centre")
        cluster_stats = grouped.agg(
            F.sum(row_weight),
            F.sum(row_weight * F.col("squared_distance")),
            *weighted_means,
        ).collect()
        clusters = [
            Cluster(centres[index], size, error, tuple(mean))
            for index, size, error, *mean in sorted(cluster_stats)
        ]
        if len(clusters) == k or not any(cluster.squared_error for cluster in clusters):
            return clusters
        farthest_first = assign_centres(df, features, centres).orderBy(
            F.desc("squared_distance"), *features
        )
        centres = [
            *(cluster.centre for cluster in clusters),
            tuple(farthest_first.select(*features).first()),
        ]
    return []


def assign_centres(
    df: DataFrame, features: Sequence[str], centres: Sequence[Centre]
) -> DataFrame:
    """Add the index of the nearest ``centre`` and the ``squared_distance`` to it. Ties go to the lowest index."""
    distances_sql = ", ".join(
        " + ".join(
            f"(`{name}` - {value!r}D) * (`{name}` - {value!r}D)"
            for name, value in zip(features, centre)
        )
        for centre in centres
    )
    min_distance = F.array_min("_distances")
    return df.withColumn(
        "_distances", F.expr(f"array({distances_sql})").cast("array<double>")
    ).select(
        *df.columns,
        (F.array_position("_distances", min_distance) - 1).alias("centre"),
        min_distance.alias("squared_distance"),
    )
