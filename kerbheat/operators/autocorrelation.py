"""Global and local spatial autocorrelation of cell counts.

A cell's neighbours are the other cells in its block. Empty cells are included with a count of 0, but every sum is
rearranged so that only occupied cells need a row.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.grid import Grid
from kerbheat.operators.getis_ord import compute_block_statistics
from kerbheat.operators.neighbourhoods import neighbourhood_sums


def global_autocorrelation(cells: DataFrame, grid: Grid) -> DataFrame:
    """Return one row with Moran's I, Geary's C and the Getis-Ord General G. Each is null if its denominator is 0."""
    n = grid.size
    n_pairs = (
        math.prod(3 * axis.size - (0 if axis.wraps else 2) for axis in grid.axes) - n
    )
    count = F.col("point_count").cast("double")
    n_neighbours = grid.block_size() - 1
    total, sum_sq = F.sum(count), F.sum(count * count)
    cross_product_sum = F.sum(count * (F.col("neighbour_sum") - count))
    weighted_sum = F.sum(count * n_neighbours)
    weighted_sum_sq = F.sum(count * count * n_neighbours)
    mean = total / n
    sum_sq_deviations = sum_sq - total * mean
    sum_cross_deviations = (
        cross_product_sum - 2 * mean * weighted_sum + mean * mean * n_pairs
    )
    return neighbourhood_sums(cells, grid).agg(
        F.lit(n_pairs).cast("long").alias("pair_count"),
        F.try_divide(n * sum_cross_deviations, n_pairs * sum_sq_deviations).alias(
            "morans_i"
        ),
        F.try_divide(
            (n - 1) * (weighted_sum_sq - cross_product_sum), n_pairs * sum_sq_deviations
        ).alias("gearys_c"),
        F.try_divide(cross_product_sum, total * total - sum_sq).alias("general_g"),
    )


def local_moran(cells: DataFrame, grid: Grid) -> DataFrame:
    """Compute the local Moran statistic (Anselin, 1995) for each occupied cell.

    ``quadrant`` is the Moran scatterplot quadrant. Its first letter refers to the cell's count and its second to the
    mean of its neighbours: H if above the global mean, otherwise L.
    """
    count, mean = F.col("point_count"), F.col("mean")
    neighbour_mean = F.try_divide(F.col("neighbour_sum") - count, grid.block_size() - 1)
    quadrant_labels = (
        F.when(value > mean, "H").otherwise("L") for value in (count, neighbour_mean)
    )
    return compute_block_statistics(cells, grid).select(
        *grid.keys,
        count,
        neighbour_mean.alias("neighbour_mean"),
        F.try_divide(
            (count - mean) * (neighbour_mean - mean), F.col("sd") * F.col("sd")
        ).alias("local_i"),
        F.concat(*quadrant_labels).alias("quadrant"),
    )
