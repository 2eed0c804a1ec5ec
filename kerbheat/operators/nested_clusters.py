"""Hierarchical density-based clustering, modelled on HDBSCAN (Campello et al., 2013).

A single density threshold either merges the whole centre or misses the suburbs. Here the density surface is
thresholded at every doubling, the regions of all levels form a tree, and each branch keeps its most stable cluster.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.grid import STREET_GRID, Grid
from kerbheat.operators.clusters import find_regions_by_level
from kerbheat.operators.surfaces import kernel_density
from kerbheat.plans.joins import bounded_join, with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.ranking import with_row_number


def find_nested_density_clusters(
    points: DataFrame,
    grid: Grid = STREET_GRID,
    bandwidth: int = 4,
    min_density: float = 0.125,
    min_count: int = 10,
) -> DataFrame:
    """Return each occupied square with its ``density`` and ``cluster_id``, ranked from 0 by stability, null for noise.

    The level 0 threshold is ``min_density`` times the density that a single point gives its own square, and a cluster
    needs ``min_count`` points. Both thresholds are absolute, so growth in the centre cannot mask a suburban cluster.
    ``birth_level`` is the level at which a cluster splits from its parent, and ``stability`` is its excess of mass.
    """
    surface = materialise(kernel_density(points, grid, bandwidth))
    with_levels = surface.withColumn(
        "top_level", F.floor(F.log2(F.col("density") / min_density))
    )
    members = find_regions_by_level(with_levels.filter(F.col("top_level") >= 0), grid)
    parent_region = F.lag("region").over(Window.partitionBy("x", "y").orderBy("level"))
    members = materialise(
        members.filter(F.col("point_count") > 0).withColumn("parent", parent_region)
    )

    regions = members.groupBy("region", "parent", "level").agg(
        F.sum("point_count").alias("mass")
    )
    regions = with_summary(
        regions.filter(F.col("mass") >= min_count),
        surface.agg(F.sum("point_count").alias("total")),
    )
    selected = select_stable_clusters(
        regions.select(
            "region", "parent", "level", (F.col("mass") / F.col("total")).alias("share")
        )
    )
    clusters = with_row_number(selected, [F.desc("stability"), "region"], "place")
    labels = bounded_join(members, clusters, ["region"], grid.size).select(
        "x",
        "y",
        (F.col("place") - 1).alias("cluster_id"),
        F.col("level").alias("birth_level"),
        "stability",
    )
    return surface.filter(F.col("point_count") > 0).join(labels, ["x", "y"], "left")


def select_stable_clusters(regions: DataFrame) -> DataFrame:
    """Select the disjoint clusters with the greatest total ``stability``, each identified by its first ``region``.

    ``regions`` have a ``parent`` on the ``level`` below and a ``share`` of the points. A cluster persists while its
    region has exactly one child. Each level adds the cluster's share times the increase in the square root of the
    density, which is an inverse distance between points. The tree is reduced from the highest level down, one level
    at a time; each row is a candidate ``cluster`` within the ``region`` reached so far.
    """
    level = F.col("level")
    stability = F.col("stability")
    is_growing = F.col("growing")
    stability_gain = F.col("share") * (F.pow(2, (level + 1) / 2) - F.pow(2, level / 2))
    regions = materialise(
        regions.select("region", "parent", "level", stability_gain.alias("earned"))
    )
    max_level = regions.agg(F.max("level")).first()[0] or 0
    new_cluster_cols = [F.col("region").alias("cluster"), F.lit(True).alias("growing")]
    candidates = regions.limit(0).select(
        "region", "parent", *new_cluster_cols, F.col("earned").alias("stability")
    )
    region_window = Window.partitionBy("parent", "region")
    parent_window = Window.partitionBy("parent")
    selected = []
    for current_level in range(max_level, -1, -1):
        level_regions = regions.filter(level == current_level)
        descendants = candidates.drop("region").withColumnRenamed("parent", "region")
        active = level_regions.join(
            descendants.filter(is_growing).select("region", "stability"),
            "region",
            "left",
        )
        active = active.select(
            "region",
            "parent",
            *new_cluster_cols,
            (F.col("earned") + F.nvl(stability, F.lit(0))).alias("stability")
        )
        combined = active.unionByName(
            descendants.filter(~is_growing).join(
                level_regions.select("region", "parent"), "region"
            )
        )

        # A cluster ends when its region has siblings or no parent; its stability is then compared with its descendants'.
        cluster_ends = F.col("parent").isNull() | (
            F.count_if(is_growing).over(parent_window) > 1
        )
        is_more_stable = (
            F.sum(F.when(is_growing, stability).otherwise(-stability)).over(
                region_window
            )
            >= 0
        )
        combined = combined.withColumns(
            {
                "stays": ~cluster_ends | (is_growing == is_more_stable),
                "growing": is_growing & ~cluster_ends,
            }
        )
        candidates = materialise(combined.filter("stays").drop("stays"))
        selected.append(candidates.filter(F.col("parent").isNull()))
    return reduce(DataFrame.union, selected).select(
        F.col("cluster").alias("region"), "stability"
    )
