"""Cluster grid cells into hot regions, density clusters and basins around demand peaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.geometry import squared_length
from kerbheat.grid import KERB_GRID, STREET_GRID, Grid
from kerbheat.operators.cells import count_by_cell
from kerbheat.operators.components import connected_components
from kerbheat.operators.getis_ord import getis_ord_scores, is_hot
from kerbheat.operators.neighbourhoods import join_neighbours
from kerbheat.plans.joins import bounded_join, with_summary
from kerbheat.plans.lineage import materialise


def hot_regions(cells: DataFrame, grid: Grid) -> DataFrame:
    """Label each hot cell with its region of adjacent hot cells, identified by the lowest cell, and its size."""
    hot_cells = getis_ord_scores(cells, grid).filter(is_hot())
    hot_cells = materialise(
        hot_cells.select(*grid.keys, "point_count", grid.cell_number().alias("node"))
    )
    members = hot_cells.join(
        _label_components(join_neighbours(hot_cells, hot_cells, grid)), "node"
    )
    regions = members.groupBy("component").agg(
        F.count("*").alias("region_cells"), F.sum("point_count").alias("region_points")
    )
    return bounded_join(members, regions, ["component"], grid.size).select(
        *grid.keys,
        *grid.cell_at(F.col("component"), "region_"),
        "region_cells",
        "region_points",
    )


def find_regions_by_level(cells: DataFrame, grid: Grid) -> DataFrame:
    """Explode each cell into one row per ``level`` from 0 to its ``top_level``, with its ``region`` at that level.

    A region is a connected set of cells that reach the level; its ID is unique across levels. All levels are
    processed as a single graph. ``cells`` is read three times, so pass a checkpointed DataFrame.
    """
    numbered = cells.withColumn("_cell", grid.cell_number())
    pairs = join_neighbours(numbered, numbered, grid).filter(
        F.col("_cell") <= F.col("neighbour._cell")
    )

    def explode_levels(df: DataFrame, max_level: Column) -> DataFrame:
        return df.withColumn(
            "level", F.explode(F.sequence(F.lit(0).cast("long"), max_level))
        )

    def node_id(cell_col: str) -> Column:
        return F.col("level") * grid.size + F.col(cell_col)

    edges = explode_levels(pairs, F.least("top_level", "neighbour.top_level"))
    regions = connected_components(
        edges.select(node_id("_cell"), node_id("neighbour._cell"))
    )
    members = (
        explode_levels(numbered, F.col("top_level"))
        .withColumn("node", node_id("_cell"))
        .join(regions, "node")
    )
    return members.select(*cells.columns, "level", F.col("component").alias("region"))


def find_density_clusters(
    points: DataFrame,
    grid: Grid = KERB_GRID,
    radius: int = 5,
    min_count: int = 5,
    one_in: int = 10_000,
) -> DataFrame:
    """Run DBSCAN on occupied cells, returning each cell's ``kind`` and cluster, identified by its lowest core cell.

    A cell is a core cell if the cells within ``radius`` contain at least ``min_count`` points and at least
    ``1 / one_in`` of all points. A non-core cell within ``radius`` of a core cell is a border cell and joins the
    lowest such cluster. All other cells are noise.
    """

    def join_within_radius(left: DataFrame, right: DataFrame) -> DataFrame:
        dx, dy = (F.col(key) - F.col(f"neighbour.{key}") for key in grid.keys)
        return join_neighbours(left, right, grid, radius).filter(
            squared_length(dx, dy) <= radius**2
        )

    cells = materialise(count_by_cell(points, grid))
    density = (
        join_within_radius(cells, cells)
        .groupBy("patch", *grid.keys)
        .agg(F.sum("neighbour.point_count").alias("mass"))
    )
    threshold = cells.agg(
        F.greatest(F.sum("point_count") / one_in, F.lit(min_count)).alias("needed")
    )
    dense_cells = with_summary(density, threshold).filter(
        F.col("mass") >= F.col("needed")
    )
    cores = materialise(
        dense_cells.select(*grid.keys, grid.cell_number().alias("node"))
    )
    labelled_cores = cores.join(
        _label_components(join_within_radius(cores, cores)), "node"
    ).drop("node")
    borders = join_within_radius(
        cells.join(cores, grid.keys, "left_anti"), labelled_cores
    ).groupBy("patch", *grid.keys)
    clustered = labelled_cores.withColumn("kind", F.lit("core")).unionByName(
        borders.agg(
            F.min("neighbour.component").alias("component"),
            F.lit("border").alias("kind"),
        ).drop("patch")
    )
    return cells.join(clustered, grid.keys, "left").select(
        *cells.columns,
        F.coalesce("kind", F.lit("noise")).alias("kind"),
        *grid.cell_at(F.col("component"), "cluster_"),
    )


def hot_spot_basins(points: DataFrame, grid: Grid = STREET_GRID) -> DataFrame:
    """Assign each occupied cell to a peak by hill climbing, always moving to the busiest cell in its neighbourhood.

    Ties are broken by the lowest indices. Pointer jumping replaces each cell's target with its target's target,
    doubling the path length covered per iteration, so even very long paths converge in a few iterations.
    """
    cells = materialise(
        count_by_cell(points, grid).withColumn("cell", grid.cell_number())
    )
    busiest_cell = F.min(F.struct(-F.col("neighbour.point_count"), "neighbour.cell"))[
        "cell"
    ]
    neighbourhoods = join_neighbours(cells, cells, grid).groupBy(
        "patch", "cell", "point_count"
    )
    first_steps = neighbourhoods.agg(busiest_cell.alias("target")).drop("patch")
    is_peak = F.col("target") == F.col("cell")
    paths = materialise(
        first_steps.withColumns(
            {"step_count": (~is_peak).cast("long"), "arrived": is_peak}
        )
    )
    while not paths.filter(~F.col("arrived")).isEmpty():
        next_hops = paths.select("cell", "target", "step_count", "arrived").toDF(
            "via", "target", "further", "arrived"
        )
        current_paths = paths.withColumnRenamed("target", "via").drop("arrived")
        extended_paths = bounded_join(current_paths, next_hops, ["via"], grid.size)
        paths = materialise(
            extended_paths.withColumn(
                "step_count", F.col("step_count") + F.col("further")
            ).select(paths.columns)
        )
    basins = paths.groupBy("target").agg(F.sum("point_count").alias("basin_points"))
    return bounded_join(paths, basins, ["target"], grid.size).select(
        *grid.cell_at(F.col("cell")),
        "point_count",
        *grid.cell_at(F.col("target"), "peak_"),
        "step_count",
        "basin_points",
    )


def _label_components(pairs: DataFrame) -> DataFrame:
    """Find connected components of neighbouring ``node`` pairs. Self-pairs ensure isolated cells get a label."""
    node = F.col("node")
    neighbour = F.col("neighbour.node")
    return connected_components(pairs.filter(node <= neighbour).select(node, neighbour))
