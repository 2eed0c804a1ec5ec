"""Demand surfaces: heat map pyramids, kernel density estimates, optimal placements and adaptive zones.

Each operator first aggregates trips to counts per square, so the grid size bounds the remaining work.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.functions.geometry import squared_length
from kerbheat.functions.logic import sum_if
from kerbheat.grid import CITY_GRID, KERB_GRID, STREET_GRID, Grid
from kerbheat.operators.cells import assign_cells, clip_to_grid, count_by_cell
from kerbheat.operators.neighbourhoods import explode_to_neighbours
from kerbheat.plans.joins import bounded_join, with_summary
from kerbheat.plans.parallel import repartition_for_parallelism
from kerbheat.plans.ranking import rank_top_k

_HOURS_PER_DAY = 24


def heat_map_pyramid(
    points: DataFrame, grid: Grid = STREET_GRID, levels: int = 8
) -> DataFrame:
    """Count points per square at each ``zoom_out`` level, halving the indices from one level to the next.

    Points are not clipped to the grid. ``intensity`` is the count divided by the maximum count at its level.
    """
    base_counts = (
        assign_cells(points, grid)
        .groupBy("x", "y")
        .agg(F.count("*").alias("point_count"))
    )
    exploded = base_counts.withColumn(
        "zoom_out", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))
    )
    scaled_keys = [
        F.call_function("shiftright", F.col(key), F.col("zoom_out")).alias(key)
        for key in ("x", "y")
    ]
    squares = exploded.groupBy(
        F.col("zoom_out").cast("long").alias("zoom_out"), *scaled_keys
    ).agg(F.sum("point_count").alias("point_count"))
    max_counts = squares.groupBy("zoom_out").agg(F.max("point_count").alias("peak"))
    intensity = F.col("point_count") / F.col("peak")
    return (
        bounded_join(squares, max_counts, ["zoom_out"], levels)
        .withColumn("intensity", intensity)
        .drop("peak")
    )


def kernel_density(
    points: DataFrame, grid: Grid = STREET_GRID, bandwidth: int = 4
) -> DataFrame:
    """Compute a quartic kernel ``density`` for every square less than ``bandwidth`` squares from a point.

    Weights are summed as integers, so the result doesn't depend on row order.
    """
    neighbours = explode_to_neighbours(
        count_by_cell(points, grid), grid.axes, bandwidth - 1
    )
    proximity = bandwidth**2 - squared_length(F.col("dx"), F.col("dy"))
    count = F.col("point_count")
    return (
        neighbours.filter(proximity > 0)
        .groupBy("x", "y")
        .agg(
            sum_if(proximity == bandwidth**2, count).alias("point_count"),
            (F.sum(count * proximity * proximity) / bandwidth**4).alias("density"),
        )
    )


def find_best_placements(
    events: DataFrame, grid: Grid = STREET_GRID, side: int = 10
) -> DataFrame:
    """Find the ``side`` by ``side`` block of squares with the most events for each hour of the day.

    A block is identified by its lowest indices, and ties go to the lowest indices. Shifting the best block down
    would lower its count, so its top row is non-empty unless the block lies on the grid's lower edge. It is
    therefore enough to evaluate a sliding window sum ending at each non-empty row.
    """
    squares = count_by_cell(
        events, grid, by=[F.hour("ts").cast("long").alias("hour_of_day")]
    )
    totals = squares.groupBy("hour_of_day").agg(F.sum("point_count").alias("total"))
    strips = squares.withColumn(
        "x", F.explode(F.sequence(F.col("x") - side + 1, F.col("x")))
    )
    strips = strips.filter(F.col("x").between(grid.x.low, grid.x.high - side + 1))
    row_sums = strips.groupBy("hour_of_day", "x", "y").agg(
        F.sum("point_count").alias("point_count")
    )
    block_sum = F.sum("point_count").over(
        Window.partitionBy("hour_of_day", "x").orderBy("y").rangeBetween(1 - side, 0)
    )
    placements = row_sums.withColumn("point_count", block_sum)
    placements = placements.withColumn(
        "y", F.greatest(F.col("y") - side + 1, F.lit(grid.y.low))
    )
    best = rank_top_k(
        placements, [F.desc("point_count"), "x", "y"], 1, by=["hour_of_day"]
    )
    share = F.col("point_count") / F.col("total")
    return bounded_join(best, totals, ["hour_of_day"], _HOURS_PER_DAY).select(
        *squares.columns, share.alias("share")
    )


def explode_trip_ends(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup row and a drop-off row, with ``is_pickup``, ``point`` and ``time`` columns."""
    trip_ends = [
        F.struct(
            F.lit(end == "pickup").alias("is_pickup"),
            F.col(f"{end}_point").alias("point"),
            F.col(f"{end}_time").alias("time"),
        )
        for end in ("pickup", "dropoff")
    ]
    return trips.select(F.inline(F.array(*trip_ends)))


def net_flow(trip_ends: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute drop-offs minus pickups per square and hour of the day from parsed :func:`explode_trip_ends` output."""
    pickups = F.count_if("is_pickup")
    dropoffs = F.count_if(~F.col("is_pickup"))
    return (
        clip_to_grid(trip_ends, grid)
        .groupBy("x", "y", F.hour("ts").cast("long").alias("hour_of_day"))
        .agg(
            pickups.alias("pickups"),
            dropoffs.alias("dropoffs"),
            (dropoffs - pickups).alias("net_inflow"),
        )
    )


def adaptive_zones(
    points: DataFrame, grid: Grid = KERB_GRID, min_count: int = 10, parts: int = 1000
) -> DataFrame:
    """Build a quadtree over the points and return its non-empty leaves.

    A node splits when its count exceeds both ``min_count`` and ``1 / parts`` of the total. Counts never decrease
    towards the root, so a node is a leaf if its parent splits and it doesn't. This check is local, so a single
    aggregation over all levels replaces recursive splitting.
    """
    root_level = (max(grid.x.size, grid.y.size) - 1).bit_length()
    squares = count_by_cell(points, grid)
    level = F.col("level")
    column, row = (
        F.call_function("shiftright", axis.index - axis.low, level)
        for axis in (grid.x, grid.y)
    )
    quadrants = [
        F.struct(
            (F.shiftright(column, 1) * 2 + dx).alias("column"),
            (F.shiftright(row, 1) * 2 + dy).alias("row"),
            F.sum(
                F.when((column % 2 == dx) & (row % 2 == dy), F.col("point_count"))
            ).alias("point_count"),
        )
        for dx, dy in product((0, 1), repeat=2)
    ]
    parents = (
        repartition_for_parallelism(squares, F.shiftright("x", 5))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(root_level))))
        .groupBy(level, F.shiftright(column, 1), F.shiftright(row, 1))
        .agg(
            F.sum("point_count").alias("parent_count"),
            F.array(*quadrants).alias("quarters"),
        )
        .select(level, "parent_count", "quarters")
    )
    split_threshold = squares.agg(
        F.greatest(F.sum("point_count") / parts, F.lit(min_count)).alias("limit")
    )
    side = F.call_function("shiftleft", F.lit(1).cast("long"), level)
    return (
        with_summary(parents, split_threshold)
        .filter((F.col("parent_count") > F.col("limit")) | (level == root_level))
        .select(level, "limit", F.inline("quarters"))
        .filter(
            F.col("point_count").isNotNull()
            & ((F.col("point_count") <= F.col("limit")) | (level == 0))
        )
        .select(
            (F.col("column") * side + grid.x.low).alias("x"),
            (F.col("row") * side + grid.y.low).alias("y"),
            side.alias("side"),
            "point_count",
        )
    )
