"""Aggregate points into a sparse table of counts per grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.statistics import population_sd
from kerbheat.grid import STUDY_PERIOD, Grid, Period, TimeAxis


def filter_to_period(events: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return the events whose ``ts`` falls within ``period``."""
    return events.filter(period.holds(F.col("ts")))


def assign_time_steps(events: DataFrame, axis: TimeAxis) -> DataFrame:
    """Add a column with the time step index of ``ts`` on the given axis."""
    return events.withColumn(axis.name, axis.step_of(F.col("ts")).cast("long"))


def assign_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Add ``x`` and ``y`` from ``lon`` and ``lat``, and ``z`` from ``ts`` if the grid has a time axis.

    Indices are computed as ``floor(degrees / step)`` in double precision, so latitude 40.80 falls in row 4079.
    Using decimal arithmetic, or multiplying by 100, would assign points on grid lines to different cells.
    """
    x, y = (F.floor(F.col(name).cast("double") / grid.step) for name in ("lon", "lat"))
    indexed_points = points.withColumns({grid.x.name: x, grid.y.name: y})
    return assign_time_steps(indexed_points, grid.time) if grid.time else indexed_points


def clip_to_grid(points: DataFrame, grid: Grid) -> DataFrame:
    """Add cell indices and keep only the points inside the grid.

    A slightly wider filter on the raw coordinates is applied first, because it can be pushed down to the scan
    of a typed table.
    """
    for name, axis in (("lon", grid.x), ("lat", grid.y)):
        points = points.filter(
            F.col(name).between((axis.low - 1) * grid.step, (axis.high + 2) * grid.step)
        )
    cells = assign_cells(points, grid).filter(grid.x.holds() & grid.y.holds())
    return (
        cells.filter(grid.time.holds()) if grid.time and not grid.time.folds else cells
    )


def count_by_cell(
    points: DataFrame,
    grid: Grid,
    by: Sequence[Column | str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``point_count`` per occupied cell and ``by`` group, as the row count or the sum of ``weight``.

    Map-side partial aggregation bounds the shuffle by the grid size, so dense cells do not cause skew.
    """
    count = F.sum(weight) if weight else F.count("*")
    return (
        clip_to_grid(points, grid)
        .groupBy(*by, *grid.keys)
        .agg(count.alias("point_count"))
    )


def grid_moments(cells: DataFrame, grid: Grid, by: Sequence[str] = ()) -> DataFrame:
    """Compute the grid's total, sum of squares, mean and population standard deviation. Empty cells count as 0."""
    count = F.col("point_count")
    n_cells = F.lit(grid.size).cast("long")
    total = F.coalesce(F.sum(count), F.lit(0))
    sum_sq = F.coalesce(F.sum(count.cast("double") * count), F.lit(0.0))
    return cells.groupBy(*by).agg(
        n_cells.alias("n_cells"),
        F.count("*").alias("occupied_cells"),
        total.alias("total"),
        sum_sq.alias("sum_sq"),
        (total / n_cells).alias("mean"),
        population_sd(total, sum_sq, n_cells).alias("sd"),
    )
