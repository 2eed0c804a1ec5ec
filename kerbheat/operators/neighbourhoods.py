"""Grid neighbourhood joins and aggregations with a fixed cost per cell.

A cell's *neighbourhood* is the cells that differ from it by at most ``radius`` on every axis, itself included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.logic import all_of
from kerbheat.grid import Axis, Grid
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import repartition_for_parallelism

# On a grid up to this size, partial aggregation combines most exploded neighbour rows before the shuffle.
_COMPACT_GRID_CELLS = 200_000


def explode_to_neighbours(
    cells: DataFrame, axes: Sequence[Axis], radius: int
) -> DataFrame:
    """Explode each row to every cell in its neighbourhood. Columns ``dx``, ``dy``, ... hold the offsets."""
    _check_radius(axes, radius)
    for axis in axes:
        offset_col = f"d{axis.name}"
        cells = cells.withColumn(
            offset_col, F.explode(F.sequence(F.lit(-radius), F.lit(radius)))
        )
        cells = cells.withColumn(axis.name, axis.moved(F.col(offset_col))).filter(
            axis.holds()
        )
    return cells


def join_neighbours(
    cells: DataFrame,
    candidates: DataFrame,
    grid: Grid,
    radius: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row of ``cells`` to the ``candidates`` in its neighbourhood, returned as the struct ``neighbour``.

    The grid is partitioned into small patches, and ``candidates`` are replicated to the patches that they border.
    A patch has a fixed number of cells, so the join key is not skewed and the cost scales only with the occupied
    cells. The result keeps ``patch``; an aggregation that also groups by it needs no further shuffle.
    """
    _check_radius(grid.axes, radius)
    patch_size = 2 * radius + 2
    patch_id = F.lit(0).cast("long")
    radius_conditions = []
    # The struct is built last: Spark 4.1 can lose fields when it prunes a struct below a chain of explodes.
    neighbour = F.struct(
        *(F.col(f"_other_{name}").alias(name) for name in candidates.columns)
    ).alias("neighbour")
    prefixed_cols = (F.col(name).alias(f"_other_{name}") for name in candidates.columns)
    candidates = candidates.select(*by, *prefixed_cols, patch_id.alias("patch"))
    for axis in grid.axes:
        index = F.col(f"_other_{axis.name}")
        if axis.wraps:
            wrapped_col = f"_image_{axis.name}"
            candidates = candidates.withColumn(
                wrapped_col,
                F.explode(F.array(index - axis.size, index, index + axis.size)),
            )
            index = F.col(wrapped_col)
            candidates = candidates.filter(
                index.between(axis.low - radius, axis.high + radius)
            )
        bounds = F.greatest(index - radius, F.lit(axis.low)), F.least(
            index + radius, F.lit(axis.high)
        )
        target_patches = F.sequence(
            *(
                _extend_patch_id(F.col("patch"), bound, axis, patch_size)
                for bound in bounds
            )
        )
        candidates = candidates.withColumn("patch", F.explode(target_patches))
        patch_id = _extend_patch_id(patch_id, axis.index, axis, patch_size)
        radius_conditions.append(F.abs(axis.index - index) <= radius)
    pairs = cells.withColumn("patch", patch_id).join(
        candidates.hint("merge"), [*by, "patch"]
    )
    return pairs.filter(all_of(radius_conditions)).select(
        *cells.columns, "patch", neighbour
    )


def join_neighbour_cells(cells: DataFrame, grid: Grid, radius: int = 1) -> DataFrame:
    """Build the spatial weights table: each occupied cell with every occupied ``nx, ny, nz`` in its neighbourhood."""
    cells = materialise(cells)
    neighbour_keys = [F.col(f"neighbour.{key}").alias(f"n{key}") for key in grid.keys]
    neighbour_points = F.col("neighbour.point_count").alias("neighbour_points")
    return join_neighbours(cells, cells, grid, radius).select(
        *grid.keys, *neighbour_keys, neighbour_points
    )


def neighbourhood_sums(
    cells: DataFrame,
    grid: Grid,
    radius: int = 1,
    by: Sequence[str] = (),
    include_empty: bool = False,
) -> DataFrame:
    """Return each occupied cell's ``point_count`` and ``neighbour_sum``, the total count of its neighbourhood.

    ``include_empty`` adds the empty cells whose neighbourhood contains a point. On a compact grid each count is
    exploded across its neighbourhood. On a larger one that would multiply the shuffle size, so a self-join is used.
    """
    is_compact = grid.size <= _COMPACT_GRID_CELLS
    if not (is_compact or include_empty):
        pairs = join_neighbours(cells, cells, grid, radius, by)
        neighbour_sum = F.sum("neighbour.point_count").alias("neighbour_sum")
        return (
            pairs.groupBy("patch", *by, *grid.keys, "point_count")
            .agg(neighbour_sum)
            .drop("patch")
        )
    exploded = explode_to_neighbours(
        repartition_for_parallelism(cells, *by) if by and is_compact else cells,
        grid.axes,
        radius,
    )
    is_centre_cell = all_of(F.col(f"d{key}") == 0 for key in grid.keys)
    sums = exploded.groupBy(*by, *grid.keys).agg(
        F.sum(F.when(is_centre_cell, F.col("point_count"))).alias("point_count"),
        F.sum("point_count").alias("neighbour_sum"),
    )
    return (
        sums.fillna({"point_count": 0})
        if include_empty
        else sums.filter(F.col("point_count").isNotNull())
    )


def _extend_patch_id(
    partial_id: Column, index: Column, axis: Axis, patch_size: int
) -> Column:
    """Combine the patch id from the preceding axes with the patch index on this axis."""
    return partial_id * (axis.size // patch_size + 1) + F.floor(
        (index - axis.low) / patch_size
    )


def _check_radius(axes: Sequence[Axis], radius: int) -> None:
    if radius < 0:
        raise ValueError(f"the radius must not be negative, not {radius}")
    for axis in axes:
        if axis.wraps and 2 * radius >= axis.size:
            raise ValueError(
                f"a block of radius {radius} would overlap itself on axis {axis.name}"
            )
