"""Space-time clustering statistics by distance and time lag: Ripley's K and the Knox ratio.

Pairs are counted without being materialised. The grid is partitioned into patches of a fixed number of cells, and a
cell's count is replicated to the patches that it borders. Within a patch, each count is multiplied by time-window
sums in the surrounding squares, so the cost scales with the occupied cells rather than with the number of events.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.logic import all_of
from kerbheat.grid import STREET_GRID, STUDY_PERIOD, Grid
from kerbheat.operators.cells import count_by_cell
from kerbheat.plans.joins import with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import get_shuffle_partitions

STREET_HOURS = STREET_GRID.over(STUDY_PERIOD.hours())

_PATCH_SQUARES = 32
_PATCH_STEPS = 512


def count_space_time_pairs(
    events: DataFrame,
    grid: Grid = STREET_HOURS,
    radii: Sequence[int] = (1, 2, 5),
    lags: Sequence[int] = (1, 6, 24),
) -> DataFrame:
    """Count the unordered pairs of events within each ``radius`` in squares and ``lag`` in time steps.

    ``space_pairs`` are close in space, ``time_pairs`` in time and ``close_pairs`` in both. ``ripley_k`` is the
    grid's area times the fraction of all pairs that are close in space, without edge correction. ``knox_ratio`` is
    observed over expected close pairs, assuming space and time are independent. Either is null if its divisor is 0.
    """
    # A cyclic time axis keeps events with a null time. Give them a sentinel step beyond the maximum lag of any other.
    cells = materialise(
        count_by_cell(events, grid).fillna({"z": grid.time.low - max(lags) - 1})
    )
    total = F.sum("point_count").alias("point_count")
    square_counts = cells.groupBy("x", "y", F.lit(0).alias("z")).agg(total)
    step_counts = cells.groupBy(F.lit(0).alias("x"), F.lit(0).alias("y"), "z").agg(
        total
    )
    counts = _count_close_pairs(cells, radii, lags, "both")
    for summary in (
        _count_close_pairs(square_counts, radii, [0], "space"),
        _count_close_pairs(step_counts, [0], lags, "time"),
        cells.agg(total),
    ):
        counts = with_summary(counts, summary)
    result_structs = [
        F.struct(
            F.lit(radius).cast("long").alias("radius"),
            F.lit(lag).cast("long").alias("lag"),
            F.col(f"space_{radius}_0").alias("space_pairs"),
            F.col(f"time_0_{lag}").alias("time_pairs"),
            F.col(f"both_{radius}_{lag}").alias("close_pairs"),
        )
        for radius, lag in product(radii, lags)
    ]
    event_count = F.col("point_count").cast("double")
    space_fraction = F.try_divide("space_pairs", event_count * (event_count - 1) / 2)
    statistics = {
        "ripley_k": grid.x.size * grid.y.size * grid.step**2 * space_fraction,
        "knox_ratio": F.try_divide("close_pairs", space_fraction * F.col("time_pairs")),
    }
    return (
        counts.select("point_count", F.inline(F.array(result_structs)))
        .withColumns(statistics)
        .drop("point_count")
    )


def _count_close_pairs(
    cells: DataFrame, radii: Sequence[int], lags: Sequence[int], prefix: str
) -> DataFrame:
    """Return one row with the pair count for each radius and lag, in columns ``{prefix}_{radius}_{lag}``.

    A pair is counted at its first cell in ``x``, ``y``, ``z`` order, so no patch needs cells from its west.
    """
    max_radius, max_lag = max(radii), max(lags)
    patch_squares = max(_PATCH_SQUARES, max_radius)
    patch_steps = max(_PATCH_STEPS, max_lag)
    axis_specs = {
        "x": (patch_squares, max_radius, 0),
        "y": (patch_squares, max_radius, max_radius),
        "z": (patch_steps, max_lag, max_lag),
    }
    patch_cols, own_patch_conditions = [], []
    for axis, (patch_size, lower_margin, upper_margin) in axis_specs.items():
        index, patch_col = F.col(axis), f"patch_{axis}"
        target_patches = F.sequence(
            F.floor((index - lower_margin) / patch_size),
            F.floor((index + upper_margin) / patch_size),
        )
        cells = cells.withColumn(patch_col, F.explode(target_patches))
        patch_cols.append(patch_col)
        own_patch_conditions.append(F.col(patch_col) == F.floor(index / patch_size))
    columns = [f"{prefix}_{radius}_{lag}" for radius, lag in product(radii, lags)]

    def count_pairs(patch: pa.Table) -> pa.Table:
        pair_counts = _count_pairs_in_patch(patch, radii, lags).reshape(-1, 1)
        return pa.table(
            [pa.array(pair_count, pa.int64()) for pair_count in pair_counts], columns
        )

    cells = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), *patch_cols
    ).withColumn("at_home", all_of(own_patch_conditions))
    patch_counts = cells.groupBy(*patch_cols).applyInArrow(
        count_pairs, ", ".join(f"{column} long" for column in columns)
    )
    return patch_counts.agg(
        *(F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns)
    )


def _count_pairs_in_patch(
    patch: pa.Table, radii: Sequence[int], lags: Sequence[int]
) -> np.ndarray:
    """Count the pairs whose first cell the patch owns (``at_home``), with a row per radius and a column per lag.

    Cells get linear keys, square by square, padded so that no offset or lag overflows into another square. The event
    count for a range of time steps in a square is then the difference of two prefix sums.
    """
    max_radius = max(radii)
    lags = np.array(lags)[:, None]
    x, y, z = (
        index - index.min()
        for index in (patch[axis].to_numpy().astype(np.int64) for axis in "xyz")
    )
    num_rows = y.max() + max_radius + 1
    num_steps = z.max() + lags.max() + 1
    keys = (x * num_rows + y) * num_steps + z
    order = np.argsort(keys)
    keys, counts = keys[order], patch["point_count"].to_numpy().astype(np.uint64)[order]
    is_owned = patch["at_home"].to_numpy()[order]
    owned_keys = keys[is_owned]
    owned_counts = counts[is_owned]
    prefix_sums = np.insert(counts.cumsum(), 0, 0)

    def count_pairs_in_range(
        first_keys: np.ndarray, last_keys: np.ndarray
    ) -> np.ndarray:
        return (
            prefix_sums[keys.searchsorted(last_keys, "right")]
            - prefix_sums[keys.searchsorted(first_keys)]
        ) @ owned_counts

    same_square_pairs = (
        owned_counts * (owned_counts - 1) // 2
    ).sum() + count_pairs_in_range(owned_keys + 1, owned_keys + lags)
    pair_counts = np.tile(same_square_pairs, (len(radii), 1))
    for dx, dy in product(range(max_radius + 1), range(-max_radius, max_radius + 1)):
        within_radius = dx * dx + dy * dy <= np.square(radii)
        if (dx, dy) > (0, 0) and within_radius.any():
            neighbour_keys = owned_keys + (dx * num_rows + dy) * num_steps
            pair_counts[within_radius] += count_pairs_in_range(
                neighbour_keys - lags, neighbour_keys + lags
            )
    return pair_counts
