"""Detection of short, local demand surges with the space-time permutation scan statistic (Kulldorff et al., 2005)."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.logic import sum_if
from kerbheat.grid import CITY_GRID, Grid
from kerbheat.operators.neighbourhoods import explode_to_neighbours
from kerbheat.operators.square_history import daily_square_counts
from kerbheat.plans.joins import bounded_join, with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import repartition_for_parallelism
from kerbheat.plans.ranking import rank_top_k


def space_time_scan(
    events: DataFrame, grid: Grid = CITY_GRID, max_radius: int = 2, max_days: int = 3
) -> DataFrame:
    """Find the most likely cluster (a block of squares and a date window) for each ``start_date`` with events.

    A candidate's expected count is its block's share of all events times the total events in its date window,
    which controls for purely spatial and purely temporal variation. ``score`` is the log-likelihood ratio. The
    totals for all radii and durations are kept in wide format until they are scored.
    """
    durations = range(1, max_days + 1)
    counts = materialise(daily_square_counts(events, grid))
    window_sums = _sum_date_windows(counts, durations)
    sum_cols = [f"days_{days}" for days in durations]
    date_totals = window_sums.groupBy("start_date").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    block_totals = _sum_blocks_by_radius(
        counts.groupBy("x", "y").agg(F.sum("point_count").alias("ever")),
        ["ever"],
        grid,
        max_radius,
    )

    blocks = bounded_join(
        _sum_blocks_by_radius(window_sums, sum_cols, grid, max_radius),
        block_totals,
        ["x", "y"],
        grid.size,
    )
    blocks = with_summary(
        blocks, date_totals.filter(F.col("days_1") > 0), ["start_date"]
    )
    blocks = with_summary(blocks, counts.agg(F.sum("point_count").alias("total")))
    candidates = [
        F.struct(
            F.lit(days).cast("long").alias("day_count"),
            F.lit(radius).cast("long").alias("radius"),
            F.col(f"days_{days}_within_{radius}").alias("point_count"),
            (
                F.col(f"ever_within_{radius}").cast("double")
                * F.col(f"days_{days}")
                / F.col("total")
            ).alias("expected"),
        )
        for radius, days in product(range(max_radius + 1), durations)
    ]
    return _select_top_candidates(
        blocks.select("start_date", "x", "y", "total", F.inline(F.array(*candidates)))
    )


def _sum_date_windows(counts: DataFrame, durations: Sequence[int]) -> DataFrame:
    """Sum each square's counts over the ``n``-day window beginning at each ``start_date``, as ``days_<n>``."""
    day = F.col("day")
    exploded = counts.withColumn("day", F.explode(F.lit(list(durations))))
    exploded = repartition_for_parallelism(
        exploded.withColumn("start_date", F.date_sub("pickup_date", day - 1)),
        "start_date",
    )
    totals = (
        sum_if(day <= days, F.col("point_count")).alias(f"days_{days}")
        for days in durations
    )
    return exploded.groupBy("start_date", "x", "y").agg(*totals)


def _sum_blocks_by_radius(
    squares: DataFrame, value_cols: Sequence[str], grid: Grid, max_radius: int
) -> DataFrame:
    """Sum each of ``value_cols`` over the surrounding block at every radius, as ``<column>_within_<radius>``."""
    chebyshev_distance = F.greatest(F.abs("dx"), F.abs("dy"))
    totals = (
        sum_if(chebyshev_distance <= radius, F.col(column)).alias(
            f"{column}_within_{radius}"
        )
        for column, radius in product(value_cols, range(max_radius + 1))
    )
    group_keys = [name for name in squares.columns if name not in value_cols]
    return (
        explode_to_neighbours(squares, grid.axes, max_radius)
        .groupBy(group_keys)
        .agg(*totals)
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Return the highest-scoring candidate for each start date, among those with more events than expected."""
    count = F.col("point_count")
    expected = F.col("expected")
    total = F.col("total")
    score = count * F.log(count / expected) + (total - count) * F.log(
        (total - count) / (total - expected)
    )
    scored = candidates.filter(count > expected).select(
        "start_date",
        "day_count",
        "x",
        "y",
        "radius",
        count,
        expected,
        score.alias("score"),
    )
    return rank_top_k(
        scored, [F.desc("score"), "radius", "day_count", "x", "y"], 1, ["start_date"]
    ).drop("rank")
