"""Hot spot detection with Getis-Ord Gi*, which compares each cell's neighbourhood sum against the whole grid.

The ``standard`` profile is the published statistic. The ``legacy`` profile reproduces older results, which use a
different formula and border handling.
"""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.logic import all_of
from kerbheat.functions.statistics import HOT_SPOT_Z_SCORE, gi_star, legacy_score
from kerbheat.grid import MONTH_CUBE, Grid
from kerbheat.operators.cells import count_by_cell, grid_moments
from kerbheat.operators.neighbourhoods import join_neighbours, neighbourhood_sums
from kerbheat.plans.joins import with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.ranking import rank_top_k, with_row_number

Profile = Literal["standard", "legacy"]

TOP_CELLS = 50

# Legacy neighbourhood sizes for a cell on neither, one or both of the western and last-day borders.
_LEGACY_WEIGHTS = (26, 17, 11)


def neighbourhood_size(grid: Grid, profile: Profile = "standard") -> Column:
    """Return the number of cells in each row's neighbourhood under the given profile."""
    if profile not in get_args(Profile):
        raise ValueError(f"profile must be one of {get_args(Profile)}, not {profile!r}")
    if profile == "standard":
        return grid.block_size()
    if not grid.time:
        raise ValueError("the legacy profile needs a grid with a time axis")
    border_count = (grid.x.index == grid.x.low).cast("int") + (
        grid.time.index == grid.time.high
    ).cast("int")
    return F.get(F.lit(list(_LEGACY_WEIGHTS)), border_count).cast("long")


def compute_block_statistics(
    cells: DataFrame, grid: Grid, by: Sequence[str] = (), include_empty: bool = False
) -> DataFrame:
    """Return the inputs for a local statistic: each cell's count and neighbourhood sum, plus the grid moments."""
    cells = materialise(cells)
    sums = neighbourhood_sums(cells, grid, by=by, include_empty=include_empty)
    return with_summary(sums, grid_moments(cells, grid, by), by)


def getis_ord_scores(
    cells: DataFrame,
    grid: Grid,
    profile: Profile = "standard",
    by: Sequence[str] = (),
    include_empty: bool = False,
) -> DataFrame:
    """Add ``neighbour_sum``, ``weight`` and ``gi_score`` to cell counts, scoring each ``by`` group independently."""
    weight = neighbourhood_size(grid, profile)
    return compute_block_statistics(cells, grid, by, include_empty).select(
        *by,
        *grid.keys,
        "point_count",
        "neighbour_sum",
        weight.alias("weight"),
        _gi_score(weight, profile).alias("gi_score"),
    )


def is_hot(threshold: float = HOT_SPOT_Z_SCORE) -> Column:
    """Return a predicate for rows whose ``gi_score`` is at least ``threshold``."""
    return F.col("gi_score") >= threshold


def score_sort_order(grid: Grid, score_col: str = "gi_score") -> list[Column | str]:
    """Return a deterministic sort order: score descending with nulls last, then cell indices ascending."""
    return [F.desc_nulls_last(score_col), *grid.keys]


def top_cells(
    scored: DataFrame, grid: Grid, k: int | None = TOP_CELLS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` cells by score per ``by`` group, with their ``rank``. ``k=None`` returns all cells."""
    return rank_top_k(scored, score_sort_order(grid), k, by)


def hot_cells(
    events: DataFrame,
    grid: Grid = MONTH_CUBE,
    k: int | None = TOP_CELLS,
    profile: Profile = "standard",
    weight: str | None = None,
) -> DataFrame:
    """Return the top ``k`` occupied cells by score (all if ``None``) in one scan of ``lon``, ``lat`` and ``ts``."""
    cells = count_by_cell(events, grid, weight=weight)
    return top_cells(getis_ord_scores(cells, grid, profile), grid, k)


def find_hot_cells(cells: DataFrame, grid: Grid) -> DataFrame:
    """Score and rank every occupied cell under both profiles, to show how the rankings differ."""
    scored = compute_block_statistics(cells, grid).select(
        *grid.keys,
        _gi_score(neighbourhood_size(grid), "standard").alias("gi_score"),
        _gi_score(neighbourhood_size(grid, "legacy"), "legacy").alias("legacy_score"),
    )
    ranked = with_row_number(scored, score_sort_order(grid), "rank")
    return with_row_number(
        ranked, score_sort_order(grid, "legacy_score"), "legacy_rank"
    )


def sweep_radii(
    cells: DataFrame, grid: Grid, radii: Sequence[int] = (1, 2, 3), k: int = TOP_CELLS
) -> DataFrame:
    """Return the top ``k`` cells for each neighbourhood ``radius``, using a single join at the largest radius."""
    cells = materialise(cells)
    distance = F.greatest(
        *(F.abs(F.col(key) - F.col(f"neighbour.{key}")) for key in grid.keys)
    )
    radius_aggs = [
        F.struct(
            F.lit(radius).cast("long").alias("radius"),
            F.sum(F.when(distance <= radius, F.col("neighbour.point_count"))).alias(
                "neighbour_sum"
            ),
        )
        for radius in sorted(set(radii))
    ]
    pairs = join_neighbours(cells, cells, grid, max(radii))
    nested_sums = pairs.groupBy("patch", *grid.keys).agg(
        F.array(*radius_aggs).alias("blocks")
    )
    sums = nested_sums.select(*grid.keys, F.inline("blocks"))
    weight = grid.block_size(F.col("radius"))
    scored = with_summary(sums, grid_moments(cells, grid)).select(
        *sums.columns,
        weight.alias("weight"),
        _gi_score(weight, "standard").alias("gi_score"),
    )
    return top_cells(scored, grid, k, by=["radius"])


def select_separated_cells(
    scored: DataFrame, grid: Grid, k: int = TOP_CELLS, gap: int = 2
) -> DataFrame:
    """Greedily select ``k`` cells by score, skipping any within ``gap`` of a selected cell on every axis.

    This is non-maximum suppression. Each selection suppresses at most one neighbourhood of radius ``gap``, so the
    exact result is always among the top ``k`` * neighbourhood size cells. Only those are scanned sequentially.
    """
    candidates = top_cells(
        scored.select(*grid.keys, "gi_score"), grid, k * (2 * gap + 1) ** len(grid.keys)
    )

    def append_if_separated(acc: Column, cell: Column) -> Column:
        is_suppressed = F.exists(
            acc,
            lambda other: all_of(
                F.abs(other[key] - cell[key]) <= gap for key in grid.keys
            ),
        )
        return F.when((F.size(acc) >= k) | is_suppressed, acc).otherwise(
            F.concat(acc, F.array(cell))
        )

    sorted_cells = F.sort_array(
        F.collect_list(F.struct("rank", *grid.keys, "gi_score"))
    )
    selected = candidates.agg(
        F.aggregate(
            sorted_cells, F.slice(sorted_cells, 1, 0), append_if_separated
        ).alias("picks")
    )
    return selected.select(F.posexplode("picks").alias("place", "cell")).select(
        (F.col("place") + 1).cast("long").alias("rank"),
        *(f"cell.{key}" for key in grid.keys),
        "cell.gi_score",
    )


def _gi_score(weight: Column, profile: Profile) -> Column:
    formula = gi_star if profile == "standard" else legacy_score
    return formula(
        F.col("neighbour_sum"), weight, F.col("n_cells"), F.col("mean"), F.col("sd")
    )
