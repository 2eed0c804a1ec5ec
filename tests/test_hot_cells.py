"""Tests for sparse grid statistics against dense reference implementations."""

import math
from datetime import datetime
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbheat.functions.statistics import normal_tail
from kerbheat.grid import (
    CITY_GRID,
    MONTH_CUBE,
    STREET_GRID,
    STUDY_PERIOD,
    Axis,
    Grid,
    TimeAxis,
)
from kerbheat.operators.cells import assign_cells, clip_to_grid
from kerbheat.operators.getis_ord import (
    getis_ord_scores,
    neighbourhood_size,
    select_separated_cells,
    top_cells,
)
from kerbheat.operators.neighbourhoods import join_neighbours, neighbourhood_sums
from kerbheat.operators.significance import permutation_test
from kerbheat.queries import cells as reports
from tests.support import (
    assert_same_rows,
    make_df,
    make_points_df,
    collect_rows,
    run_sql,
)

CELLS_SCHEMA = "x bigint, y bigint, z bigint, point_count bigint"


def make_cube_grid(width, height, depth, wraps=False):
    time_axis = TimeAxis("z", 0, depth - 1, wraps, step_of=F.hour)
    return Grid(1.0, Axis("x", 0, width - 1), Axis("y", 0, height - 1), time_axis)


def make_sparse_cells_df(spark, counts):
    return make_df(
        spark,
        [(*cell, int(counts[tuple(cell)])) for cell in np.argwhere(counts).tolist()],
        CELLS_SCHEMA,
    )


def compute_neighborhood_sums(counts, wraps=False):
    padded = np.pad(
        np.pad(counts, [(0, 0), (0, 0), (1, 1)], "wrap" if wraps else "constant"),
        [(1, 1), (1, 1), (0, 0)],
    )
    return np.lib.stride_tricks.sliding_window_view(padded, (3, 3, 3)).sum(
        axis=(3, 4, 5)
    )


def compute_dense_gi_scores(counts, wraps=False):
    n = counts.size
    weights = compute_neighborhood_sums(np.ones_like(counts), wraps)
    std_error = counts.std() * np.sqrt(weights * (n - weights) / (n - 1))
    return (
        compute_neighborhood_sums(counts, wraps) - counts.mean() * weights
    ) / std_error


def load_month_counts(data_dir):
    counts = np.zeros((81, 41, 31), np.int64)
    for x, y, z, count in run_sql(reports.COUNT_BY_CELL_SQL, data_dir)[1]:
        counts[x + 7450, y - 4050, z - 1] = count
    return counts


def test_grid_sizes_and_empty_axis_validation():
    assert (
        CITY_GRID.size,
        MONTH_CUBE.size,
        STREET_GRID.over(STUDY_PERIOD.hours()).size,
    ) == (3321, 102_951, 11_644_754_400)
    assert MONTH_CUBE.block_sizes() == {8, 12, 18, 27}
    with pytest.raises(ValueError, match="empty"):
        Axis("x", 1, 0)


def test_assign_cells_floors_double_precision_division(spark):
    cells_df = assign_cells(
        make_points_df(spark, [(-73.985, 40.80), (-73.93, 40.91)]), CITY_GRID
    )
    assert_same_rows(cells_df.select("x", "y"), [(-7399, 4079), (-7394, 4090)])


def test_clip_to_grid_filters_by_cell_index_not_coordinates(spark):
    in_bounds = [(-73.695, 40.7), (-74.5, 40.91)]
    out_of_bounds = [(-73.69, 40.7), (-74.500001, 40.7), (-74.0, 40.910001)]
    assert_same_rows(
        clip_to_grid(
            make_points_df(spark, in_bounds + out_of_bounds), CITY_GRID
        ).select("lon", "lat"),
        in_bounds,
    )


def test_cell_numbers_follow_index_order_and_round_trip(spark):
    grid = STREET_GRID.over(STUDY_PERIOD.hours())
    events = [
        (-74.5, 40.5, datetime(2009, 1, 1)),
        (-73.6905, 40.9095, datetime(2012, 12, 31, 23, 59, 59)),
    ]
    cells_df = clip_to_grid(
        make_df(spark, events, "lon double, lat double, ts timestamp_ntz"), grid
    )
    numbered_df = cells_df.select(grid.cell_number(), *grid.cell_at(grid.cell_number()))
    assert_same_rows(
        numbered_df, [(0, -74500, 40500, 0), (grid.size - 1, -73691, 40909, 35063)]
    )


@pytest.mark.parametrize("wraps", [False, True])
@pytest.mark.parametrize("shape", [(6, 5, 7), (1, 2, 3), (70, 70, 50)])
def test_sparse_gi_scores_match_dense_reference(spark, shape, wraps):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 50, shape) * (
        rng.random(shape) < (0.02 if shape[0] > 10 else 0.6)
    )
    counts[0, 0, 0] = 3_000_000_000
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = compute_dense_gi_scores(counts, wraps)
    nullable_scores = np.where(np.isfinite(scores), scores, None)
    expected = [
        (*cell, score)
        for cell, score in np.ndenumerate(nullable_scores)
        if counts[cell]
    ]
    scored_df = getis_ord_scores(
        make_sparse_cells_df(spark, counts), make_cube_grid(*shape, wraps)
    )
    assert_same_rows(scored_df.select("x", "y", "z", "gi_score"), expected)


@pytest.mark.parametrize(("radius", "wraps"), [(0, False), (2, False), (3, True)])
def test_aggregated_neighbour_join_matches_neighbourhood_sums(spark, radius, wraps):
    grid = make_cube_grid(9, 8, 7, wraps)
    cells_df = make_sparse_cells_df(
        spark, np.random.default_rng(radius).poisson(0.5, (9, 8, 7))
    )
    sums_df = (
        join_neighbours(cells_df, cells_df, grid, radius)
        .groupBy(cells_df.columns)
        .agg(F.sum("neighbour.point_count"))
    )
    assert_same_rows(sums_df, collect_rows(neighbourhood_sums(cells_df, grid, radius)))


def test_neighbourhood_wider_than_cyclic_axis_raises(spark):
    with pytest.raises(ValueError, match="overlap itself"):
        neighbourhood_sums(
            make_df(spark, [], CELLS_SCHEMA),
            make_cube_grid(5, 5, 4, wraps=True),
            radius=2,
        )


def test_uniform_counts_have_null_scores_and_rank_by_cell_index(spark):
    grid = make_cube_grid(4, 4, 4)
    ranked_df = top_cells(
        getis_ord_scores(make_sparse_cells_df(spark, np.full((4, 4, 4), 7)), grid),
        grid,
        k=2,
    )
    assert_same_rows(
        ranked_df.select("rank", "x", "y", "z", "gi_score"),
        [(1, 0, 0, 0, None), (2, 0, 0, 1, None)],
    )


def test_standard_and_legacy_profiles_rank_boundary_cell_differently(spark):
    cells_df = make_df(
        spark, [(-7399, 4075, 15, 10), (-7380, 4064, 1, 9)], CELLS_SCHEMA
    )
    for profile, expected in [
        ("standard", [45.881405, 50.578039]),
        ("legacy", [0.145703, 0.131126]),
    ]:
        scored_df = getis_ord_scores(cells_df, MONTH_CUBE, profile).orderBy("x")
        assert [row.gi_score for row in scored_df.collect()] == pytest.approx(
            expected, abs=1e-6
        )


def test_legacy_neighbourhood_size_handles_only_west_and_last_day_boundaries(spark):
    cells = [
        (-7450, 4075, 15, 1),
        (-7399, 4075, 31, 1),
        (-7450, 4050, 31, 1),
        (-7370, 4090, 1, 1),
    ]
    sizes_df = make_df(spark, cells, CELLS_SCHEMA).select(
        neighbourhood_size(MONTH_CUBE), neighbourhood_size(MONTH_CUBE, "legacy")
    )
    assert collect_rows(sizes_df) == [(18, 17), (18, 17), (8, 11), (8, 26)]


@pytest.mark.parametrize(
    ("tables", "k"), [("medium_dir", 50), ("medium_dir", 3), ("odd_dir", 500)]
)
def test_separated_cells_match_greedy_reference(spark, request, tables, k):
    data_dir = request.getfixturevalue(tables)
    selected = []
    ranked_cells_sql = f"WITH {reports.SCORED_CUBE_SQL} SELECT x, y, z, gi_score FROM scored ORDER BY rank"
    for *cell, score in run_sql(ranked_cells_sql, data_dir)[1]:
        if len(selected) < k and all(
            max(abs(a - b) for a, b in zip(cell, row[1:4])) > 2 for row in selected
        ):
            selected.append((len(selected) + 1, *cell, score))
    assert_same_rows(
        select_separated_cells(
            reports.getis_ord_scores(spark, data_dir), MONTH_CUBE, k
        ),
        selected,
    )


def test_normal_tail_is_accurate_for_extreme_z_scores(spark):
    scores = np.linspace(-8, 30, 381).tolist()
    tails_df = make_df(spark, [(score,) for score in scores], "score double").select(
        normal_tail(F.col("score"))
    )
    expected = [math.erfc(score / math.sqrt(2)) / 2 for score in scores]
    assert [tail for (tail,) in collect_rows(tails_df)] == pytest.approx(
        expected, rel=1e-11, abs=0
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_significant_cells_match_dense_benjamini_hochberg(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = load_month_counts(data_dir)
    scores = compute_dense_gi_scores(counts)
    p = np.vectorize(math.erfc)(scores / math.sqrt(2)) / 2
    sorted_p = np.sort(p, axis=None)
    confidence = np.zeros(p.shape, int)
    for level, fdr in [(90, 0.10), (95, 0.05), (99, 0.01)]:
        confidence[
            p <= sorted_p[sorted_p <= fdr * np.arange(1, p.size + 1) / p.size].max()
        ] = level
    expected = [
        (
            x - 7450,
            y + 4050,
            z + 1,
            counts[x, y, z],
            float(scores[x, y, z]),
            confidence[x, y, z],
        )
        for x, y, z in np.argwhere(confidence).tolist()
    ]
    assert_same_rows(reports.significant_hot_cells(spark, data_dir), expected)


def test_permutation_p_values_match_exhaustive_enumeration(spark):
    counts = np.array([[9, 0, 1, 0], [4, 0, 0, 2], [0, 0, 0, 0], [0, 3, 0, 30]])[
        :, :, None
    ]
    results = permutation_test(
        make_sparse_cells_df(spark, counts), make_cube_grid(4, 4, 1), draws=19_999
    ).collect()
    assert len(results) == np.count_nonzero(counts)
    for cell in results:
        other_counts = [
            counts[x, y, 0]
            for x, y in product(range(4), repeat=2)
            if (x, y) != (cell.x, cell.y)
        ]
        totals = (
            np.array(
                [sum(sample) for sample in combinations(other_counts, cell.weight - 1)]
            )
            + counts[cell.x, cell.y, 0]
        )
        assert cell.p_value == pytest.approx(
            (totals >= cell.neighbour_sum).mean(), abs=0.015
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_permutation_p_values_match_independent_monte_carlo(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = load_month_counts(data_dir)
    rng = np.random.default_rng(0)
    null_sums = np.sort(
        np.cumsum(
            [rng.choice(counts.ravel(), 26, replace=False) for _ in range(40_000)],
            axis=1,
        ),
        axis=0,
    )
    observed_sums = compute_neighborhood_sums(counts)
    results = reports.hot_cell_permutation_test(spark, data_dir).collect()
    assert len(results) == np.count_nonzero(counts)
    for cell in results:
        index = cell.x + 7450, cell.y - 4050, cell.z - 1
        p = 1 - np.searchsorted(
            null_sums[:, cell.weight - 2], observed_sums[index] - counts[index]
        ) / len(null_sums)
        assert cell.neighbour_sum == observed_sums[index]
        assert abs(cell.p_value - p) <= 5 * math.sqrt(p * (1 - p) / 4999) + 0.002
