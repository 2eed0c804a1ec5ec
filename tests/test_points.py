"""Tests for the spatial store, k-NN distances and pair counts against brute-force references."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbheat.functions.arrays import knn_distances
from kerbheat.functions.curves import hilbert_key
from kerbheat.jobs.spatial_store import read_partition_index, read_points_in_rectangle
from kerbheat.operators.isolation import compute_knn_distances
from kerbheat.operators.pair_counts import count_space_time_pairs
from kerbheat.queries.inputs import POINTS_SQL
from kerbheat.queries.points import build_spatial_store
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    make_points_df,
    rows_moved,
    collect_rows,
    run_sql_to_pandas,
)

RNG = np.random.default_rng(0)
LAYOUTS = {
    "town, lattice and strays": np.vstack(
        [
            RNG.normal((-74, 40.7), 0.001, (300, 2)),
            RNG.integers(-4, 5, (200, 2)) / 10,
            RNG.uniform((-180, -90), (180, 90), (20, 2)),
            [[180, 90], [-180, -90], [-0.0, 0.0], [0.0, 0.0]],
        ]
    ),
    "closer than the curve resolves": np.column_stack(
        [1 + np.arange(90) / 1e12, np.ones(90)]
    ),
    "too few": np.array([[1.0, 1.0], [1.0, 1.0], [4.0, 5.0]]),
    "alone": np.array([[1.0, 1.0]]),
}


def test_hilbert_order_visits_adjacent_squares(spark):
    centres = [
        ((x + 0.5) / 10, (y + 0.5) / 10)
        for x in range(-752, -736)
        for y in range(400, 416)
    ]
    sorted_df = (
        make_points_df(spark, centres)
        .withColumn("key", hilbert_key(F.col("lon"), F.col("lat")))
        .orderBy("key")
    )
    assert np.abs(np.diff(collect_rows(sorted_df.drop("key")), axis=0)).sum(
        axis=1
    ) == pytest.approx(0.1)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_spatial_store_partitions_are_balanced_compact_and_pruned_on_read(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    store_path = str(tmp_path / "store")
    stored = build_spatial_store(spark, data_dir, store_path).toPandas()
    points = run_sql_to_pandas(
        f"WITH {POINTS_SQL} SELECT trip_id, lon, lat FROM points", data_dir
    )
    assert_same_rows(
        stored.drop(columns="part_id").itertuples(index=False),
        points.itertuples(index=False),
    )
    partition_sizes = stored.part_id.value_counts()
    squares = np.floor(stored[["lon", "lat"]] / 0.1)
    assert (
        sorted(partition_sizes.index) == list(range(64))
        and partition_sizes.max() - partition_sizes.min() <= 1
    )
    assert (
        len(squares.assign(part=stored.part_id).drop_duplicates())
        < len(squares.drop_duplicates()) + 64
    )

    partitions = stored.groupby("part_id")[["lon", "lat"]]
    expected_index = [
        (part_id, len(rows), *rows.min(), *rows.max()) for part_id, rows in partitions
    ]
    assert_same_rows(read_partition_index(spark, store_path), expected_index)
    _, _, west, south, east, north = expected_index[20]
    result_df = read_points_in_rectangle(
        spark, store_path, f"{east},{south},{west},{north}"
    )
    expected = stored[stored.lon.between(west, east) & stored.lat.between(south, north)]
    assert_same_rows(result_df, expected.itertuples(index=False))
    assert "PartitionFilters: []" not in executed_plan(result_df)
    assert read_points_in_rectangle(
        spark, store_path, "179.5,-89.5,179.5,-89.5"
    ).isEmpty()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_distributed_knn_distances_match_brute_force(spark, layout):
    positions, counts = np.unique(LAYOUTS[layout] + 0.0, axis=0, return_counts=True)
    offsets = positions[:, None] - positions
    distances = np.sort(np.sqrt((offsets * offsets).sum(axis=2)))[:, 1:6]
    result_df = compute_knn_distances(
        make_points_df(spark, LAYOUTS[layout]), k=5, chunk_size=16
    )
    assert_same_rows(
        result_df, zip(*positions.T.tolist(), counts.tolist(), distances.tolist())
    )


def brute_force_knn_distances(
    query_points: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    lons, lats = points.T.copy()
    return np.array(
        [
            np.sqrt(np.sort((lons - lon) ** 2 + (lats - lat) ** 2)[:k])
            for lon, lat in query_points
        ]
    )


@pytest.mark.parametrize(
    ("count", "k"), [(1, 1), (3, 5), (25, 6), (1537, 6), (3000, 40)]
)
def test_local_knn_distances_match_brute_force(count, k):
    rng = np.random.default_rng(count)
    angles = np.arange(2500)
    circle = np.column_stack([np.cos(angles), np.sin(angles)]) + 50
    points = rng.permutation(np.vstack([*LAYOUTS.values(), circle]))[:count]
    query_points = np.vstack(
        [points, rng.normal(50, 1e-9, (500, 2)), rng.uniform(-90, 90, (500, 2))]
    )
    actual = knn_distances(query_points.T, points.T, k)
    assert (
        np.array_equal(
            actual[:, :count], brute_force_knn_distances(query_points, points, k)
        )
        and np.isinf(actual[:, count:]).all()
    )


def test_knn_replicates_only_chunk_boundary_points(spark, as_if_huge):
    dense_cluster = (
        np.random.default_rng(1).normal((-74, 40.7), 0.01, (60_000, 2)).round(6)
    )
    positions = np.unique(
        np.vstack([dense_cluster, LAYOUTS["town, lattice and strays"]]) + 0.0, axis=0
    )
    with rows_moved(spark) as metrics:
        actual = sorted(
            collect_rows(compute_knn_distances(make_points_df(spark, positions)))
        )
    assert [[lon, lat] for lon, lat, *_ in actual] == positions.tolist()
    assert [distances for *_, distances in actual[::20]] == brute_force_knn_distances(
        positions[::20], positions, 6
    )[:, 1:].tolist()
    assert metrics["shuffled"] < 5 * len(positions)


def test_pair_count_radius_and_lag_bounds_are_inclusive(spark):
    start = datetime(2012, 1, 1, 0, 59)
    cells = [(0, 0, 0)] * 3 + [(3, -4, 24), (1, 1, 2), (40, 0, 26)]
    events = [
        ((dx - 73999.5) / 1000, (dy + 40700.5) / 1000, start + timedelta(hours=z))
        for dx, dy, z in cells
    ]
    events = make_df(spark, events, "lon double, lat double, ts timestamp_ntz")
    pairs_df = count_space_time_pairs(events, radii=(1, 5), lags=(1, 24))
    expected_counts = [
        (1, 1, 3, 3, 3),
        (1, 24, 3, 12, 3),
        (5, 1, 9, 3, 3),
        (5, 24, 9, 12, 9),
    ]
    assert_same_rows(
        pairs_df,
        [
            (*row, 0.3321 * row[2] / 15, row[4] * 15 / (row[2] * row[3]))
            for row in expected_counts
        ],
    )


def make_events_df(spark, cells: np.ndarray):
    start = datetime(2012, 1, 1, 0, 30)
    events = [
        ((x - 73999.5) / 1000, (y + 40700.5) / 1000, start + timedelta(hours=z))
        for x, y, z in cells.tolist()
    ]
    return make_df(spark, events, "lon double, lat double, ts timestamp_ntz")


@pytest.mark.parametrize(
    ("radii", "lags"), [((1, 2, 5), (1, 6, 24)), ((35, 0), (600, 0))]
)
def test_pairs_spanning_tiles_are_counted_once(spark, radii, lags):
    rng = np.random.default_rng(2)
    cells = rng.integers(0, (70, 70, 1100), (150, 3)).repeat(16, axis=0) + rng.integers(
        0, (4, 4, 30), (2400, 3)
    )
    dx, dy, dz = (cells[:, None] - cells)[np.triu_indices(len(cells), 1)].T
    within_radius = {radius: dx * dx + dy * dy <= radius**2 for radius in radii}
    within_lag = {lag: np.abs(dz) <= lag for lag in lags}
    expected = [
        (
            r,
            lag,
            within_radius[r].sum(),
            within_lag[lag].sum(),
            (within_radius[r] & within_lag[lag]).sum(),
        )
        for r in radii
        for lag in lags
    ]
    pairs_df = count_space_time_pairs(
        make_events_df(spark, cells), radii=radii, lags=lags
    )
    assert_same_rows(pairs_df.drop("ripley_k", "knox_ratio"), expected)


def test_pair_counts_do_not_replicate_cells_to_every_square_in_radius(spark):
    cells = np.random.default_rng(3).integers(0, (60, 60, 2000), (5000, 3))
    with rows_moved(spark) as metrics:
        count_space_time_pairs(make_events_df(spark, cells)).collect()
    assert metrics["shuffled"] < 8 * len(cells)
