"""Tests for connected components, nested clusters and region outlines on inputs with known results."""

import json
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from kerbheat.functions.arrays import points_in_boxes, union_sets
from kerbheat.grid import CITY_GRID, Axis, Grid
from kerbheat.operators.cells import count_by_cell
from kerbheat.operators.clusters import hot_spot_basins
from kerbheat.operators.components import connected_components
from kerbheat.operators.getis_ord import getis_ord_scores
from kerbheat.operators.nested_clusters import (
    select_stable_clusters,
    find_nested_density_clusters,
)
from kerbheat.operators.outlines import trace_region_outlines
from kerbheat.queries import clusters as reports
from kerbheat.queries import inputs
from tests.support import assert_same_rows, make_df, make_points_df

TEST_GRID = Grid(1.0, Axis("x", 0, 39), Axis("y", 0, 39))
SCORED_CELLS_SCHEMA = "x bigint, y bigint, point_count bigint, gi_score double"


def propagate_min_labels(edges):
    """Map each node to the minimum node in its component by propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def parse_wkt_rings(wkt):
    return [
        np.array([point.split() for point in ring.split(",")], float)
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]


def signed_area(ring):
    return (ring[:-1, 0] * ring[1:, 1] - ring[1:, 0] * ring[:-1, 1]).sum() / 2


def holds(rings, x, y):
    crossings = 0
    for ring in rings:
        spans_y = (ring[:-1, 1] > y) != (ring[1:, 1] > y)
        a, b = ring[:-1][spans_y], ring[1:][spans_y]
        crossings += (
            x < a[:, 0] + (y - a[:, 1]) / (b[:, 1] - a[:, 1]) * (b[:, 0] - a[:, 0])
        ).sum()
    return crossings % 2 == 1


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_sets_labels_each_element_with_set_minimum(edges):
    labels = propagate_min_labels(edges)
    assert union_sets(np.arange(30), *np.array(edges).T).tolist() == [
        labels.get(node, node) for node in range(30)
    ]


@settings(deadline=None)
@given(
    arrays(
        float, st.tuples(st.integers(1, 40), st.just(3)), elements=st.integers(0, 5)
    ),
    arrays(float, (2, 6, 3), elements=st.integers(-1, 6)),
)
def test_points_in_boxes_yields_each_match_once(points, corners):
    low = corners.min(axis=0)
    high = corners.max(axis=0)
    matches = [
        (box, point)
        for box_indices, point_indices, mask in points_in_boxes(
            points, low, high, leaf=3
        )
        for box, box_mask in zip(
            box_indices, np.broadcast_to(mask, (len(box_indices), len(point_indices)))
        )
        for point in point_indices[box_mask]
    ]
    expected_mask = ((points >= low[:, None]) & (points <= high[:, None])).all(axis=2)
    assert sorted(matches) == list(zip(*np.nonzero(expected_mask)))


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_connected_components_handles_long_paths_hubs_and_isolated_nodes(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    rng = np.random.default_rng(0)
    shuffled_nodes = rng.permutation(np.arange(-(2**40), -(2**40) + 1500)).tolist()
    edges = [(n, n + 1) for n in range(1500)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9000, n) for n in range(5000, 6500)] + [(7, 7), (10**6, 10**6)]
    random_edges = [
        tuple(edge) for edge in rng.integers(20_000, 20_600, (300, 2)).tolist()
    ]
    expected = {
        **dict.fromkeys(range(1501), 0),
        **dict.fromkeys(shuffled_nodes, -(2**40)),
        10**6: 10**6,
        **propagate_min_labels(random_edges),
    }
    expected.update(dict.fromkeys([9000, *range(5000, 6500)], 5000))
    edges_df = make_df(spark, edges + random_edges, "a bigint, b bigint").repartition(8)
    assert_same_rows(connected_components(edges_df), expected.items())


def test_hot_spot_basins_follow_long_gradient_to_peak(spark):
    points_df = make_points_df(
        spark, [(x + 0.5, 0.5) for x in range(40) for _ in range(x + 1)]
    )
    assert_same_rows(
        hot_spot_basins(points_df, TEST_GRID),
        [(x, 0, x + 1, 39, 0, 39 - x, 820) for x in range(40)],
    )


@pytest.mark.parametrize("peak", [6000, 150_000])
def test_nested_clusters_find_sparse_cluster_and_two_adjacent_dense_clusters(
    spark, peak
):
    rng = np.random.default_rng(0)
    blob_specs = [
        ((-74.100, 40.70), 0.002, peak),
        ((-74.086, 40.70), 0.002, peak),
        ((-73.85, 40.85), 0.003, 250),
    ]
    blobs = [
        rng.normal(centre, stddev, (count, 2)) for centre, stddev, count in blob_specs
    ]
    noise = rng.uniform((-74.5, 40.5), (-73.7, 40.9), (600, 2))
    cells_pdf = find_nested_density_clusters(
        make_points_df(spark, np.vstack([*blobs, noise]))
    ).toPandas()
    labels = cells_pdf.set_index(["x", "y"]).cluster_id.fillna(-1)

    def get_labels(points):
        return labels.loc[
            [tuple(cell) for cell in np.floor(points / 0.001).astype(int).tolist()]
        ]

    top_label_shares = [
        get_labels(blob).value_counts(normalize=True).head(1) for blob in blobs
    ]
    assert sorted(share.index[0] for share in top_label_shares) == [0, 1, 2]
    assert all(share.iloc[0] > 0.9 for share in top_label_shares)
    assert (get_labels(noise) == -1).mean() > 0.95


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_nested_clusters_return_one_row_per_non_empty_cell(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cells_pdf = reports.nested_density_clusters(spark, data_dir).toPandas()
    assert_same_rows(
        cells_pdf[["x", "y", "point_count"]].itertuples(index=False),
        reports.hot_spot_basins(spark, data_dir)
        .select("x", "y", "point_count")
        .collect(),
    )
    cluster_sizes = cells_pdf.groupby("cluster_id").point_count.sum()
    assert len(cluster_sizes) >= 4 and cluster_sizes.min() >= 10


def test_cluster_splits_only_if_children_are_more_stable(spark):
    def select_regions(child_share):
        rows = [
            (1, None, 0, 0.5),
            (2, 1, 1, 0.5),
            (3, 2, 2, child_share),
            (4, 2, 2, child_share),
            (5, 4, 3, child_share),
        ]
        clusters_df = select_stable_clusters(
            make_df(
                spark, rows, "region bigint, parent bigint, level bigint, share double"
            )
        )
        return [
            row.region
            for row in clusters_df.orderBy("stability", ascending=False).collect()
        ]

    assert select_regions(0.05) == [1]
    assert select_regions(0.25) == [4, 3]


def test_outlines_handle_island_inside_hole(spark):
    distances = {
        (x, y): max(abs(x - 5), abs(y - 5)) for x, y in product(range(11), repeat=2)
    }
    scored_df = make_df(
        spark,
        [
            (*cell, 1, {0: 1.7, 2: 3.0}.get(distance, 0.0))
            for cell, distance in distances.items()
        ],
        SCORED_CELLS_SCHEMA,
    )
    outlines_df = trace_region_outlines(scored_df, TEST_GRID).select(
        "confidence", "square_count", "hole_count"
    )
    assert_same_rows(outlines_df, [(90, 16, 1), (90, 1, 0), (95, 16, 1), (99, 16, 1)])


def test_outlines_contain_exactly_the_hot_cells_for_random_scores(spark):
    scores = np.random.default_rng(0).uniform(0, 4, (14, 14))
    scored_df = make_df(
        spark,
        [(x, y, 1, float(score)) for (x, y), score in np.ndenumerate(scores)],
        SCORED_CELLS_SCHEMA,
    )
    outlines = trace_region_outlines(scored_df, TEST_GRID).collect()
    for confidence, threshold in [(90, 1.6449), (95, 1.96), (99, 2.5758)]:
        polygons = [
            list(map(np.array, row.rings))
            for row in outlines
            if row.confidence == confidence
        ]
        for exterior, *holes in polygons:
            assert (exterior[0] == exterior[-1]).all() and signed_area(exterior) > 0
            assert all(
                signed_area(hole) < 0 and holds([exterior], *hole[0]) for hole in holes
            )
        for (x, y), score in np.ndenumerate(scores):
            assert sum(holds(rings, x + 0.5, y + 0.5) for rings in polygons) == (
                score >= threshold
            )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_hot_region_outlines_contain_hot_cells_and_match_geojson_export(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    outlines = (
        reports.hot_region_outlines(spark, data_dir, str(tmp_path / "map"))
        .where("confidence = 99")
        .collect()
    )
    features = [
        json.loads(line)
        for part_file in tmp_path.glob("map/part-*")
        for line in part_file.read_text().splitlines()
    ]
    exported_polygons = [
        feature["geometry"]["coordinates"]
        for feature in features
        if feature["properties"]["confidence"] == 99
    ]
    assert sorted(exported_polygons) == sorted(
        [ring.tolist() for ring in parse_wkt_rings(row.wkt)] for row in outlines
    )
    scored_df = getis_ord_scores(
        count_by_cell(inputs.load_points(spark, data_dir), CITY_GRID),
        CITY_GRID,
        include_empty=True,
    )
    hot_cells = scored_df.where("gi_score >= 2.5758").collect()
    assert sum(row.square_count for row in outlines) == len(hot_cells) > 0
    for cell in hot_cells:
        assert any(
            holds(parse_wkt_rings(row.wkt), (cell.x + 0.5) / 100, (cell.y + 0.5) / 100)
            for row in outlines
        )
