"""Spatial joins and the greedy zone cover match brute-force reference implementations."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbheat.functions.tiles import FINEST_LEVEL
from kerbheat.operators.parsing import parse_rectangles
from kerbheat.operators.rectangle_index import RectangleIndex, choose_levels
from kerbheat.operators.zone_cover import greedy_zone_cover
from kerbheat.operators.zones import hot_zones, points_in_rectangle, sort_zones
from kerbheat.queries import inputs
from kerbheat.queries.inputs import CONTAINS_SQL, POINTS_SQL, ZONES_SQL
from tests.support import (
    assert_same_rows,
    make_df,
    make_points_df,
    collect_rows,
    run_sql,
)

BOXES_SCHEMA = (
    "id bigint, min_lon double, min_lat double, max_lon double, max_lat double"
)
POINTS = [(0, 0), (1, 1), (1, 1), (2, 1.5), (3.000001, 3), (5, 5), (-1, -1)]
ZONES = [
    "0,0,2,2",
    "0,0,2,2",
    "3,3,1,1",
    "5,5,5,5",
    "10,10,11,11",
    "-2,-2,-1,-1",
    "-1,-1,0,0",
]


def make_zones_df(spark, rectangles):
    return parse_rectangles(
        make_df(spark, [(text,) for text in rectangles], "rectangle string")
    )


def make_random_boxes(seed, count):
    """Generate boxes of widely varying sizes, aligned to tile boundaries so that many touch without overlapping."""
    rng = np.random.default_rng(seed)
    corners = rng.integers(-40, 40, (count, 2)) / 16
    sizes = np.floor(2 ** rng.uniform(-2, 8, (count, 1)) * rng.random((count, 2))) / 16
    return [
        (box_id, *box)
        for box_id, box in enumerate(np.hstack([corners, corners + sizes]).tolist())
    ]


def test_zone_bounds_are_inclusive_and_duplicate_zones_count_twice(spark):
    counts = sort_zones(
        hot_zones(make_points_df(spark, POINTS), make_zones_df(spark, ZONES))
    )
    assert collect_rows(counts.select("rectangle", "point_count")) == [
        ("-1,-1,0,0", 2),
        ("-2,-2,-1,-1", 1),
        ("0,0,2,2", 8),
        ("3,3,1,1", 3),
        ("5,5,5,5", 1),
    ]


def test_include_empty_returns_zones_without_points(spark):
    counts = hot_zones(
        make_points_df(spark, POINTS), make_zones_df(spark, ZONES), include_empty=True
    )
    assert ("10,10,11,11", 1, 0) in collect_rows(counts)


@pytest.mark.parametrize("rectangle", ["1,1,3,3", "3,1,1,3", " 3 , 3 , 1 , 1 ,note"])
def test_range_query_accepts_corners_in_any_order(spark, rectangle):
    assert_same_rows(
        points_in_rectangle(make_points_df(spark, POINTS), rectangle),
        [(1, 1), (1, 1), (2, 1.5)],
    )


@pytest.mark.parametrize("rectangle", ["1,1,3", "1,x,1,3,3", "1,1,NaN,3", "1,1,3,91"])
def test_range_query_rejects_malformed_rectangle(spark, rectangle):
    with pytest.raises(ValueError, match="malformed rectangle"):
        points_in_rectangle(make_points_df(spark, POINTS), rectangle)


@pytest.mark.parametrize("seed", range(3))
def test_join_points_returns_each_containing_rectangle_once(spark, seed):
    boxes = make_random_boxes(seed, 300)
    points = (np.random.default_rng(seed).integers(-90, 90, (300, 2)) / 32).tolist()
    pairs = RectangleIndex.build(
        make_df(spark, boxes, BOXES_SCHEMA), "box"
    ).join_points(make_points_df(spark, points))
    expected = [
        (x, y, box_id)
        for x, y in points
        for box_id, x0, y0, x1, y1 in boxes
        if x0 <= x <= x1 and y0 <= y <= y1
    ]
    assert_same_rows(pairs.select("lon", "lat", "box.id"), expected)


@pytest.mark.parametrize("seed", range(3))
def test_join_rectangles_returns_each_intersecting_pair_once(spark, seed):
    left = make_random_boxes(seed, 250)
    right = make_random_boxes(seed + 10, 40)
    index = RectangleIndex.build(make_df(spark, left, BOXES_SCHEMA), "a")
    pairs = index.join_rectangles(
        RectangleIndex.build(make_df(spark, right, BOXES_SCHEMA), "b")
    )
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    ]
    assert_same_rows(pairs.select("a.id", "b.id").toDF("a", "b"), expected)


@given(
    st.dictionaries(
        st.integers(FINEST_LEVEL + 1, 9), st.integers(1, 10**10), min_size=1
    )
)
def test_tile_count_is_bounded_for_any_size_distribution(counts):
    levels = choose_levels(counts)
    for size, count in counts.items():
        tile_count = count * (2 ** max(size - levels[size], 0) + 1) ** 2
        assert levels[size] >= FINEST_LEVEL
        assert tile_count <= max(9 * max(counts.values()), 4096)


@pytest.mark.parametrize(
    ("tables", "shortlist"), [("small_dir", 64), ("small_dir", 8), ("odd_dir", 3)]
)
def test_zone_cover_matches_greedy_reference_for_any_shortlist_size(
    spark, request, tables, shortlist
):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        WITH {POINTS_SQL}, {ZONES_SQL}
        SELECT rectangle, list(n) FROM (SELECT *, row_number() OVER () AS n FROM points)
        JOIN distinct_zones ON {CONTAINS_SQL} GROUP BY rectangle
    """
    points_by_zone = {
        rectangle: set(point_ids) for rectangle, point_ids in run_sql(sql, data_dir)[1]
    }
    covered, expected = set(), []
    for pick in range(1, 21):
        best_zone = min(
            points_by_zone,
            key=lambda zone: (-len(points_by_zone[zone] - covered), zone.encode()),
        )
        if gain := len(points_by_zone[best_zone] - covered):
            covered |= points_by_zone[best_zone]
            expected.append((pick, best_zone, gain, len(covered)))
    picks = greedy_zone_cover(
        inputs.load_points(spark, data_dir),
        inputs.zones(spark, data_dir),
        shortlist=shortlist,
    )
    assert_same_rows(picks, expected)
