"""Tests for distance joins against a brute-force search over all stands."""

import numpy as np
import pytest

from kerbheat.operators.proximity import nearest_stand, count_points_near_stands
from tests.support import assert_same_rows, make_df, make_points_df

STANDS_SCHEMA = "stand_id bigint, lon double, lat double"

RNG = np.random.default_rng(0)
LAYOUTS = {
    "lattice with ties and repeats": RNG.integers(0, 8, (90, 2)) / 4,
    "town with a stray stand": np.vstack([RNG.normal(1, 0.2, (150, 2)), [[-170, 80]]]),
    "one kerb": np.column_stack([1 + np.arange(60) / 1e6, np.ones(60)]),
    "single stand": np.array([[1.0, 1.0]]),
}
POINTS = np.vstack(
    [
        RNG.integers(-4, 20, (200, 2)) / 8,
        RNG.normal(1, 0.5, (300, 2)),
        [[180, -90], [-180, 90]] * 2,
    ]
)


def make_stands_df(spark, positions):
    return make_df(
        spark,
        [(stand_id, *position) for stand_id, position in enumerate(positions)],
        STANDS_SCHEMA,
    )


@pytest.mark.parametrize("few_sites", [1000, 0])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_nearest_stand_matches_brute_force(spark, layout, few_sites):
    offsets = POINTS[:, None] - LAYOUTS[layout]
    distances = np.sqrt((offsets * offsets).sum(axis=2))
    expected = zip(
        *POINTS.T.tolist(),
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist()
    )
    stands_df = make_stands_df(spark, LAYOUTS[layout].tolist())
    assert_same_rows(
        nearest_stand(make_points_df(spark, POINTS), stands_df, few_sites), expected
    )


def test_nearest_stand_preserves_points_when_stands_are_empty(spark):
    assert_same_rows(
        nearest_stand(make_points_df(spark, [(1, 2)]), make_stands_df(spark, [])),
        [(1, 2, None, None)],
    )


def test_count_points_near_stands_radius_is_inclusive(spark):
    points_df = make_points_df(spark, [(0.375, 0.5), (0.625, 0), (0.5, 0.5), (0, 0)])
    stands_df = make_stands_df(spark, [(0.0, 0.0), (-0.0, 0.0), (9.0, 9.0)])
    assert_same_rows(
        count_points_near_stands(points_df, stands_df, 0.625),
        [(0, 3, 1.25 / 3), (1, 3, 1.25 / 3), (2, 0, None)],
    )
