"""Report tests on small synthetic tables, with expected values computed by hand or on dense NumPy grids, not SQL."""

import math
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from kerbheat.queries.catalog import REPORTS
from tests.support import assert_same_rows, collect_rows, write_tables

# The first day of one of the seven-day buckets used by weekly reports.
THURSDAY = datetime(2012, 1, 5, 8)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_rows(
        REPORTS[name].run(spark, write_tables(tmp_path, **tables))
    )


@pytest.fixture(params=["usual", "huge"])
def either_plan(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def make_pickups(lon, lat, count=1, time=THURSDAY, **extra_fields):
    return [
        {"pickup_point": f"({lon},{lat})", "pickup_time": str(time), **extra_fields}
    ] * count


def make_pickups_in_square(x, y, count=1, time=THURSDAY, step=0.01):
    return make_pickups((x + 0.5) * step, (y + 0.5) * step, count, time)


def zones(*rectangles):
    return [(rectangle,) for rectangle in rectangles]


def compute_neighborhood_sums(counts, radius=1):
    window = sliding_window_view(
        np.pad(counts, radius), (2 * radius + 1,) * counts.ndim
    )
    return window.sum(axis=tuple(range(counts.ndim, 2 * counts.ndim)))


@pytest.fixture(scope="module")
def cube():
    """Return day-of-month cube counts, concentrated in two opposite corners, and the trips that produce them."""
    rng = np.random.default_rng(0)
    counts = np.zeros((81, 41, 31), int)
    counts[:3, :3, :3], counts[-2:, -2:, -2:] = rng.integers(
        0, 4, (3, 3, 3)
    ), rng.integers(0, 90, (2, 2, 2))
    counts[40, 20, 15] = 1
    trips = [
        trip
        for x, y, z in np.argwhere(counts).tolist()
        for trip in make_pickups_in_square(
            x - 7450, y + 4050, counts[x, y, z], datetime(2012, 1, z + 1)
        )
    ]
    return counts, trips


GEOFENCES = [
    (1, "0,0,2,2", None, datetime(2012, 1, 2)),
    (2, "2,2,0,0", datetime(2012, 1, 2), None),
    (3, "2,2,3,3", datetime(2012, 1, 3), datetime(2012, 1, 1)),
    (4, "5,5,5,5", None, None),
    (5, "7,7,8,8", None, None),
    (6, "1,1,x,2", None, None),
]
GEOFENCE_TRIPS = [
    *make_pickups(1, 1, 2, datetime(2012, 1, 1, 23, 59, 59)),
    *make_pickups(2, 2, 1, datetime(2012, 1, 2)),
    *make_pickups(5, 5),
    *make_pickups(0.5, 2.5),
]


def test_geofence_bounds_are_inclusive_and_identical_geofences_have_equal_counts(
    report, either_plan
):
    assert_same_rows(
        report("hot_geofences", trips=GEOFENCE_TRIPS, geofences=GEOFENCES),
        [(1, 3), (2, 3), (3, 1), (4, 1)],
    )


def test_geofence_validity_includes_start_and_excludes_end(report, either_plan):
    before_midnight = datetime(2012, 1, 1, 23, 59, 59)
    midnight = datetime(2012, 1, 2)
    matched_rows = [
        (1, 2, before_midnight, before_midnight),
        (2, 1, midnight, midnight),
        (4, 1, THURSDAY, THURSDAY),
    ]
    counts = report("active_geofence_counts", trips=GEOFENCE_TRIPS, geofences=GEOFENCES)
    assert_same_rows(counts, [*matched_rows, (3, 0, None, None), (5, 0, None, None)])


def test_dissolve_merges_geofences_sharing_a_corner_and_excludes_pickups_in_gaps(
    report,
):
    areas = [(1, 3, 0, 0, 3, 3, 3), (4, 1, 5, 5, 5, 5, 1), (5, 1, 7, 7, 8, 8, 0)]
    assert_same_rows(
        report("dissolve_geofences", trips=GEOFENCE_TRIPS, geofences=GEOFENCES), areas
    )


def test_zone_overlaps_include_overlapping_touching_and_contained_geofences(report):
    overlaps = report(
        "geofence_zone_overlaps",
        geofences=GEOFENCES,
        zones=zones("1,0.5,7,7", "1,0.5,7,7", "9,9,9,9"),
    )
    expected = [
        (1, 1.5, False),
        (2, 1.5, False),
        (3, 1, True),
        (4, 0, True),
        (5, 0, False),
    ]
    assert_same_rows(
        overlaps,
        [
            (fence_id, "1,0.5,7,7", area, is_inside)
            for fence_id, area, is_inside in expected
        ],
    )


def test_zone_flows_count_every_matching_origin_destination_pair(report):
    west, east = "0,0,1,1", "1,0,2,1"
    trips = [
        *make_pickups(1, 1, 2, dropoff_point="(2,0)", fare_cents=500),
        *make_pickups(0, 0, dropoff_point="(2,1)", fare_cents=-100),
        *make_pickups(0, 0, dropoff_point="(0,1)"),
        *make_pickups(0, 0, dropoff_point="(9,9)", fare_cents=1),
        *make_pickups(0, 0, fare_cents=1),
    ]
    flows = report("zone_flows", trips=trips, zones=zones(west, west, east))
    assert_same_rows(
        flows, [(west, east, 3, 900), (east, east, 2, 1000), (west, west, 1, None)]
    )


def test_zones_sharing_a_corner_are_neighbors(report):
    chain = "0,0,1,1", "1,1,2,2", "2,2,3,3"
    scores = report("zone_getis_ord", trips=make_pickups(0, 0, 3), zones=zones(*chain))
    assert_same_rows(
        scores,
        [
            (chain[0], 3, 2, 3, 0.5**0.5),
            (chain[1], 0, 3, 3, None),
            (chain[2], 0, 2, 0, -(2**0.5)),
        ],
    )


def test_spike_must_strictly_exceed_three_standard_deviations(report):
    trips = []
    for lon, baseline_counts, last_count in (
        (0, (0, 4), 8),
        (2, (0, 4), 9),
        (4, (0, 0), 4),
        (6, (0, 0), 5),
    ):
        for day, count in enumerate([*baseline_counts * 14, last_count]):
            trips += make_pickups(lon, 0, count, THURSDAY + timedelta(days=day))
    rectangles = zones(*(f"{lon},0,{lon + 1},1" for lon in (0, 2, 4, 6)))
    spikes = report(
        "zone_demand_spikes", trips=trips + make_pickups(50, 50), zones=rectangles
    )
    assert_same_rows(
        spikes,
        [
            ("2,0,3,1", date(2012, 2, 2), 9, 2.0, 2.0),
            ("6,0,7,1", date(2012, 2, 2), 5, 0.0, 0.0),
        ],
    )


def test_tied_zones_share_rank_and_empty_month_resets_previous_rank(report):
    a, b, c = "0,0,0,0", "1,0,1,0", "2,0,2,0"
    december = date(2011, 12, 1)
    january = date(2012, 1, 1)
    february = date(2012, 2, 1)
    counts = {december: (2, 2, 1), january: (0, 1, 3), february: (4, 0, 0)}
    trips = [
        trip
        for month in counts
        for lon in range(3)
        for trip in make_pickups(lon, 0, counts[month][lon], f"{month} 0:0:0")
    ]
    expected = [
        *(
            (zone, december, count, rank, None, count)
            for zone, count, rank in ((a, 2, 1), (b, 2, 1), (c, 1, 3))
        ),
        (b, january, 1, 2, 1, -1),
        (c, january, 3, 1, 3, 2),
        (a, february, 4, 1, None, 4),
    ]
    assert_same_rows(
        report("zone_monthly_ranking", trips=trips, zones=zones(a, b, c)), expected
    )


def test_stuck_meter_run_is_split_by_correction_but_not_by_malformed_trip(report):
    points = ["(0,0)", "(0.0,-0)", "no fix", "(0,0)", "0e0,0", "(0,0)", *["(1,1)"] * 9]
    trips = [
        {
            "trip_id": n,
            "cab_id": 7,
            "pickup_point": point,
            "pickup_time": f"2012-1-1 {n // 2}:0:0",
        }
        for n, point in enumerate(points)
    ]
    versions = [{**trip, "received_at": THURSDAY} for trip in trips * 2]
    versions.append(
        {
            **trips[10],
            "pickup_point": "(2,2)",
            "received_at": THURSDAY + timedelta(days=1),
        }
    )
    expected_run = (7, 0, 0.0, 0.0, datetime(2012, 1, 1), datetime(2012, 1, 1, 2), 5)
    assert report("stuck_meter_runs", trips=versions) == [expected_run]


def make_weekly_trips(series):
    """Build trips from each square's weekly counts, padded with a first and last week that reports exclude."""
    first, last = (
        make_pickups_in_square(-7371, 4089, 1, THURSDAY + timedelta(weeks=week))
        for week in (-1, len(series[-7400]))
    )
    return (
        first
        + last
        + [
            trip
            for x, counts in series.items()
            for week, count in enumerate(counts)
            for trip in make_pickups_in_square(
                x, 4070, count, THURSDAY + timedelta(weeks=week)
            )
        ]
    )


def test_emerging_hot_spots_are_classified_by_weekly_history(report):
    series = {
        -7400: (1, 1, 1, 1),
        -7405: (1, 1, 1, 0),
        -7410: (0, 0, 0, 1),
        -7415: (0, 0, 1, 1),
        -7420: (1, 0, 1, 1),
    }
    patterns = zip(series, ("persistent", "former", "new", "consecutive", "sporadic"))
    expected = [(x, 4070, sum(series[x]), pattern) for x, pattern in patterns]
    assert_same_rows(
        report("emerging_hot_spots", trips=make_weekly_trips(series)), expected
    )


def test_trends_handle_ties_and_empty_weeks(report):
    trends = report(
        "square_demand_trends",
        trips=make_weekly_trips(
            {-7400: (1, 2, 4, 8), -7405: (3, 0, 0, 0), -7410: (2,) * 4}
        ),
    )
    increasing = (6, 5 / math.sqrt(156 / 18), (2 + 7 / 3) / 2)
    decreasing = (-3, -2 / math.sqrt((156 - 66) / 18), -0.5)
    assert_same_rows(
        trends,
        [
            (-7400, 4070, *increasing),
            (-7405, 4070, *decreasing),
            (-7410, 4070, 0, 0.0, 0.0),
        ],
    )


def test_best_placement_stays_within_grid_and_breaks_ties_by_lowest_corner(report):
    hour_8_squares = [
        (-74000, 40700, 2),
        (-73991, 40709, 2),
        (-73990, 40700, 1),
        (-73800, 40600, 4),
    ]
    trips = [
        trip
        for x, y, count in hour_8_squares
        for trip in make_pickups_in_square(x, y, count, step=0.001)
    ]
    trips += make_pickups_in_square(
        -74498, 40909, 1, THURSDAY.replace(hour=23), 0.001
    ) + make_pickups_in_square(-74501, 40700, 9, step=0.001)
    placements = report("best_zone_placement", trips=trips)
    assert_same_rows(
        placements, [(8, -74000, 40700, 4, 4 / 9), (23, -74500, 40900, 1, 1.0)]
    )


def test_adaptive_zone_splits_only_above_ten_pickups(report):
    squares = [
        (-744997, 405002, 11),
        (-745000, 405000, 4),
        (-744999, 405001, 6),
        (-740904, 405000, 10),
    ]
    blocks = report(
        "adaptive_zones",
        trips=[
            trip
            for x, y, n in squares
            for trip in make_pickups_in_square(x, y, n, step=0.0001)
        ],
    )
    assert_same_rows(
        blocks,
        [
            (-744997, 405002, 1, 11),
            (-745000, 405000, 2, 10),
            (-740904, 405000, 4096, 10),
        ],
    )


def test_shared_border_square_is_assigned_to_lowest_cluster_id(report):
    # Keys are (dx, dy, count), offset from a base square; (5, 0) is exactly five squares from both (0, 0) and (8, 4).
    west, east = (-740002, 407000), (-739992, 407004)
    labels = {
        (-2, 0, 1): ("core", *west),
        (-1, 0, 3): ("core", *west),
        (0, 0, 1): ("core", *west),
        (5, 0, 1): ("border", *west),
        (8, 4, 1): ("core", *east),
        (9, 4, 3): ("border", *east),
        (30, 0, 4): ("noise", None, None),
    }
    trips = [
        trip
        for dx, dy, n in labels
        for trip in make_pickups_in_square(dx - 740000, dy + 407000, n, step=0.0001)
    ]
    expected = [
        (dx - 740000, dy + 407000, n, *label) for (dx, dy, n), label in labels.items()
    ]
    assert_same_rows(report("pickup_density_clusters", trips=trips), expected)


def test_global_autocorrelation_matches_dense_reference(report, cube):
    counts, trips = cube
    neighbor_counts = compute_neighborhood_sums(np.ones_like(counts)) - 1
    deviations = counts - counts.mean()
    pair_count = int(neighbor_counts.sum())
    sum_of_squares = (deviations**2).sum()
    cross_product_sum = (counts * (compute_neighborhood_sums(counts) - counts)).sum()
    moran_i = (
        counts.size
        * (deviations * (compute_neighborhood_sums(deviations) - deviations)).sum()
        / (pair_count * sum_of_squares)
    )
    geary_c = (
        (counts.size - 1)
        * ((neighbor_counts * counts**2).sum() - cross_product_sum)
        / (pair_count * sum_of_squares)
    )
    general_g = cross_product_sum / (counts.sum() ** 2 - (counts**2).sum())
    assert_same_rows(
        report("global_autocorrelation", trips=trips),
        [(pair_count, moran_i, geary_c, general_g)],
    )


def test_local_moran_matches_dense_reference(report, cube):
    counts, trips = cube
    spatial_lags = (compute_neighborhood_sums(counts) - counts) / (
        compute_neighborhood_sums(np.ones_like(counts)) - 1
    )
    mean = counts.mean()
    expected = []
    for x, y, z in np.argwhere(counts):
        count, lag = counts[x, y, z], spatial_lags[x, y, z]
        quadrant = "".join("H" if value > mean else "L" for value in (count, lag))
        expected.append(
            (
                x - 7450,
                y + 4050,
                z + 1,
                count,
                lag,
                (count - mean) * (lag - mean) / counts.var(),
                quadrant,
            )
        )
    assert_same_rows(report("local_moran_clusters", trips=trips), expected)


def test_zone_hot_cell_share_matches_dense_reference(report, cube):
    counts, trips = cube
    weights = compute_neighborhood_sums(np.ones_like(counts))
    n = counts.size
    std_error = counts.std() * np.sqrt((n * weights - weights**2) / (n - 1))
    scores = (compute_neighborhood_sums(counts) - counts.mean() * weights) / std_error
    expected = []
    for rectangle, x_slice in (
        ("-74.48,40,-74,41", slice(2, 50)),
        ("-74.2,40,-74,41", slice(30, 50)),
    ):
        zone_counts = counts[x_slice]
        zone_scores = scores[x_slice]
        hot_count = zone_counts[zone_scores >= 1.96].sum()
        expected.append(
            (
                rectangle,
                zone_counts.sum(),
                hot_count,
                hot_count / zone_counts.sum(),
                zone_scores[zone_counts > 0].max(),
            )
        )
    assert 0 < expected[0][3] < 1
    zone_rows = zones("0,0,1,1", *(row[0] for row in expected))
    assert_same_rows(
        report("zone_hot_cell_share", trips=trips, zones=zone_rows), expected
    )


def test_space_time_scan_matches_brute_force(report, cube):
    counts, trips = cube
    total, expected = counts.sum(), []
    for start in np.flatnonzero(counts.sum(axis=(0, 1))).tolist():
        candidates = []
        for radius, days in product(range(3), (1, 2, 3)):
            window_counts = counts[:, :, start : start + days].sum(axis=2)
            observed = compute_neighborhood_sums(window_counts, radius)
            baseline = (
                compute_neighborhood_sums(counts.sum(axis=2), radius)
                * window_counts.sum()
                / total
            )
            for x, y in np.argwhere(observed > baseline):
                c, e = observed[x, y], baseline[x, y]
                score = c * math.log(c / e) + (total - c) * math.log(
                    (total - c) / (total - e)
                )
                candidates.append((-score, radius, days, x - 7450, y + 4050, c, e))
        score, radius, days, x, y, c, e = min(candidates)
        expected.append((date(2012, 1, start + 1), days, x, y, radius, c, e, -score))
    assert_same_rows(report("space_time_scan", trips=trips), expected)
