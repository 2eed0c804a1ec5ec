"""Tests that sample- and sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbheat.operators.estimates import find_frequent_positions, sample_lines
from kerbheat.operators.parsing import parse_rectangles
from kerbheat.operators.zone_history import count_distinct_cabs
from kerbheat.queries import cells, inputs, trips, zone_history, zones
from kerbheat.queries.inputs import PERIOD_EVENTS_SQL, POINTS_SQL
from kerbheat.sources.tables import read_table
from kerbheat.sources.trip_files import read_archive
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    run_sql_to_pandas,
    write_tables,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sample_trip_files_writes_uniform_ten_percent_of_each_file(
    spark, data_dir, tmp_path
):
    lines = run_sql("SELECT * FROM trip_lines ORDER BY line_id", data_dir)[1]
    sample = collect_rows(
        trips.sample_trip_files(spark, data_dir, str(tmp_path / "sample"))
    )
    assert len(set(sample)) == len(sample) and set(sample) <= set(lines)
    for file_name, line_count in Counter(line[1] for line in lines).items():
        first_half = [line for line in lines if line[1] == file_name][: line_count // 2]
        assert sum(row[1] == file_name for row in sample) == math.ceil(line_count / 10)
        assert (
            abs(len(set(first_half) & set(sample)) - len(first_half) / 10)
            <= 2 * math.sqrt(len(first_half)) + 3
        )
    assert_same_rows(
        read_archive(spark, str(tmp_path / "sample")),
        [(file_name, text or "") for _, file_name, text in sample],
    )


def test_sample_depends_on_seed_but_not_row_order(spark, small_dir):
    lines_df = read_table(spark, small_dir, "trip_lines")
    sample = set(collect_rows(sample_lines(lines_df)))
    assert (
        set(
            collect_rows(
                sample_lines(
                    lines_df.repartition(5).sortWithinPartitions(F.desc("line_id"))
                )
            )
        )
        == sample
    )
    assert set(collect_rows(sample_lines(lines_df, seed=1))) != sample


def test_sampled_zone_counts_are_within_tolerance(spark, data_dir):
    exact_counts = {
        rectangle: count
        for rectangle, count, *_ in run_sql(zones.ZONE_DENSITY_SQL, data_dir)[1]
    }
    estimates = collect_rows(zones.sampled_hot_zones(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(exact_counts)
    for rectangle, estimate, error in estimates:
        assert abs(estimate - exact_counts[rectangle]) <= (
            15 * math.sqrt(exact_counts[rectangle]) + 30
            if exact_counts[rectangle]
            else 0
        )
        assert error == pytest.approx(3 * math.sqrt(estimate))


def test_sampled_neighbourhood_sums_are_ranked_and_within_tolerance(spark, data_dir):
    exact_sums = {
        (x, y, z): total
        for x, y, z, _, total in run_sql(cells.NEIGHBOURHOOD_SUMS_SQL, data_dir)[1]
    }
    ranking = sorted(collect_rows(cells.sampled_hot_cells(spark, data_dir)))
    assert [row[0] for row in ranking] == list(range(1, 51))
    assert ranking == sorted(ranking, key=lambda row: (-row[4], row[1:4]))
    for _, x, y, z, estimate in ranking:
        assert (
            abs(estimate - exact_sums[x, y, z])
            <= 15 * math.sqrt(exact_sums[x, y, z]) + 30
        )


def test_monthly_envelope_quantiles_are_observed_values_within_rank_error(
    spark, data_dir
):
    sql = f"WITH {PERIOD_EVENTS_SQL} SELECT date_trunc('month', ts)::DATE AS month, lon, lat FROM events"
    points_by_month = dict(
        list(
            run_sql_to_pandas(sql, data_dir)
            .query("lon != 0 or lat != 0")
            .groupby("month")
        )
    )
    envelopes = trips.approx_clip_envelope(spark, data_dir).collect()
    expected_counts = {month: len(rows) for month, rows in points_by_month.items()}
    assert {row.pickup_month: row.point_count for row in envelopes} == expected_counts
    for row in envelopes:
        for axis in ("lon", "lat"):
            values = np.sort(points_by_month[row.pickup_month][axis])
            for prefix, quantile in [("low", 0.005), ("median", 0.5), ("high", 0.995)]:
                ranks = np.flatnonzero(values == row[f"{prefix}_{axis}"]) + 1
                assert (
                    np.abs(ranks - quantile * len(values)).min()
                    <= 0.001 * len(values) + 1
                )


def test_distinct_cab_estimates_are_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {zone_history.ZONE_EVENTS_SQL}
        SELECT rectangle, date_trunc('month', ts)::DATE, list(cab_id) FROM zone_events GROUP BY ALL ORDER BY 2
    """
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(zone_history.approx_zone_cabs(spark, data_dir))
    }
    cabs_to_date = {}
    for rectangle, month, cab_ids in run_sql(sql, data_dir)[1]:
        point_count, *cab_estimates = estimates.pop((rectangle, month))
        cabs_to_date[rectangle] = cabs_to_date.get(rectangle, set()) | set(cab_ids)
        assert point_count == len(cab_ids)
        for estimate, distinct_cabs in zip(
            cab_estimates, (set(cab_ids) - {None}, cabs_to_date[rectangle] - {None})
        ):
            assert abs(estimate - len(distinct_cabs)) <= (
                max(0.05 * len(distinct_cabs), 2) if distinct_cabs else 0
            )
    assert not estimates


@pytest.mark.parametrize(
    ("one_in", "limits"), [(20_000, None), (200, None), (40, "as_if_huge")]
)
def test_frequent_positions_include_heavy_hitters_and_exclude_rare_positions(
    spark, request, data_dir, one_in, limits
):
    if limits:
        request.getfixturevalue(limits)
    exact_counts = Counter(
        run_sql(f"WITH {POINTS_SQL} SELECT lon, lat FROM points", data_dir)[1]
    )
    error_bound = max(3, exact_counts.total() / one_in)
    rows = collect_rows(
        find_frequent_positions(inputs.load_points(spark, data_dir), one_in)
    )
    estimates = {(lon, lat): count for lon, lat, count in rows}
    assert len(estimates) == len(rows) > 0
    assert {
        position for position, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimates)
    for position, count in estimates.items():
        assert (
            abs(count - exact_counts[position]) <= error_bound <= exact_counts[position]
        )


def test_distinct_cab_counts_are_unaffected_by_duplicates_and_repartitioning(spark):
    ts_expr = "make_timestamp_ntz(2012, 1 + id div 6000, 1, 8, 0, 0) AS ts"
    events_df = spark.range(18_000).selectExpr(
        "1D AS lon", "1D AS lat", ts_expr, "nullif(id * 7 % 9001, 0) AS cab_id"
    )
    zones_df = parse_rectangles(make_df(spark, [("0,0,2,2",)], "rectangle string"))
    for input_df in (
        events_df,
        events_df.union(events_df.sample(0.7, 1)).repartition(13),
    ):
        counts_df = (
            count_distinct_cabs(input_df, zones_df)
            .orderBy("pickup_month")
            .select("cab_count", "cabs_to_date")
        )
        assert collect_rows(counts_df) == [(5999, 5999), (5999, 9000), (6000, 9000)]


def test_sampled_counts_are_monotonic_for_nested_zones(spark, tmp_path):
    nested_zones = [f"0,0,{50 + step / 10},1" for step in range(40)]
    points = [{"pickup_point": f"({n / 100},0)"} for n in range(6000)]
    data_dir = write_tables(
        tmp_path, trips=points, zones=[(rectangle,) for rectangle in nested_zones]
    )
    estimates = {
        rectangle: count
        for rectangle, count, _ in collect_rows(
            zones.sampled_hot_zones(spark, data_dir)
        )
    }
    assert all(
        estimates[inner] <= estimates[outer] for inner, outer in pairwise(nested_zones)
    )
    assert estimates[nested_zones[0]] < estimates[nested_zones[-1]]


def test_sampled_ranking_includes_cells_above_cutoff_by_error_margin(spark, tmp_path):
    counts = {
        (-7440 + 3 * (n // 10), 4055 + 3 * (n % 10)): 150 if n % 4 else 900
        for n in range(80)
    }
    points = [
        {
            "pickup_point": f"({(x + 0.5) / 100},{(y + 0.5) / 100})",
            "pickup_time": "2012-01-15 08:00:00",
        }
        for (x, y), count in counts.items()
        for _ in range(count)
    ]
    ranking = collect_rows(
        cells.sampled_hot_cells(spark, write_tables(tmp_path, trips=points))
    )
    cutoff = min(row[4] for row in ranking)
    required_cells = {
        cell
        for cell, count in counts.items()
        if count - 15 * math.sqrt(count) - 30 > cutoff
    }
    assert (
        len(ranking) == 50
        and required_cells
        and required_cells <= {row[1:3] for row in ranking}
    )
