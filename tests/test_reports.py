"""Tests that reports match their reference SQL, where defined, on typical, edge-case and empty tables."""

import pytest

from kerbheat.queries.catalog import REPORTS
from tests.support import assert_matches_sql

REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if report.sql]
REPORTS_WITH_LARGE_INPUT_PATH = [
    "active_geofence_counts",
    "assign_smallest_zone",
    "dissolve_geofences",
    "geofence_zone_overlaps",
    "hot_geofences",
    "hot_regions",
    "hot_spot_basins",
    "hot_zones_include_empty",
    "isolated_pickup_points",
    "join_points_to_zones",
    "nearest_stand",
    "pickup_density_clusters",
    "pickups_near_stands",
    "refresh_cell_counts",
    "sql_spatial_join",
    "zone_coverage_gaps",
    "zone_flows",
    "zone_getis_ord",
    "zone_weekly_rhythm",
]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(REPORTS[name].run(spark, data_dir), REPORTS[name].sql, data_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_LARGE_INPUT_PATH)
def test_report_matches_reference_sql_on_large_input_path(
    spark, as_if_huge, odd_dir, name
):
    assert_matches_sql(REPORTS[name].run(spark, odd_dir), REPORTS[name].sql, odd_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_dir, name):
    result_df = REPORTS[name].run(spark, empty_dir)
    if REPORTS[name].sql:
        assert_matches_sql(result_df, REPORTS[name].sql, empty_dir)
    else:
        assert result_df.collect() == []
