"""Tests that parsers convert only supported string formats to typed values. Malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbheat.functions.times import epoch_seconds, from_epoch_seconds
from kerbheat.operators.parsing import (
    parse_events,
    parse_points,
    parse_rectangles,
    parse_times,
)
from kerbheat.operators.spatial_sql import register_functions, sql_spatial_join
from kerbheat.sources.tables import read_table
from tests.made_up import (
    INVALID_POINTS,
    INVALID_RECTANGLES,
    INVALID_TIMES,
    EDGE_CASE_POINTS,
    EDGE_CASE_RECTANGLES,
    EDGE_CASE_TIMES,
    HOTSPOT_POINT,
)
from tests.support import assert_same_rows, executed_plan, make_df, collect_rows


def make_string_df(spark, values, column):
    return make_df(spark, [(value,) for value in values], f"{column} string")


def test_parse_points_accepts_only_supported_formats(spark):
    parsed_df = parse_points(
        make_string_df(spark, [*EDGE_CASE_POINTS, *INVALID_POINTS], "pickup_point")
    )
    assert {
        text: (lon, lat) for text, lon, lat in collect_rows(parsed_df)
    } == EDGE_CASE_POINTS


def test_parse_times_preserves_wall_clock_time_at_second_precision(spark):
    assert (
        dict(
            collect_rows(
                parse_times(
                    make_string_df(
                        spark, [*EDGE_CASE_TIMES, *INVALID_TIMES], "pickup_time"
                    )
                )
            )
        )
        == EDGE_CASE_TIMES
    )


def test_parse_rectangles_normalises_corner_order(spark):
    variants = ["1,2,3,4", "3,4,1,2", "1,4,3,2", " 3 , 2 , 1e0 , 4. ,surplus"]
    parsed_df = parse_rectangles(
        make_string_df(spark, variants + INVALID_RECTANGLES, "rectangle")
    )
    assert_same_rows(parsed_df, [(text, 1.0, 2.0, 3.0, 4.0) for text in variants])


def test_on_error_keep_nulls_only_malformed_fields(spark):
    rows = [("(1,2)", "junk"), ("(1,200)", "2012-01-15 18:00:00")]
    parsed_df = parse_events(
        make_df(spark, rows, "pickup_point string, pickup_time string"), on_error="keep"
    )
    assert_same_rows(
        parsed_df.select("lon", "lat", "ts"),
        [(1.0, 2.0, None), (None, None, datetime(2012, 1, 15, 18))],
    )


@pytest.mark.parametrize(
    ("parse", "column", "text"),
    [
        (parse_points, "pickup_point", "no fix"),
        (parse_times, "pickup_time", "noon"),
        (parse_rectangles, "rectangle", "1,2"),
    ],
)
def test_on_error_fail_reports_malformed_value(spark, parse, column, text):
    with pytest.raises(PySparkException, match=f"malformed {column}: '{text}'"):
        parse(make_string_df(spark, [text], column), on_error="fail").count()


def test_on_error_fail_raises_despite_downstream_filter(spark):
    trips_df = make_df(
        spark, [("(0,0)", None)], "pickup_point string, pickup_time string"
    )
    with pytest.raises(PySparkException, match="malformed pickup_time"):
        parse_events(trips_df, on_error="fail").filter("lon > 1").collect()


def test_unknown_on_error_policy_raises(spark):
    with pytest.raises(ValueError, match="on_error"):
        parse_points(make_string_df(spark, [], "pickup_point"), on_error="skip")


def test_epoch_seconds_ignore_dst_and_round_trip(spark):
    times_df = make_df(
        spark, [(ts,) for ts in EDGE_CASE_TIMES.values()], "ts timestamp_ntz"
    )
    seconds = epoch_seconds(F.col("ts"))
    expected = [
        (int((ts - datetime(1970, 1, 1)).total_seconds()), ts)
        for ts in EDGE_CASE_TIMES.values()
    ]
    assert_same_rows(times_df.select(seconds, from_epoch_seconds(seconds)), expected)


def test_sql_functions_match_dataframe_parsers(spark):
    register_functions(spark)
    positions_df = make_string_df(
        spark, [*EDGE_CASE_POINTS, *INVALID_POINTS], "text"
    ).selectExpr("text", "to_position(text) AS position")
    assert {
        row.text: tuple(row.position) for row in positions_df.dropna().collect()
    } == EDGE_CASE_POINTS
    zones_df = make_string_df(
        spark, EDGE_CASE_RECTANGLES + INVALID_RECTANGLES, "rectangle"
    )
    bounds_df = (
        zones_df.selectExpr("rectangle", "to_bounds(rectangle) AS bounds")
        .dropna()
        .select("rectangle", "bounds.*")
    )
    assert_same_rows(bounds_df, collect_rows(parse_rectangles(zones_df)))


def test_st_contains_joins_string_geometries_in_ad_hoc_sql(spark):
    trips_df = make_string_df(
        spark,
        [HOTSPOT_POINT, HOTSPOT_POINT, *EDGE_CASE_POINTS, *INVALID_POINTS],
        "pickup_point",
    )
    joined_df = sql_spatial_join(
        trips_df,
        make_string_df(spark, EDGE_CASE_RECTANGLES + INVALID_RECTANGLES, "rectangle"),
    )
    ad_hoc_df = spark.sql(
        "SELECT rectangle, point FROM zone_rectangles, pickup_points WHERE st_contains(rectangle, point)"
    )
    assert ad_hoc_df.count() > 10
    assert_same_rows(joined_df, collect_rows(ad_hoc_df))
    contains_sql = "SELECT st_contains('0,0,2,2', '(2,1)'), st_contains('0,0,2,2', '2,1'), st_contains(NULL, '2,1')"
    assert tuple(spark.sql(contains_sql).first()) == (True, True, False)


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_all_sql_join_variants_return_expected_pairs(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    trips_df = make_string_df(
        spark,
        ["(1,1)", "(1,1)", "( 2e0,0,9)", "(2.0000001,1)", "(1d,1)", None],
        "pickup_point",
    )
    sql_spatial_join(
        trips_df,
        make_string_df(
            spark, ["2,2,0,0", "1,1,1,1", "0,0,2", "0,0,200,2", None], "rectangle"
        ),
    )
    expected = [("2,2,0,0", "1,1"), ("1,1,1,1", "1,1")] * 2 + [("2,2,0,0", " 2e0,0,9")]
    text_join_df, bounds_join_df, tiled_join_df = (
        spark.sql(f"SELECT rectangle, point FROM {source}")
        for source in (
            "zone_rectangles, pickup_points WHERE st_contains(rectangle, point)",
            "zone_rectangles, pickup_points WHERE bounds_contain(bounds, position)",
            "points_in_zones",
        )
    )
    for pairs_df in (text_join_df, bounds_join_df, tiled_join_df):
        assert_same_rows(pairs_df, expected)
    plan = executed_plan(tiled_join_df)
    assert "Join [tile" in plan and ("_salt" in plan) == bool(limits)


def test_st_contains_validates_each_input_once_before_join(spark, small_dir):
    sql_spatial_join(
        read_table(spark, small_dir, "trips"), read_table(spark, small_dir, "zones")
    )
    ad_hoc_df = spark.sql(
        "SELECT rectangle, point FROM zone_rectangles, pickup_points WHERE st_contains(rectangle, point)"
    )
    plan_lines = [
        line for line in executed_plan(ad_hoc_df).splitlines() if "FileScan" not in line
    ]
    assert sum(line.count("RLIKE") for line in plan_lines) == 2
    assert not any("RLIKE" in line for line in plan_lines if "Join" in line)
