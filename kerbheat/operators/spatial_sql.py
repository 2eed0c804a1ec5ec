"""Spark SQL functions and views for querying geometries stored as strings.

:func:`register_functions` defines the following as SQL UDFs, so Catalyst inlines them with no Python overhead:

``to_position(text)``, ``to_bounds(text)``
    Parse a point into ``lon`` and ``lat``, or a rectangle into min/max bounds. Return null for malformed input.
``bounds_contain(bounds, position)``
    Return whether parsed bounds contain a parsed position, boundary included.
``st_contains(rectangle, point)``
    Apply the same predicate to strings. Malformed input never matches.

Using one of these predicates as the only join condition results in a nested loop join. The view created by
:func:`register_join` returns the same rows using an equi-join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.functions.geometry import (
    MAX_LAT,
    MAX_LON,
    numbers_pattern,
    strip_parentheses,
)
from kerbheat.operators.parsing import parse_points, parse_rectangles
from kerbheat.operators.rectangle_index import RectangleIndex

_POSITION_TYPE = "STRUCT<lon: DOUBLE, lat: DOUBLE>"
_BOUNDS_TYPE = (
    "STRUCT<min_lon: DOUBLE, min_lat: DOUBLE, max_lon: DOUBLE, max_lat: DOUBLE>"
)


def register_functions(spark: SparkSession) -> None:
    """Register the geometry functions as temporary SQL functions in the session.

    ``st_contains`` is a plain conjunction, so its format checks are pushed below a join and run once per input row.
    """
    coords = "replace(replace(point, '('), ')')"
    lon, lat = _parse_numbers_sql(coords, 2)
    lon1, lat1, lon2, lat2 = _parse_numbers_sql("rectangle", 4)
    is_point = f"{coords} RLIKE r'{numbers_pattern(2)}' AND abs({lon}) <= {MAX_LON} AND abs({lat}) <= {MAX_LAT}"
    is_rectangle = f"""rectangle RLIKE r'{numbers_pattern(4)}'
        AND greatest(abs({lon1}), abs({lon2})) <= {MAX_LON} AND greatest(abs({lat1}), abs({lat2})) <= {MAX_LAT}"""
    definitions = [
        f"""to_position(point STRING) RETURNS {_POSITION_TYPE} RETURN
            CASE WHEN {is_point} THEN named_struct('lon', {lon}, 'lat', {lat}) END""",
        f"""to_bounds(rectangle STRING) RETURNS {_BOUNDS_TYPE} RETURN
            CASE WHEN {is_rectangle} THEN named_struct(
                'min_lon', least({lon1}, {lon2}), 'min_lat', least({lat1}, {lat2}),
                'max_lon', greatest({lon1}, {lon2}), 'max_lat', greatest({lat1}, {lat2})) END""",
        f"""bounds_contain(bounds {_BOUNDS_TYPE}, position {_POSITION_TYPE}) RETURNS BOOLEAN RETURN
            coalesce(position.lon >= bounds.min_lon AND position.lon <= bounds.max_lon
                AND position.lat >= bounds.min_lat AND position.lat <= bounds.max_lat, false)""",
        f"""st_contains(rectangle STRING, point STRING) RETURNS BOOLEAN RETURN
            rectangle IS NOT NULL AND point IS NOT NULL AND {is_rectangle} AND {is_point}
                AND sign({lon} - {lon1}) * sign({lon} - {lon2}) <= 0
                AND sign({lat} - {lat1}) * sign({lat} - {lat2}) <= 0""",
    ]
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_views(
    trips: DataFrame, zones: DataFrame, points_view: str, zones_view: str
) -> None:
    """Register temporary views exposing ``point`` (``pickup_point`` without parentheses) and ``rectangle``.

    The views also include the parsed ``position`` and ``bounds``, which are null for malformed input.
    """
    points = trips.withColumn("point", strip_parentheses(F.col("pickup_point")))
    points.withColumn("position", F.expr("to_position(point)")).createOrReplaceTempView(
        points_view
    )
    zones.withColumn("bounds", F.expr("to_bounds(rectangle)")).createOrReplaceTempView(
        zones_view
    )


def register_join(
    spark: SparkSession, points_view: str, zones_view: str, join_view: str
) -> None:
    """Make the view ``name``: the join of any two views on ``st_contains(rectangle, point)``, with all their columns.

    It joins on tiles. The zones are broadcast if their measured size allows; otherwise busy tiles are salted.
    """
    points = spark.table(points_view)
    zones = spark.table(zones_view)
    index = RectangleIndex.build(parse_rectangles(zones), "_zone")
    pairs = index.join_points(parse_points(points, "point", prefix="_at_"), "_at_")
    pairs.select(
        *points.columns, *(f"_zone.{column}" for column in zones.columns)
    ).createOrReplaceTempView(join_view)


def sql_spatial_join(
    trips: DataFrame,
    zones: DataFrame,
    points_view: str = "pickup_points",
    zones_view: str = "zone_rectangles",
    join_view: str = "points_in_zones",
) -> DataFrame:
    """Return every matching ``rectangle`` and ``point`` pair. The functions and all three views stay registered."""
    spark = trips.sparkSession
    register_functions(spark)
    register_views(trips, zones, points_view, zones_view)
    register_join(spark, points_view, zones_view, join_view)
    return spark.sql(
        "SELECT rectangle, point FROM IDENTIFIER(:pairs)", args={"pairs": join_view}
    )


def _parse_numbers_sql(text_expr: str, count: int) -> list[str]:
    fields = (
        f"substring_index(substring_index({text_expr}, ',', {i + 1}), ',', -1)"
        for i in range(count)
    )
    return [f"try_cast({field} AS DOUBLE)" for field in fields]
