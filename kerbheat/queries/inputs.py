"""Loaders for the parsed inputs shared by the reports, each paired with its equivalent SQL CTE."""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.grid import MONTH_CUBE
from kerbheat.operators.cells import count_by_cell, filter_to_period
from kerbheat.operators.parsing import parse_events, parse_points, parse_rectangles
from kerbheat.sources.tables import read_table


def _coordinates_sql(text_expr: str, count: int) -> str:
    """Build SQL that parses the first ``count`` alternating lon/lat values into a list, or null if invalid."""
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    fields = [f"split_part({text_expr}, ',', {index + 1})" for index in range(count)]
    checks = [
        f"regexp_full_match({field}, '{number_pattern}') AND abs(try_cast({field} AS DOUBLE)) <= {limit}"
        for field, limit in zip(fields, (180, 90, 180, 90))
    ]
    values = [f"try_cast({field} AS DOUBLE)" for field in fields]
    return f"CASE WHEN {' AND '.join(checks)} THEN [{', '.join(values)}] END"


def with_point_sql(relation: str, column: str, prefix: str = "") -> str:
    """Build a subquery adding ``lon`` and ``lat`` to ``relation``, null where ``column`` isn't a valid point."""
    coordinates_expr = _coordinates_sql(f"translate({column}, '()', '')", 2)
    return f"""(
        SELECT * EXCLUDE (n), n[1] AS {prefix}lon, n[2] AS {prefix}lat FROM (SELECT *, {coordinates_expr} AS n FROM {relation})
    )"""


def with_bounds_sql(relation: str) -> str:
    """Build a subquery adding the bounds of ``rectangle`` to ``relation``, null where the rectangle is invalid."""
    return f"""(
        SELECT * EXCLUDE (n), least(n[1], n[3]) AS min_lon, least(n[2], n[4]) AS min_lat,
            greatest(n[1], n[3]) AS max_lon, greatest(n[2], n[4]) AS max_lat
        FROM (SELECT *, {_coordinates_sql("rectangle", 4)} AS n FROM {relation})
    )"""


def with_time_sql(relation: str, column: str) -> str:
    """Build a subquery adding ``ts`` to ``relation``, null where ``column`` isn't a valid timestamp."""
    timestamp_pattern = r" *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](\.[0-9]+)? *"
    return f"""(
        SELECT *, CASE WHEN regexp_full_match({column}, '{timestamp_pattern}') AND trim({column}) NOT LIKE '0000%'
            THEN try_strptime(split_part(trim({column}), '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts
        FROM {relation}
    )"""


def with_square_sql(relation: str, step: float = 0.01) -> str:
    """Build a subquery adding ``in_city`` and the ``x``, ``y`` indices of ``step``-degree squares to ``relation``."""
    scale = round(0.01 / step)
    return f"""(
        SELECT *, floor(lon / {step}::DOUBLE)::BIGINT AS x, floor(lat / {step}::DOUBLE)::BIGINT AS y,
            x >= {-7450 * scale} AND x < {-7369 * scale} AND y >= {4050 * scale} AND y < {4091 * scale} AS in_city
        FROM {relation}
    )"""


PARSED_TRIPS_SQL = with_time_sql(with_point_sql("trips", "pickup_point"), "pickup_time")
CONTAINS_SQL = "lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat"
INTERSECTS_SQL = "a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat"


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with a valid pickup point, regardless of pickup time."""
    return parse_points(read_table(spark, data_dir, "trips"))


POINTS_SQL = f"points AS (SELECT * FROM {PARSED_TRIPS_SQL} WHERE lon IS NOT NULL)"


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with a valid pickup point and time."""
    return parse_events(read_table(spark, data_dir, "trips"))


EVENTS_SQL = f"events AS (SELECT * FROM {PARSED_TRIPS_SQL} WHERE lon IS NOT NULL AND ts IS NOT NULL)"


def load_period_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with a valid pickup point and a pickup time in the study period."""
    return filter_to_period(load_events(spark, data_dir))


PERIOD_EVENTS_SQL = f"""
    events AS (SELECT * FROM {PARSED_TRIPS_SQL} WHERE lon IS NOT NULL AND year(ts) BETWEEN 2009 AND 2012)
"""


def load_month_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by city square and day of month, aggregated across all months."""
    return count_by_cell(load_events(spark, data_dir), MONTH_CUBE)


MONTH_CUBE_SQL = f"""
    {EVENTS_SQL},
    cells AS (
        SELECT x, y, day(ts) AS z, count(*) AS point_count FROM {with_square_sql("events")} WHERE in_city GROUP BY ALL
    )
"""


def squares_sql(step: float) -> str:
    """Build the ``squares`` CTE, which counts pickups per city square of ``step`` degrees."""
    return f"""
        {POINTS_SQL},
        squares AS (
            SELECT x, y, count(*) AS point_count FROM {with_square_sql("points", step)} WHERE in_city GROUP BY ALL
        )
    """


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load zone rows with a valid rectangle."""
    return parse_rectangles(read_table(spark, data_dir, "zones"))


ZONES_SQL = f"""
    listed_zones AS (SELECT * FROM {with_bounds_sql("zones")} WHERE min_lon IS NOT NULL),
    distinct_zones AS (SELECT *, count(*) AS zone_rows FROM listed_zones GROUP BY ALL)
"""


def load_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load geofences with a valid rectangle."""
    return parse_rectangles(read_table(spark, data_dir, "geofences"))


FENCES_SQL = f"fences AS (SELECT * FROM {with_bounds_sql('geofences')} WHERE min_lon IS NOT NULL)"


def load_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load taxi stands with a valid point."""
    return parse_points(read_table(spark, data_dir, "stands"), "stand_point")


STANDS_SQL = f"""
    placed_stands AS (SELECT * FROM {with_point_sql("stands", "stand_point", "stand_")} WHERE stand_lon IS NOT NULL)
"""
