"""Hot zone and hot cell analyses that read trip files and return a sorted DataFrame or write CSV.

Malformed lines are dropped unless ``strict`` is set, in which case the job fails on the first one and reports it.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.grid import MONTH_CUBE
from kerbheat.operators.getis_ord import TOP_CELLS, Profile, hot_cells
from kerbheat.operators.parsing import (
    OnError,
    parse_events,
    parse_points,
    parse_rectangles,
)
from kerbheat.operators.zones import hot_zones, sort_zones
from kerbheat.sources.results import write_csv
from kerbheat.sources.trip_files import read_trips
from kerbheat.sources.zone_files import read_zones

HOT_ZONES_SCHEMA = "rectangle string, point_count bigint"
HOT_CELLS_SCHEMA = "x bigint, y bigint, z bigint"


def analyse_zones(
    spark: SparkSession,
    trip_path: str,
    zone_path: str,
    strict: bool = False,
    include_empty: bool = False,
) -> DataFrame:
    """Count pickups per ``rectangle``, sorted by its text. Empty zones are omitted unless ``include_empty`` is set."""
    points = parse_points(
        read_trips(spark, trip_path), on_error=_get_error_mode(strict)
    )
    zones = parse_rectangles(
        read_zones(spark, zone_path), on_error=_get_error_mode(strict)
    )
    return sort_zones(
        hot_zones(points, zones, include_empty).select("rectangle", "point_count")
    )


def analyse_cells(
    spark: SparkSession,
    trip_path: str,
    strict: bool = False,
    profile: Profile = "standard",
    k: int | None = TOP_CELLS,
) -> DataFrame:
    """Return the top ``k`` cells of the day-of-month cube by ``rank``, or all non-empty cells if ``k`` is ``None``."""
    events = parse_events(
        read_trips(spark, trip_path), on_error=_get_error_mode(strict)
    )
    return hot_cells(events, MONTH_CUBE, k, profile).orderBy("rank")


def run_hot_zones(
    spark: SparkSession,
    trip_path: str,
    zone_path: str,
    output: str,
    strict: bool = False,
    include_empty: bool = False,
) -> None:
    """Write the result of :func:`analyse_zones` as CSV."""
    write_csv(analyse_zones(spark, trip_path, zone_path, strict, include_empty), output)


def run_hot_cells(
    spark: SparkSession,
    trip_path: str,
    output: str,
    strict: bool = False,
    profile: Profile = "standard",
    k: int | None = TOP_CELLS,
) -> None:
    """Write the ``x,y,z`` columns of :func:`analyse_cells` as CSV."""
    write_csv(
        analyse_cells(spark, trip_path, strict, profile, k).select(MONTH_CUBE.keys),
        output,
    )


def _get_error_mode(strict: bool) -> OnError:
    return "fail" if strict else "drop"
