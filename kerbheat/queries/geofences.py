"""Reports on geofences and taxi stands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.functions.geometry import BOUNDS
from kerbheat.operators import geofences, proximity
from kerbheat.operators.parsing import parse_rectangles
from kerbheat.queries import inputs
from kerbheat.queries.clusters import COMPONENTS_SQL
from kerbheat.queries.inputs import (
    EVENTS_SQL,
    FENCES_SQL,
    CONTAINS_SQL,
    POINTS_SQL,
    STANDS_SQL,
    INTERSECTS_SQL,
    ZONES_SQL,
    with_bounds_sql,
)
from kerbheat.sources.tables import read_table

_DISTANCE_SQL = "sqrt((lon - stand_lon) * (lon - stand_lon) + (lat - stand_lat) * (lat - stand_lat))"


def parse_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each geofence's rectangle into min/max bounds and flag malformed rows."""
    parsed_df = parse_rectangles(
        read_table(spark, data_dir, "geofences"), on_error="keep"
    )
    return parsed_df.select(
        "fence_id", F.col("min_lon").isNotNull().alias("is_valid"), *BOUNDS
    )


PARSE_ZONES_SQL = f"""
    SELECT fence_id, min_lon IS NOT NULL AS is_valid, min_lon, min_lat, max_lon, max_lat
    FROM {with_bounds_sql("geofences")}
"""


def hot_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups in each geofence, regardless of its active period."""
    return geofences.count_by_fence(
        inputs.load_points(spark, data_dir), inputs.load_fences(spark, data_dir)
    )


HOT_GEOFENCES_SQL = f"""
    WITH {POINTS_SQL}, {FENCES_SQL}
    SELECT fence_id, count(*) AS point_count FROM points JOIN fences ON {CONTAINS_SQL} GROUP BY fence_id
"""


def active_geofence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups in each geofence during its active period."""
    return geofences.count_by_active_fence(
        inputs.load_events(spark, data_dir), inputs.load_fences(spark, data_dir)
    )


ACTIVE_GEOFENCE_COUNTS_SQL = f"""
    WITH {EVENTS_SQL}, {FENCES_SQL},
    held AS (
        SELECT fence_id, ts FROM events JOIN fences ON {CONTAINS_SQL}
        WHERE coalesce(ts >= active_from, true) AND coalesce(ts < active_to, true)
    )
    SELECT fence_id, count(ts) AS point_count, min(ts) AS first_pickup, max(ts) AS last_pickup
    FROM fences LEFT JOIN held USING (fence_id) GROUP BY fence_id
"""


def geofence_zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that each geofence intersects, with the overlap area."""
    return geofences.find_fence_zone_overlaps(
        inputs.load_fences(spark, data_dir), inputs.zones(spark, data_dir)
    )


GEOFENCE_ZONE_OVERLAPS_SQL = f"""
    WITH {FENCES_SQL}, {ZONES_SQL}
    SELECT a.fence_id, b.rectangle,
        (least(a.max_lon, b.max_lon) - greatest(a.min_lon, b.min_lon))
            * (least(a.max_lat, b.max_lat) - greatest(a.min_lat, b.min_lat)) AS overlap_area,
        a.min_lon >= b.min_lon AND a.max_lon <= b.max_lon AND a.min_lat >= b.min_lat AND a.max_lat <= b.max_lat
            AS fence_inside
    FROM fences AS a JOIN distinct_zones AS b ON {INTERSECTS_SQL}
"""


def dissolve_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge intersecting geofences into areas, counting each pickup once."""
    return geofences.dissolve_fences(
        inputs.load_points(spark, data_dir), inputs.load_fences(spark, data_dir)
    )


DISSOLVE_GEOFENCES_SQL = f"""
    WITH RECURSIVE {POINTS_SQL}, {FENCES_SQL},
    edges AS (SELECT a.fence_id AS node, b.fence_id AS other FROM fences AS a JOIN fences AS b ON {INTERSECTS_SQL}),
    {COMPONENTS_SQL},
    labelled AS (SELECT fences.*, component AS area_id FROM fences JOIN components ON node = fence_id),
    areas AS (
        SELECT area_id, count(*) AS fence_count, min(min_lon) AS min_lon, min(min_lat) AS min_lat,
            max(max_lon) AS max_lon, max(max_lat) AS max_lat
        FROM labelled GROUP BY area_id
    ),
    held AS (
        SELECT DISTINCT area_id, pickup_no
        FROM (SELECT lon, lat, row_number() OVER () AS pickup_no FROM points) JOIN labelled ON {CONTAINS_SQL}
    )
    SELECT areas.*, count(pickup_no) AS point_count FROM areas LEFT JOIN held USING (area_id) GROUP BY ALL
"""


def pickups_near_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups within walking distance (0.002 degrees) of each taxi stand."""
    return proximity.count_points_near_stands(
        inputs.load_points(spark, data_dir), inputs.load_stands(spark, data_dir)
    )


PICKUPS_NEAR_STANDS_SQL = f"""
    WITH {POINTS_SQL}, {STANDS_SQL}
    SELECT stand_id, count(lon) AS point_count, avg({_DISTANCE_SQL}) AS mean_distance
    FROM placed_stands LEFT JOIN points ON {_DISTANCE_SQL} <= 0.002 GROUP BY stand_id
"""


def nearest_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest taxi stand to each pickup, with no distance limit."""
    points_df = inputs.load_points(spark, data_dir).select("trip_id", "lon", "lat")
    return proximity.nearest_stand(points_df, inputs.load_stands(spark, data_dir)).drop(
        "lon", "lat"
    )


NEAREST_STAND_SQL = f"""
    WITH {POINTS_SQL}, {STANDS_SQL},
    nearest AS (
        SELECT lon, lat, min(struct_pack(distance := {_DISTANCE_SQL}, stand_id)) AS best
        FROM (SELECT DISTINCT lon, lat FROM points), placed_stands GROUP BY lon, lat
    )
    SELECT trip_id, best.stand_id, best.distance FROM points LEFT JOIN nearest USING (lon, lat)
"""
