"""Reports on pickups in rectangular zones."""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.operators import estimates, spatial_sql, zone_cover, zones
from kerbheat.operators.parsing import parse_points
from kerbheat.plans.ranking import with_row_number
from kerbheat.queries import inputs
from kerbheat.queries.cells import SCORED_CUBE_SQL
from kerbheat.queries.inputs import (
    CONTAINS_SQL,
    POINTS_SQL,
    INTERSECTS_SQL,
    ZONES_SQL,
    with_point_sql,
    with_square_sql,
)
from kerbheat.sources.tables import read_table

_ZONE_COUNTS_SQL = f"""
    {POINTS_SQL}, {ZONES_SQL},
    counted AS (
        SELECT distinct_zones.*, count(lon) AS point_count
        FROM distinct_zones LEFT JOIN points ON {CONTAINS_SQL} GROUP BY ALL
    )
"""


def points_in_rectangle(
    spark: SparkSession, data_dir: str, rectangle: str = "-74.10,40.72,-74.14,40.68"
) -> DataFrame:
    """Return all pickups inside ``rectangle``."""
    filtered_df = zones.points_in_rectangle(
        inputs.load_points(spark, data_dir), rectangle
    )
    return filtered_df.select("trip_id", "lon", "lat", "pickup_time")


POINTS_IN_RECTANGLE_SQL = f"""
    WITH {POINTS_SQL}
    SELECT trip_id, lon, lat, pickup_time
    FROM points WHERE lon BETWEEN -74.14 AND -74.10 AND lat BETWEEN 40.68 AND 40.72
"""


def join_points_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pickup to every zone row that contains it."""
    return zones.join_points_to_zones(
        _load_trip_points(spark, data_dir), inputs.zones(spark, data_dir)
    )


JOIN_POINTS_TO_ZONES_SQL = f"""
    WITH {POINTS_SQL}, {ZONES_SQL} SELECT trip_id, lon, lat, rectangle FROM points JOIN listed_zones ON {CONTAINS_SQL}
"""


def sql_spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rectangle strings to point strings in Spark SQL. ``st_contains`` remains registered afterwards."""
    return spatial_sql.sql_spatial_join(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )


SQL_SPATIAL_JOIN_SQL = f"""
    WITH {POINTS_SQL}, {ZONES_SQL}
    SELECT rectangle, translate(pickup_point, '()', '') AS point FROM points JOIN listed_zones ON {CONTAINS_SQL}
"""


def count_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching (zone row, pickup) pairs for each rectangle."""
    counts_df = zones.hot_zones(
        inputs.load_points(spark, data_dir), inputs.zones(spark, data_dir)
    )
    return counts_df.select("rectangle", "point_count")


COUNT_BY_ZONE_SQL = f"SELECT rectangle, count(*) AS point_count FROM ({JOIN_POINTS_TO_ZONES_SQL}) GROUP BY rectangle"


def sort_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count for each rectangle, sorted by the rectangle string in ascending order."""
    return zones.sort_zones(count_by_zone(spark, data_dir))


SORT_ZONES_SQL = f"{COUNT_BY_ZONE_SQL} ORDER BY rectangle"


def hot_zones_include_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups for all zones, including empty ones, with line numbers in report order."""
    counts_df = zones.hot_zones(
        inputs.load_points(spark, data_dir),
        inputs.zones(spark, data_dir),
        include_empty=True,
    )
    return with_row_number(counts_df, ["rectangle"], "line_no")


HOT_ZONES_INCLUDE_EMPTY_SQL = f"""
    WITH {_ZONE_COUNTS_SQL}
    SELECT rectangle, zone_rows, point_count * zone_rows AS point_count,
        row_number() OVER (ORDER BY rectangle) AS line_no
    FROM counted
"""


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickups per unit area for each zone."""
    return zones.zone_density(
        inputs.load_points(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_DENSITY_SQL = f"""
    WITH {_ZONE_COUNTS_SQL}
    SELECT rectangle, point_count, (max_lon - min_lon) * (max_lat - min_lat) AS area,
        point_count / nullif(area, 0) AS density, point_count / (SELECT nullif(count(*), 0) FROM points) AS share
    FROM counted
"""


def assign_smallest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to the single smallest zone that contains it, if any."""
    return zones.assign_smallest_zone(
        _load_trip_points(spark, data_dir), inputs.zones(spark, data_dir)
    )


ASSIGN_SMALLEST_ZONE_SQL = f"""
    WITH {POINTS_SQL}, {ZONES_SQL},
    assigned AS (
        SELECT lon, lat, count(*) AS zone_count,
            first(rectangle ORDER BY (max_lon - min_lon) * (max_lat - min_lat), rectangle) AS rectangle
        FROM (SELECT DISTINCT lon, lat FROM points) JOIN distinct_zones ON {CONTAINS_SQL} GROUP BY lon, lat
    )
    SELECT trip_id, lon, lat, coalesce(zone_count, 0) AS zone_count, rectangle
    FROM points LEFT JOIN assigned USING (lon, lat)
"""


def zone_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city squares with pickups that fall outside every zone."""
    return zones.find_coverage_gaps(
        inputs.load_points(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_COVERAGE_GAPS_SQL = f"""
    SELECT x, y, count(*) AS point_count, count(*) FILTER (zone_count = 0) AS uncovered_count,
        uncovered_count / point_count AS uncovered_share
    FROM {with_square_sql(f"({ASSIGN_SMALLEST_ZONE_SQL})")} WHERE in_city GROUP BY x, y HAVING uncovered_count > 0
"""


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trip counts and total fares between zones."""
    trips_df = parse_points(read_table(spark, data_dir, "trips"), prefix="from_")
    return zones.zone_flows(
        parse_points(trips_df, "dropoff_point", prefix="to_"),
        inputs.zones(spark, data_dir),
    )


ZONE_FLOWS_SQL = f"""
    WITH {POINTS_SQL}, {ZONES_SQL},
    started AS (
        SELECT rectangle AS from_rectangle, dropoff_point, fare_cents FROM points JOIN distinct_zones ON {CONTAINS_SQL}
    )
    SELECT from_rectangle, rectangle AS to_rectangle, count(*) AS trip_count,
        sum(fare_cents)::BIGINT AS total_fare_cents
    FROM {with_point_sql("started", "dropoff_point")} JOIN distinct_zones ON {CONTAINS_SQL} GROUP BY ALL
"""


def zone_getis_ord(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Getis-Ord Gi* for each zone, treating intersecting zones as neighbours."""
    return zones.zone_getis_ord(
        inputs.load_points(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_GETIS_ORD_SQL = f"""
    WITH {_ZONE_COUNTS_SQL},
    sums AS (
        SELECT a.rectangle, a.point_count, count(*) AS weight, sum(b.point_count)::BIGINT AS neighbour_sum
        FROM counted AS a JOIN counted AS b ON {INTERSECTS_SQL} GROUP BY ALL
    ),
    moments AS (SELECT count(*) AS n, avg(point_count) AS mean, stddev_pop(point_count) AS sd FROM counted)
    SELECT sums.*, CASE WHEN sd > 0 AND weight < n
        THEN (neighbour_sum - mean * weight) / (sd * sqrt((n * weight - weight * weight) / (n - 1))) END AS gi_score
    FROM sums, moments
"""


def zone_hot_cell_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each zone's pickups that fall in hot cells."""
    return zones.zone_hot_cell_share(
        inputs.load_events(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_HOT_CELL_SHARE_SQL = f"""
    WITH {SCORED_CUBE_SQL}, {ZONES_SQL},
    scored_events AS (
        SELECT lon, lat, gi_score
        FROM (SELECT *, day(ts) AS z FROM {with_square_sql("events")}) JOIN scored USING (x, y, z)
    )
    SELECT rectangle, count(*) AS point_count, count(*) FILTER (gi_score >= 1.96) AS hot_count,
        hot_count / point_count AS hot_share, max(gi_score) AS best_score
    FROM scored_events JOIN distinct_zones ON {CONTAINS_SQL} GROUP BY rectangle
"""


def greedy_zone_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 zones for maximum pickup coverage, without double-counting overlaps."""
    return zone_cover.greedy_zone_cover(
        inputs.load_points(spark, data_dir), inputs.zones(spark, data_dir)
    )


def sampled_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's pickup count from a 10% random sample of the trips."""
    sample_df = parse_points(
        estimates.sample_rows(read_table(spark, data_dir, "trips"))
    )
    return estimates.estimate_zone_counts(sample_df, inputs.zones(spark, data_dir))


def _load_trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_points(spark, data_dir).select("trip_id", "lon", "lat")
