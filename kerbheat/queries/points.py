"""Reports on the spatial relationships between individual pickups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.jobs.spatial_store import read_spatial_store, write_spatial_store
from kerbheat.operators.cells import filter_to_period
from kerbheat.operators.isolation import compute_knn_distances
from kerbheat.operators.pair_counts import count_space_time_pairs
from kerbheat.operators.parsing import parse_events
from kerbheat.operators.trip_versions import current_versions
from kerbheat.plans.lineage import new_scratch_path
from kerbheat.queries import inputs
from kerbheat.queries.inputs import POINTS_SQL, with_square_sql
from kerbheat.queries.trips import CURRENT_TRIPS_SQL
from kerbheat.sources.tables import read_table


def build_spatial_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pickups to 64 balanced, spatially compact partitions and return each pickup with its partition.

    The store is written to ``output``, or to a scratch folder by default.
    """
    store_path = output or new_scratch_path(spark, "spatial-store")
    write_spatial_store(inputs.load_points(spark, data_dir), store_path)
    return read_spatial_store(spark, store_path)


def isolated_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup position's distance to its nearest and fifth-nearest neighbours, to expose GPS outliers."""
    distance_cols = {
        "nearest_distance": F.get("distances", 0),
        "fifth_distance": F.get("distances", 4),
    }
    return (
        compute_knn_distances(inputs.load_points(spark, data_dir), k=5)
        .withColumns(distance_cols)
        .drop("distances")
    )


ISOLATED_PICKUP_POINTS_SQL = f"""
    WITH {POINTS_SQL},
    positions AS MATERIALIZED (SELECT lon, lat, count(*) AS point_count FROM points GROUP BY ALL),
    nearest AS (
        SELECT a.*, min(sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)), 6) AS distances
        FROM positions AS a, positions AS b GROUP BY ALL
    )
    SELECT lon, lat, point_count, distances[2] AS nearest_distance, distances[6] AS fifth_distance FROM nearest
"""


def space_time_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of pickups that are close in space, in time and in both, with Ripley's K and the Knox ratio.

    Only the latest version of each trip is used.
    """
    trips_df = parse_events(read_table(spark, data_dir, "trips"), on_error="keep")
    latest_df = current_versions(
        trips_df.select("trip_id", "ts", "lon", "lat", "received_at")
    )
    return count_space_time_pairs(filter_to_period(latest_df)).withColumnRenamed(
        "lag", "lag_hours"
    )


SPACE_TIME_PAIR_COUNTS_SQL = f"""
    WITH kept AS MATERIALIZED (
        SELECT trip_id, x, y, date_diff('hour', TIMESTAMP '2009-01-01', ts) AS z
        FROM {with_square_sql(CURRENT_TRIPS_SQL, 0.001)} WHERE in_city AND year(ts) BETWEEN 2009 AND 2012
    ),
    pairs AS (
        SELECT least((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), 26) AS apart,
            least(abs(a.z - b.z), 25) AS hours, count(*) AS n
        FROM kept AS a JOIN kept AS b ON a.trip_id < b.trip_id GROUP BY ALL
    )
    SELECT radius, lag_hours,
        coalesce(sum(n) FILTER (apart <= radius * radius), 0)::BIGINT AS space_pairs,
        coalesce(sum(n) FILTER (hours <= lag_hours), 0)::BIGINT AS time_pairs,
        coalesce(sum(n) FILTER (apart <= radius * radius AND hours <= lag_hours), 0)::BIGINT AS close_pairs,
        0.3321::DOUBLE * space_pairs / sum(n) AS ripley_k,
        close_pairs * sum(n) / nullif(space_pairs::DOUBLE * time_pairs, 0) AS knox_ratio
    FROM (SELECT * FROM unnest([1, 2, 5]::BIGINT[]) AS r(radius), unnest([1, 6, 24]::BIGINT[]) AS l(lag_hours))
    LEFT JOIN pairs ON true GROUP BY radius, lag_hours
"""
