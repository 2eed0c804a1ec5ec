"""Reports on trip records: parsing, grid assignment and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.grid import DAY_OF_MONTH, DAY_OF_YEAR, MONTH_CUBE, TimeAxis
from kerbheat.operators import cells, estimates, line_quality, parsing, trip_versions
from kerbheat.plans.lineage import materialise, new_scratch_path
from kerbheat.queries import inputs
from kerbheat.queries.inputs import (
    EVENTS_SQL,
    PARSED_TRIPS_SQL,
    POINTS_SQL,
    with_point_sql,
    with_square_sql,
    with_time_sql,
)
from kerbheat.sources.tables import read_table
from kerbheat.sources.trip_files import write_archive


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid pickup point into numeric coordinates."""
    return inputs.load_points(spark, data_dir).select("trip_id", "lon", "lat")


PARSE_POINTS_SQL = f"WITH {POINTS_SQL} SELECT trip_id, lon, lat FROM points"


def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid pickup time into a wall-clock timestamp."""
    return parsing.parse_times(read_table(spark, data_dir, "trips")).select(
        "trip_id", F.col("ts").alias("pickup_ts")
    )


PARSE_TIMES_SQL = (
    f"SELECT trip_id, ts AS pickup_ts FROM {PARSED_TRIPS_SQL} WHERE ts IS NOT NULL"
)


def assign_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid pickup time to its day-of-month time step (1..31), ignoring the month."""
    return _load_time_steps(spark, data_dir, DAY_OF_MONTH)


ASSIGN_DAY_OF_MONTH_SQL = (
    f"SELECT trip_id, day(ts) AS z FROM {PARSED_TRIPS_SQL} WHERE ts IS NOT NULL"
)


def assign_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid pickup time to its day-of-year time step (1..366), ignoring the year."""
    return _load_time_steps(spark, data_dir, DAY_OF_YEAR)


ASSIGN_DAY_OF_YEAR_SQL = (
    f"SELECT trip_id, dayofyear(ts) AS z FROM {PARSED_TRIPS_SQL} WHERE ts IS NOT NULL"
)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its square and time steps (null for malformed input) and an ``in_grid`` flag."""
    trips_df = parsing.parse_events(
        read_table(spark, data_dir, "trips"), on_error="keep"
    )
    return cells.assign_cells(trips_df, MONTH_CUBE).select(
        "trip_id",
        "x",
        "y",
        F.col("z").alias("day_of_month"),
        DAY_OF_YEAR.step_of(F.col("ts")).cast("long").alias("day_of_year"),
        F.coalesce(MONTH_CUBE.holds(), F.lit(False)).alias("in_grid"),
    )


ASSIGN_CELLS_SQL = f"""
    SELECT trip_id, x, y, day(ts) AS day_of_month, dayofyear(ts) AS day_of_year,
        coalesce(in_city AND ts IS NOT NULL, false) AS in_grid
    FROM {with_square_sql(PARSED_TRIPS_SQL)}
"""


def clip_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups inside the study grid, with their cell indices."""
    return cells.clip_to_grid(inputs.load_events(spark, data_dir), MONTH_CUBE).select(
        "trip_id", "lon", "lat", "x", "y", "z"
    )


CLIP_TO_GRID_SQL = f"""
    WITH {EVENTS_SQL} SELECT trip_id, lon, lat, x, y, day(ts) AS z FROM {with_square_sql("events")} WHERE in_city
"""


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive trips that a cab started at the same position.

    These runs create false hot spots. Only the latest version of each trip is used.
    """
    trips_df = parsing.parse_events(
        read_table(spark, data_dir, "trips"), on_error="keep"
    )
    latest_df = trip_versions.current_versions(
        trips_df.select("trip_id", "cab_id", "ts", "lon", "lat", "received_at")
    )
    return trip_versions.stuck_meter_runs(cells.filter_to_period(latest_df).dropna())


CURRENT_TRIPS_SQL = f"""(
    SELECT *, min(received_at) OVER (PARTITION BY trip_id) AS first_received_at
    FROM {PARSED_TRIPS_SQL}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
)"""

STUCK_METER_RUNS_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY cab_id ORDER BY ts, trip_id)
            - row_number() OVER (PARTITION BY cab_id, lon, lat ORDER BY ts, trip_id) AS run
        FROM {CURRENT_TRIPS_SQL}
        WHERE cab_id IS NOT NULL AND lon IS NOT NULL AND year(ts) BETWEEN 2009 AND 2012
    )
    SELECT cab_id, first(trip_id ORDER BY ts, trip_id) AS first_trip_id, lon, lat,
        min(ts) AS first_pickup, max(ts) AS last_pickup, count(*) AS trip_count
    FROM numbered GROUP BY cab_id, lon, lat, run HAVING count(*) >= 5
"""


def audit_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, duplicate and off-grid lines in each trip file."""
    return line_quality.audit_lines(read_table(spark, data_dir, "trip_lines"))


_SPLIT_LINES_SQL = """(
    SELECT *, coalesce(line_text, '') = '' AS is_blank,
        string_split(line_text, ';')[2] AS pickup_time, string_split(line_text, ';')[6] AS pickup_point
    FROM trip_lines
)"""
PARSED_LINES_SQL = with_square_sql(
    with_time_sql(with_point_sql(_SPLIT_LINES_SQL, "pickup_point"), "pickup_time")
)

AUDIT_TRIP_FILES_SQL = f"""
    SELECT file_name, count(*) AS line_count,
        count(*) FILTER (is_blank) AS blank_lines,
        count(*) FILTER (NOT is_blank AND pickup_point IS NULL) AS short_lines,
        count(pickup_point) FILTER (lon IS NULL) AS bad_points,
        count(pickup_point) FILTER (ts IS NULL) AS bad_times,
        count(*) FILTER (lon = 0 AND lat = 0) AS zero_points,
        count(*) FILTER (NOT in_city) AS off_grid,
        count(*) FILTER (NOT is_blank) - count(DISTINCT line_text) FILTER (NOT is_blank) AS repeated_lines,
        min(ts) FILTER (pickup_point IS NOT NULL) AS first_pickup,
        max(ts) FILTER (pickup_point IS NOT NULL) AS last_pickup
    FROM {PARSED_LINES_SQL} GROUP BY file_name
"""


def sample_trip_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a 10% random sample of each trip file and archive it to ``output`` or a new scratch folder."""
    sample_df = materialise(
        estimates.sample_lines(read_table(spark, data_dir, "trip_lines"))
    )
    write_archive(sample_df, output or new_scratch_path(spark, "sample"))
    return sample_df


def approx_clip_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a bounding box for each month that excludes the outermost 0.5% of pickups on every side."""
    return estimates.estimate_clip_envelope(inputs.load_period_events(spark, data_dir))


def frequent_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently recurring exact positions, such as taxi stands, default GPS fixes and rounded coordinates."""
    return estimates.find_frequent_positions(inputs.load_points(spark, data_dir))


def _load_time_steps(spark: SparkSession, data_dir: str, axis: TimeAxis) -> DataFrame:
    trips_df = parsing.parse_times(read_table(spark, data_dir, "trips"))
    return cells.assign_time_steps(trips_df, axis).select("trip_id", axis.name)
