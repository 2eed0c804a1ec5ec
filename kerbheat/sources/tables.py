"""Schemas and readers for the Parquet tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "trips": """
        trip_id bigint, cab_id bigint, vendor_code string, pickup_time string, dropoff_time string,
        passenger_count int, trip_miles double, pickup_point string, dropoff_point string, fare_cents int,
        received_at timestamp_ntz
    """,
    "trip_lines": "line_id bigint, file_name string, line_text string",
    "zones": "rectangle string",
    "geofences": "fence_id bigint, rectangle string, active_from timestamp_ntz, active_to timestamp_ntz",
    "stands": "stand_id bigint, stand_name string, stand_point string",
    "analysis_tasks": "task_id bigint, output_prefix string, task_name string, params array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
