"""Data quality checks for raw trip file lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.logic import sum_if
from kerbheat.grid import CITY_GRID, Grid
from kerbheat.operators.cells import assign_cells
from kerbheat.operators.parsing import parse_events
from kerbheat.sources.trip_files import split_fields


def classify_trips(trips: DataFrame) -> DataFrame:
    """Parse split lines and add ``status``: the first match of ``short``, ``bad_point``, ``bad_time`` or ``ok``."""
    status = (
        F.when(F.col("pickup_point").isNull(), "short")
        .when(F.col("lon").isNull(), "bad_point")
        .when(F.col("ts").isNull(), "bad_time")
        .otherwise("ok")
    )
    return parse_events(trips, on_error="keep").withColumn("status", status)


def audit_lines(lines: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Count blank, malformed, off-grid and duplicate lines per ``file_name``, and report each file's time range.

    A line may be counted in several columns. Duplicates are detected by a 128-bit hash of the whole line, so the
    text itself is never shuffled and even the largest file is distributed across all tasks. The probability of
    any hash collision among a trillion lines is about one in 10**15.
    """
    parsed = assign_cells(parse_events(split_fields(lines), on_error="keep"), grid)
    is_blank = F.coalesce("line_text", F.lit("")) == ""
    has_point_field = F.col("pickup_point").isNotNull()
    lon = F.col("lon")
    occurrences = F.col("count")
    checks = {
        "blank_lines": is_blank,
        "short_lines": ~is_blank & ~has_point_field,
        "bad_points": has_point_field & lon.isNull(),
        "bad_times": has_point_field & F.col("ts").isNull(),
        "zero_points": (lon == 0) & (F.col("lat") == 0),
        "off_grid": ~grid.holds(),
    }
    hash_cols = [F.xxhash64(F.lit(seed), "line_text") for seed in range(2)]
    flagged = parsed.withColumns(
        {**checks, "pickup": F.when(has_point_field, F.col("ts"))}
    )
    distinct_lines = flagged.groupBy("file_name", *hash_cols, *checks, "pickup").count()
    return distinct_lines.groupBy("file_name").agg(
        F.sum(occurrences).alias("line_count"),
        *(sum_if(F.col(name), occurrences).alias(name) for name in checks),
        sum_if(~F.col("blank_lines"), occurrences - 1).alias("repeated_lines"),
        F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"),
    )
