"""Trip deduplication and stuck meter detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import get_shuffle_partitions


def current_versions(trips: DataFrame) -> DataFrame:
    """Deduplicate by ``trip_id``, keeping the latest received record and the trip's ``first_received_at``.

    The output is also valid input, so merging new rows into it is idempotent and order-independent. Unlike a
    window function, an aggregation combines heavily duplicated trips map-side, before the shuffle.
    """
    first_received_col = (
        "first_received_at" if "first_received_at" in trips.columns else "received_at"
    )
    value_cols = [
        name
        for name in trips.columns
        if name not in ("trip_id", "first_received_at", "received_at")
    ]
    return trips.groupBy("trip_id").agg(
        *(F.max_by(name, "received_at").alias(name) for name in value_cols),
        F.min(first_received_col).alias("first_received_at"),
        F.max("received_at").alias("received_at"),
    )


def stuck_meter_runs(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Find runs of at least ``min_trips`` consecutive trips by one cab with the same pickup position.

    ``trips`` must have a unique ``trip_id`` and non-null ``cab_id``, ``ts``, ``lon`` and ``lat``. A window
    partitioned only by cab would send all rows of a faulty shared ``cab_id`` to one task. To avoid this skew, trips
    are range-partitioned, runs are found within each partition, and only boundary runs are merged across partitions.
    """
    pickups = trips.select("cab_id", "ts", "trip_id", "lon", "lat")
    partitioned = pickups.repartitionByRange(
        get_shuffle_partitions(trips.sparkSession), "cab_id", "ts", "trip_id"
    )
    local_window = Window.partitionBy("cab_id", "slice").orderBy("ts", "trip_id")
    is_boundary = (
        F.lag("trip_id").over(local_window).isNull()
        | F.lead("trip_id").over(local_window).isNull()
    )
    initial_runs = partitioned.withColumn("slice", F.spark_partition_id()).withColumns(
        {
            "last_pickup": F.col("ts"),
            "trip_count": F.lit(1),
            "at_end": is_boundary,
            "begins": _has_moved(local_window),
        }
    )
    is_long_run = F.col("trip_count") >= min_trips
    local_runs = materialise(
        _merge_adjacent_runs(initial_runs, ["cab_id", "slice"]).filter(
            F.col("at_end") | is_long_run
        )
    )

    cab_window = Window.partitionBy("cab_id").orderBy("ts", "trip_id")
    is_run_start = _has_moved(cab_window) | (
        F.lag("slice").over(cab_window) == F.col("slice")
    )
    boundary_runs = _merge_adjacent_runs(
        local_runs.filter("at_end").withColumn("begins", is_run_start), ["cab_id"]
    )
    runs = boundary_runs.unionByName(
        local_runs.filter(~F.col("at_end")).drop("slice")
    ).filter(is_long_run)
    return runs.withColumnsRenamed(
        {"trip_id": "first_trip_id", "ts": "first_pickup"}
    ).select(
        "cab_id",
        "first_trip_id",
        "lon",
        "lat",
        "first_pickup",
        "last_pickup",
        "trip_count",
    )


def _has_moved(window: WindowSpec) -> Column:
    lon, lat = F.col("lon"), F.col("lat")
    return ~(
        F.lag(lon).over(window).eqNullSafe(lon)
        & F.lag(lat).over(window).eqNullSafe(lat)
    )


def _merge_adjacent_runs(runs: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge each run into the previous one unless ``begins`` is true, keeping the first ``trip_id`` and ``ts``."""
    window = (
        Window.partitionBy(partition_cols)
        .orderBy("ts", "trip_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_trip_id = F.last(
        F.when(F.col("begins"), F.col("trip_id")), ignorenulls=True
    ).over(window)
    return (
        runs.withColumn("trip_id", first_trip_id)
        .groupBy(*partition_cols, "trip_id", "lon", "lat")
        .agg(
            F.min("ts").alias("ts"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
            F.bool_or("at_end").alias("at_end"),
        )
    )
