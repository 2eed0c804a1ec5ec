"""Incrementally maintain tables from deliveries of new, duplicate and corrected trips.

Each delivery is a single commit, and the store records which deliveries it has applied. The jobs are therefore
idempotent: they are safe to rerun after a failure or with replayed deliveries. Shuffle and write volume is roughly
the size of the delivery, regardless of its id distribution or the length of the history.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.grid import CITY_GRID
from kerbheat.operators.cells import clip_to_grid, filter_to_period
from kerbheat.operators.parsing import parse_events
from kerbheat.operators.trip_versions import current_versions
from kerbheat.plans.joins import filter_possible_matches
from kerbheat.plans.lineage import materialise, new_scratch_path
from kerbheat.sources.store import (
    BatchId,
    TableChange,
    VersionedStore,
    TableSpec,
    month_partition_expr,
)

_VERSION_FIELDS = ("pickup_ts", "lon", "lat", "received_at")

CURRENT_TRIPS = TableSpec(
    "trips",
    """trip_id bigint, pickup_ts timestamp_ntz, lon double, lat double,
    first_received_at timestamp_ntz, received_at timestamp_ntz""",
)
CELL_COUNTS = TableSpec(
    "counts",
    "x bigint, y bigint, pickup_date date, point_count bigint",
    month_partition_expr("pickup_date"),
)
_COUNTED_VERSIONS = TableSpec(
    "versions",
    "trip_id bigint, pickup_ts timestamp_ntz, lon double, lat double, received_at timestamp_ntz",
    "pmod(hash(trip_id), 8)",
)


class Delivery(NamedTuple):
    """A batch of trip versions in the ``CURRENT_TRIPS`` schema, with its minimum and maximum ``trip_id``."""

    batch: BatchId
    versions: DataFrame
    lowest_id: int | None
    highest_id: int | None

    def in_range(self, stored_df: DataFrame) -> DataFrame:
        """Filter stored rows to this delivery's ``trip_id`` range, so Parquet statistics can skip the rest."""
        return stored_df.filter(
            F.col("trip_id").between(F.lit(self.lowest_id), F.lit(self.highest_id))
        )


def build_delivery(name: str, trips: DataFrame) -> Delivery:
    """Build a delivery from raw trip rows. ``name`` identifies it and must not be reused for different rows."""
    return Delivery(
        BatchId(name, 0),
        _parse_trip_versions(trips),
        *trips.agg(F.min("trip_id"), F.max("trip_id")).first(),
    )


def split_monthly_deliveries(trips: DataFrame) -> list[Delivery]:
    """Split raw trip rows in a single pass into one delivery per ``received_at`` month, oldest first.

    Each batch id combines the month with a checksum of its rows, so a month that is redelivered with additional
    rows is applied again.
    """
    spark = trips.sparkSession
    folder = new_scratch_path(spark, "deliveries")
    versions = _parse_trip_versions(trips).withColumn(
        "month", F.expr(month_partition_expr("received_at"))
    )
    versions.write.partitionBy("month").parquet(folder)
    staged_df = spark.read.schema(versions.schema).parquet(folder)
    checksum_expr = F.sum(F.xxhash64("trip_id", "received_at").cast("decimal(28,0)"))
    monthly_stats = (
        staged_df.groupBy("month")
        .agg(checksum_expr, F.min("trip_id"), F.max("trip_id"))
        .collect()
    )
    return [
        Delivery(
            BatchId(f"{month}/{checksum}", 0),
            staged_df.filter(F.col("month") == month).drop("month"),
            min_id,
            max_id,
        )
        for month, checksum, min_id, max_id in sorted(monthly_stats)
    ]


def merge_deliveries(
    spark: SparkSession, deliveries: Iterable[Delivery], folder: str
) -> DataFrame:
    """Upsert deliveries, in any order, into the current trips table in ``folder`` and return that table.

    Uses merge-on-read: each delivery's latest versions are appended without a lookup against stored rows.
    Superseded versions are filtered out on read and removed permanently when the store compacts its small folders.
    """
    store = _open_store(spark, folder, CURRENT_TRIPS)
    for delivery in deliveries:
        if not store.has_applied(delivery.batch):
            store.commit(
                delivery.batch,
                store.appended(CURRENT_TRIPS, delivery.versions, current_versions),
            )
    return current_versions(store.read(CURRENT_TRIPS))


def refresh_cell_counts(
    spark: SparkSession, deliveries: Iterable[Delivery], folder: str
) -> DataFrame:
    """Incrementally update the counts of current trips per grid square and date in ``folder``, and return them.

    Only each delivery's delta is counted, and only the affected month partitions are rewritten. Every counted
    version is logged so that it can be retracted when a later version arrives. The log is bucketed by id and
    filtered before the shuffle, so only versions of the delivered trips are shuffled.
    """
    store = _open_store(spark, folder, CELL_COUNTS)
    for delivery in deliveries:
        if not store.has_applied(delivery.batch):
            version_log = delivery.in_range(
                store.read(
                    _COUNTED_VERSIONS,
                    _COUNTED_VERSIONS.partitions_of(delivery.versions),
                )
            )
            updates = materialise(
                _find_updated_trips(
                    filter_possible_matches(
                        version_log, delivery.versions, ["trip_id"]
                    ),
                    delivery.versions,
                )
            )
            log_change = store.appended(
                _COUNTED_VERSIONS, updates.select("trip_id", "new.*")
            )
            store.commit(
                delivery.batch, log_change, _build_count_change(store, updates)
            )
    return store.read(CELL_COUNTS)


def read_current_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that :func:`merge_deliveries` maintains in ``folder``."""
    return current_versions(
        _open_store(spark, folder, CURRENT_TRIPS).read(CURRENT_TRIPS)
    )


def read_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that :func:`refresh_cell_counts` maintains in ``folder``."""
    return _open_store(spark, folder, CELL_COUNTS).read(CELL_COUNTS)


def _open_store(spark: SparkSession, folder: str, table: TableSpec) -> VersionedStore:
    """Open the store for ``table``. Each job tracks its own applied deliveries, so both can share a folder."""
    return VersionedStore(spark, f"{folder}/{table.name}-store")


def _parse_trip_versions(trips: DataFrame) -> DataFrame:
    received_at = F.col("received_at")
    return parse_events(trips, on_error="keep").select(
        F.col("trip_id").cast("long"),
        F.col("ts").alias("pickup_ts"),
        "lon",
        "lat",
        received_at.alias("first_received_at"),
        received_at,
    )


def _find_updated_trips(counted_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return trips whose latest delivered version (``new``) supersedes the latest counted one (``old``), if any."""
    tagged_dfs = [
        df.select("trip_id", *_VERSION_FIELDS, F.lit(side).alias("side"))
        for side, df in (("old", counted_df), ("new", delivered_df))
    ]

    def latest_version(side: str) -> Column:
        received_at = F.when(F.col("side") == side, F.col("received_at"))
        return F.struct(
            *(F.max_by(field, received_at).alias(field) for field in _VERSION_FIELDS)
        ).alias(side)

    old_received_at = F.col("old.received_at")
    new_received_at = F.col("new.received_at")
    trips = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1])
        .groupBy("trip_id")
        .agg(latest_version("old"), latest_version("new"))
    )
    return trips.filter(old_received_at.isNull() | (new_received_at > old_received_at))


def _build_count_change(store: VersionedStore, updates: DataFrame) -> TableChange:
    """Build the change that increments each ``new`` version's cell count and decrements each ``old`` version's."""
    signed_versions = [
        F.struct(
            F.col(f"{side}.pickup_ts").alias("ts"),
            f"{side}.lon",
            f"{side}.lat",
            F.lit(sign).alias("sign"),
        )
        for side, sign in (("new", 1), ("old", -1))
    ]
    deltas = clip_to_grid(
        filter_to_period(updates.select(F.inline(F.array(*signed_versions)))), CITY_GRID
    ).select(
        "x",
        "y",
        F.col("ts").cast("date").alias("pickup_date"),
        F.col("sign").alias("point_count"),
    )
    affected_months = CELL_COUNTS.partitions_of(deltas)
    grouped = (
        store.read(CELL_COUNTS, affected_months)
        .unionByName(deltas)
        .groupBy("x", "y", "pickup_date")
    )
    counts = grouped.agg(F.sum("point_count").alias("point_count"))
    return TableChange(
        CELL_COUNTS, counts.filter(F.col("point_count") > 0), affected_months
    )
