"""Burst detection: sessionize the pickups in each grid square by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbheat.functions.times import epoch_seconds, truncate_to_month
from kerbheat.grid import CITY_GRID
from kerbheat.operators.cells import clip_to_grid, filter_to_period
from kerbheat.operators.parsing import parse_events
from kerbheat.plans.lineage import materialise
from kerbheat.sources.store import (
    TableChange,
    VersionedStore,
    TableSpec,
    month_partition_expr,
)
from kerbheat.streaming.live_job import StreamingJob


class StreamingSquareBursts(StreamingJob):
    """Detects bursts of at least ``min_count`` pickups. A gap longer than ``pause_minutes`` ends a burst.

    A session window would be skewed, sending all pickups in the busiest square to one task. Instead, pickups are
    pre-aggregated into time buckets of ``pause_minutes``, and the resulting intervals are merged with the stored
    intervals for the same month. A late pickup can therefore merge two bursts at any time. Bursts that span a
    month boundary are merged on read.
    """

    table = TableSpec(
        "stretches",
        "x bigint, y bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, point_count bigint",
        month_partition_expr("first_pickup"),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pause_minutes: int = 30,
        min_count: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.pause_minutes = pause_minutes
        self.min_count = min_count

    def prepare(self, trips: DataFrame) -> DataFrame:
        pickup_time = F.col("ts")
        return clip_to_grid(filter_to_period(parse_events(trips)), CITY_GRID).select(
            "x",
            "y",
            pickup_time.alias("first_pickup"),
            pickup_time.alias("last_pickup"),
            F.lit(1).alias("point_count"),
        )

    def changes(self, batch_df: DataFrame, store: VersionedStore) -> list[TableChange]:
        start = F.col("first_pickup")
        time_bucket = F.floor(epoch_seconds(start) / (60 * self.pause_minutes))
        new_intervals = materialise(
            _merge_intervals(batch_df, truncate_to_month(start), time_bucket)
        )
        months = self.table.partitions_of(new_intervals)
        intervals = store.read(self.table, months).unionByName(new_intervals)
        return [
            TableChange(
                self.table,
                self._merge_close(intervals, truncate_to_month(start)),
                months,
            )
        ]

    def result(self) -> DataFrame:
        return self._merge_close(super().result()).filter(
            F.col("point_count") >= self.min_count
        )

    def _merge_close(
        self, intervals: DataFrame, group_key: Column | None = None
    ) -> DataFrame:
        """Merge intervals that overlap or are at most ``pause_minutes`` apart, per square and ``group_key``."""
        window = Window.partitionBy("x", "y", "scope").orderBy(
            "first_pickup", "last_pickup"
        )
        max_previous_end = F.max("last_pickup").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        max_gap = F.make_dt_interval(mins=F.lit(self.pause_minutes))
        sessionized_df = (
            intervals.withColumn("scope", F.lit(0) if group_key is None else group_key)
            .withColumn("begins", F.col("first_pickup") > max_previous_end + max_gap)
            .withColumn("burst", F.count_if("begins").over(window))
        )
        return _merge_intervals(sessionized_df, F.col("scope"), F.col("burst"))


def _merge_intervals(intervals: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate to one interval per square and combination of ``keys``."""
    return (
        intervals.groupBy("x", "y", *keys)
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("point_count").alias("point_count"),
        )
        .select("x", "y", "first_pickup", "last_pickup", "point_count")
    )
