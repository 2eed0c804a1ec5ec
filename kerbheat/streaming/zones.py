"""Streaming counts per zone. Spark's state store holds one running count per zone or window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.operators.cells import filter_to_period
from kerbheat.operators.parsing import parse_events, parse_points
from kerbheat.operators.rectangle_index import RectangleIndex
from kerbheat.operators.zones import deduplicate_zones
from kerbheat.plans.lineage import materialise
from kerbheat.sources.store import (
    TableChange,
    VersionedStore,
    TableSpec,
    month_partition_expr,
)
from kerbheat.streaming.live_job import StreamingJob


class _StreamingZoneJob(StreamingJob):
    """Base class for jobs that join the stream to a snapshot of the parsed ``zones`` taken at query start."""

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame) -> None:
        super().__init__(spark, folder)
        self.zones = zones

    def _join_zones(self, points: DataFrame) -> DataFrame:
        return RectangleIndex.build(
            materialise(deduplicate_zones(self.zones)), "zone"
        ).join_points(points)


class StreamingHotZones(_StreamingZoneJob):
    """Maintains a running ``point_count`` per zone. As in the batch job, a zone listed twice is counted twice."""

    table = TableSpec("counts", "rectangle string, point_count bigint")
    output_mode = "complete"

    def prepare(self, trips: DataFrame) -> DataFrame:
        joined_df = self._join_zones(parse_points(trips).select("lon", "lat"))
        return joined_df.groupBy("zone.rectangle").agg(
            F.sum("zone.zone_rows").alias("point_count")
        )

    def changes(self, batch_df: DataFrame, store: VersionedStore) -> list[TableChange]:
        return [TableChange(self.table, materialise(batch_df), replaced=[0])]


class StreamingZoneWindows(_StreamingZoneJob):
    """Counts pickups per distinct zone in one-hour windows of pickup time that slide every 30 minutes."""

    table = TableSpec(
        "windows",
        "rectangle string, window_start timestamp_ntz, window_end timestamp_ntz, point_count bigint",
        month_partition_expr("window_start"),
    )
    output_mode = "update"

    def prepare(self, trips: DataFrame) -> DataFrame:
        return (
            self._join_zones(
                filter_to_period(parse_events(trips)).select("lon", "lat", "ts")
            )
            .groupBy("zone.rectangle", F.window("ts", "60 minutes", "30 minutes"))
            .count()
            .select("rectangle", "window.start", "window.end", "count")
            .toDF("rectangle", "window_start", "window_end", "point_count")
        )

    def changes(self, batch_df: DataFrame, store: VersionedStore) -> list[TableChange]:
        return [
            store.upserted(
                self.table, materialise(batch_df), ["rectangle", "window_start"]
            )
        ]
