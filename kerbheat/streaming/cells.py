"""Streaming counts and rankings of grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.times import truncate_to_month
from kerbheat.grid import CITY_GRID, MONTH_CUBE
from kerbheat.operators.cells import clip_to_grid, count_by_cell, filter_to_period
from kerbheat.operators.getis_ord import getis_ord_scores, top_cells
from kerbheat.operators.parsing import parse_events
from kerbheat.plans.joins import lookup_join, filter_possible_matches
from kerbheat.plans.lineage import materialise
from kerbheat.sources.store import (
    TableChange,
    VersionedStore,
    TableSpec,
    month_partition_expr,
)
from kerbheat.streaming.live_job import StreamingJob

_LATE_THRESHOLD_HOURS = 24


class StreamingHotCells(StreamingJob):
    """Maintains the top 50 cells by Getis-Ord score for each calendar month.

    Spark's state store holds the running count of each cell. Every score depends on its month's mean, so each
    month affected by a batch is re-ranked from the stored counts. Other months are not recomputed.
    """

    table = TableSpec(
        "rankings",
        "pickup_month date, rank bigint, x bigint, y bigint, z bigint, gi_score double",
        month_partition_expr("pickup_month"),
    )
    output_mode = "update"
    _cells = TableSpec(
        "cells",
        "pickup_month date, x bigint, y bigint, z bigint, point_count bigint",
        month_partition_expr("pickup_month"),
    )

    def prepare(self, trips: DataFrame) -> DataFrame:
        month = truncate_to_month(F.col("ts")).alias("pickup_month")
        return count_by_cell(
            filter_to_period(parse_events(trips)), MONTH_CUBE, by=[month]
        )

    def changes(self, batch_df: DataFrame, store: VersionedStore) -> list[TableChange]:
        cell_upsert = store.upserted(
            self._cells, materialise(batch_df), ["pickup_month", *MONTH_CUBE.keys]
        )
        scored_df = getis_ord_scores(cell_upsert.rows, MONTH_CUBE, by=["pickup_month"])
        return [
            cell_upsert,
            TableChange(
                self.table,
                top_cells(scored_df, MONTH_CUBE, by=["pickup_month"]),
                cell_upsert.replaced,
            ),
        ]


class StreamingCellCounts(StreamingJob):
    """Counts records per square and date, and how many of them arrived more than 24 hours after pickup.

    Rows are deduplicated on ``trip_id`` and ``received_at``, however far apart the duplicates arrive. The set of
    seen keys is unbounded, so it is stored in Parquet rather than in the state store. It is filtered by the
    batch's keys before the join, so shuffle and write volumes stay roughly proportional to the batch size.
    """

    table = TableSpec(
        "counts",
        "x bigint, y bigint, pickup_date date, point_count bigint, late_count bigint",
        month_partition_expr("pickup_date"),
    )
    _seen = TableSpec(
        "seen",
        "trip_id bigint, received_at timestamp_ntz",
        month_partition_expr("received_at"),
    )

    def prepare(self, trips: DataFrame) -> DataFrame:
        deadline = F.col("ts") + F.make_dt_interval(hours=F.lit(_LATE_THRESHOLD_HOURS))
        return clip_to_grid(filter_to_period(parse_events(trips)), CITY_GRID).select(
            F.col("trip_id").cast("long"),
            F.col("received_at").cast("timestamp_ntz"),
            *CITY_GRID.keys,
            F.col("ts").cast("date").alias("pickup_date"),
            F.lit(1).alias("point_count"),
            (F.col("received_at") > deadline).cast("int").alias("late_count"),
        )

    def changes(self, batch_df: DataFrame, store: VersionedStore) -> list[TableChange]:
        dedup_keys = ["trip_id", "received_at"]
        deduped_df = materialise(batch_df.dropDuplicates(dedup_keys))
        seen_df = filter_possible_matches(
            store.read(self._seen, self._seen.partitions_of(deduped_df)),
            deduped_df,
            dedup_keys,
        )
        new_df = lookup_join(deduped_df, seen_df, dedup_keys, "left_anti")
        months = self.table.partitions_of(new_df)
        existing_df = store.read(self.table, months)
        grouped = existing_df.unionByName(new_df.select(existing_df.columns)).groupBy(
            *CITY_GRID.keys, "pickup_date"
        )
        counts_df = grouped.agg(
            *(F.sum(name).alias(name) for name in ("point_count", "late_count"))
        )
        return [
            store.appended(self._seen, new_df),
            TableChange(self.table, counts_df, months),
        ]
