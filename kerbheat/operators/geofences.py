"""Operators for geofences: zones whose number grows with the data, sized from single addresses to whole districts.

``fences`` must have a unique ``fence_id`` and bounds. Each operator reads it once and checkpoints what it needs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.geometry import BOUNDS, Box
from kerbheat.functions.times import epoch_seconds, from_epoch_seconds
from kerbheat.operators.components import connected_components
from kerbheat.operators.crowded_tiles import CrowdedTiles
from kerbheat.operators.rectangle_index import RectangleIndex, count_by_position
from kerbheat.operators.zones import index_zones
from kerbheat.plans.joins import lookup_join, mark_possible_matches
from kerbheat.plans.lineage import materialise

# Sentinel for open-ended intervals: further from the Unix epoch than any timestamp.
_UNBOUNDED_SECONDS = 10**13


def count_by_fence(points: DataFrame, fences: DataFrame) -> DataFrame:
    """Compute ``point_count`` for each fence that contains at least one point."""
    fences = materialise(fences.select("fence_id", *BOUNDS))
    always_active = fences.withColumns({"from_second": F.lit(0), "to_second": F.lit(0)})
    return _compute_fence_totals(
        points.withColumn("second", F.lit(0)), always_active
    ).select("fence_id", "point_count")


def count_by_active_fence(events: DataFrame, fences: DataFrame) -> DataFrame:
    """Count each fence's events in ``[active_from, active_to)``, with the first and last event time.

    A null bound leaves the interval open-ended on that side. ``ts`` is in whole seconds.
    """
    period_cols = {
        "from_second": F.coalesce(
            epoch_seconds(F.col("active_from")), F.lit(-_UNBOUNDED_SECONDS)
        ),
        "to_second": F.coalesce(
            epoch_seconds(F.col("active_to")) - 1, F.lit(_UNBOUNDED_SECONDS)
        ),
    }
    fences = materialise(
        fences.withColumns(period_cols).select("fence_id", *BOUNDS, *period_cols)
    )
    totals = _compute_fence_totals(
        events.withColumn("second", epoch_seconds(F.col("ts"))), fences
    )
    return fences.join(totals, "fence_id", "left").select(
        "fence_id",
        F.coalesce("point_count", F.lit(0)).alias("point_count"),
        from_epoch_seconds(F.col("first_second")).alias("first_pickup"),
        from_epoch_seconds(F.col("last_second")).alias("last_pickup"),
    )


def find_fence_zone_overlaps(fences: DataFrame, zones: DataFrame) -> DataFrame:
    """Pair each fence with the distinct zones it intersects, with the overlap area and whether the zone covers it."""
    index = RectangleIndex.build(
        materialise(fences.select("fence_id", *BOUNDS)), "fence"
    )
    fence, zone = Box.of("fence"), Box.of("zone")
    return index.join_rectangles(index_zones(zones)).select(
        "fence.fence_id",
        "zone.rectangle",
        zone.intersection(fence).area.alias("overlap_area"),
        zone.covers(fence).alias("fence_inside"),
    )


def assign_areas(fences: DataFrame) -> DataFrame:
    """Add ``area_id``, the lowest ``fence_id`` in each connected component of intersecting fences."""
    fences = materialise(fences)
    index = RectangleIndex.build(fences.select("fence_id", *BOUNDS), "fence")
    crowded = CrowdedTiles.find(index)
    pairs = (crowded.rest if crowded else index).join_visitors(index.renamed("visitor"))
    edges = pairs.select("fence.fence_id", F.col("visitor.fence_id").alias("linked_id"))
    if crowded:
        edges = edges.unionByName(crowded.links())
    areas = connected_components(edges.filter(F.col("fence_id") != F.col("linked_id")))
    labelled = fences.join(areas.toDF("fence_id", "area_id"), "fence_id", "left")
    return labelled.withColumn("area_id", F.coalesce("area_id", "fence_id"))


def dissolve_fences(points: DataFrame, fences: DataFrame) -> DataFrame:
    """Merge intersecting fences into areas, each with its bounds and the count of points in any of its fences."""
    fences = materialise(assign_areas(fences.select("fence_id", *BOUNDS)))
    index = RectangleIndex.build(fences, "fence")
    crowded = CrowdedTiles.find(index)
    positions = count_by_position(points)
    if crowded or not index.is_small:
        positions = materialise(positions)
    matches = (
        (crowded.rest if crowded else index)
        .join_points(positions)
        .select(*positions.columns, "fence.area_id")
    )
    if crowded:
        matches = matches.unionByName(crowded.areas(positions))
    counts = (
        matches.distinct()
        .groupBy("area_id")
        .agg(F.sum("point_count").alias("point_count"))
    )
    areas = fences.groupBy("area_id").agg(
        F.count("*").alias("fence_count"), *Box.of().envelope()
    )
    return areas.join(counts, "area_id", "left").fillna({"point_count": 0})


def _compute_fence_totals(events: DataFrame, fences: DataFrame) -> DataFrame:
    """Compute the count and first and last ``second`` of the events within each fence's bounds and active period.

    The events are scanned once. Fences small enough to broadcast are aggregated during that scan. Probes for the
    remaining fences are deferred only if their tile may contain one, and identical probes are pre-aggregated.
    """
    index = RectangleIndex.build(fences, "fence")
    crowded = CrowdedTiles.find(index)
    small_index, large_index = (crowded.rest if crowded else index).by_weight()
    events = events.select(
        "lon", "lat", F.col("second").cast("long"), F.lit(1).alias("point_count")
    )
    probes = index.point_probes(events)
    if not (crowded or large_index.level_bytes):
        return _aggregate_matches(
            probes.join(F.broadcast(small_index.tiles()), "tile").filter(
                _in_fence_condition()
            )
        )

    deferred_tiles = (
        large_index.tiles().select("tile").union(crowded.loads.select("tile"))
        if crowded
        else large_index.tiles()
    )
    joined = mark_possible_matches(probes, deferred_tiles, ["tile"], "later").join(
        F.broadcast(small_index.tiles()), "tile", "left"
    )
    is_deferred = F.col("later") & F.col("fence").isNull()
    deferred_keys = {
        name: F.when(is_deferred, F.col(name))
        for name in ("tile", "lon", "lat", "second")
    }
    aggregated = materialise(
        _aggregate_matches(
            joined.filter(is_deferred | _in_fence_condition()), **deferred_keys
        )
    )
    partial_totals = [aggregated.filter(F.col("tile").isNull()).drop(*deferred_keys)]
    deferred_probes = aggregated.filter(F.col("tile").isNotNull()).select(
        *deferred_keys, "point_count"
    )
    if large_index.level_bytes:
        pairs = lookup_join(
            deferred_probes,
            large_index.tiles(),
            ["tile"],
            "inner",
            large_index.size_bytes,
        )
        partial_totals.append(_aggregate_matches(pairs.filter(_in_fence_condition())))
    if crowded:
        partial_totals.append(crowded.totals(deferred_probes))
    return (
        reduce(DataFrame.unionByName, partial_totals)
        .groupBy("fence_id")
        .agg(*_count_and_time_range_aggs("first_second", "last_second"))
    )


def _in_fence_condition() -> Column:
    is_active = F.col("second").between(
        F.col("fence.from_second"), F.col("fence.to_second")
    )
    return Box.of("fence").holds(F.col("lon"), F.col("lat")) & is_active


def _aggregate_matches(pairs: DataFrame, **by: Column) -> DataFrame:
    keys = [key.alias(name) for name, key in by.items()]
    return pairs.groupBy("fence.fence_id", *keys).agg(
        *_count_and_time_range_aggs("second", "second")
    )


def _count_and_time_range_aggs(first_col: str, last_col: str) -> list[Column]:
    total = F.sum("point_count").alias("point_count")
    return [
        total,
        F.min(first_col).alias("first_second"),
        F.max(last_col).alias("last_second"),
    ]
