"""Spatial joins against a set of rectangles of any number and any mix of sizes.

Each rectangle is indexed in the few tiles that it intersects, on a level whose tiles are about its own size. A point
probes one tile on each level in use, so it is compared only with nearby rectangles, and with each once. This is the
partition-based join of Patel and DeWitt (1996) with the size separation of Koudas and Sevcik (1997).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbheat.functions.geometry import Box
from kerbheat.functions.tiles import (
    FINEST_LEVEL,
    tile_key_for_point,
    tile_index,
    tile_key,
)
from kerbheat.plans.joins import (
    fits_broadcast,
    lookup_join,
    filter_possible_matches,
    row_bytes,
)
from kerbheat.plans.lineage import materialise

# Testing a point against this many rectangles costs about as much as probing one more level.
_SMALL_COUNT_THRESHOLD = 12
# A size class may always use this many tiles on a finer level, which reduces false-positive candidates.
_EXTRA_TILE_BUDGET = 4096
# Above this count, so many rectangles may overlap that duplicate points are worth pre-aggregating.
_SHALLOW_THRESHOLD = 1024


@dataclass(frozen=True)
class RectangleIndex:
    """A multi-level tile index of rectangles. Joins return a rectangle's columns as a struct called ``name``.

    ``level_bytes`` bounds the size of each level's tile list. It decides between a broadcast join, which avoids
    shuffling the points, and a salted shuffle join. Joins exclude the tiles in ``skipped``, which are searched
    separately.
    """

    name: str
    entries: DataFrame
    count: int
    level_bytes: Mapping[int, int]
    skipped: DataFrame | None = None

    @classmethod
    def build(cls, rectangles: DataFrame, name: str) -> RectangleIndex:
        """Index rows that have bounds columns. Triggers one small Spark job to count them by size class."""
        box = Box.of()
        extent = F.greatest(box.width, box.height, F.lit(2.0 ** (FINEST_LEVEL + 1)))
        size = F.ceil(F.log2(extent)).cast("int")
        class_stats = (
            rectangles.groupBy(size)
            .agg(F.count("*"), F.sum(row_bytes(rectangles)))
            .collect()
        )
        counts = {size_class: count for size_class, count, _ in class_stats}
        levels = choose_levels(counts) or {0: 0}
        level_bytes = Counter(dict.fromkeys(levels.values(), 0))
        for size_class, _, class_bytes in class_stats:
            level_bytes[levels[size_class]] += class_bytes * _max_tiles_per_rectangle(
                size_class, levels[size_class]
            )
        level = F.map_from_arrays(F.lit(list(levels)), F.lit(list(levels.values())))[
            size
        ]
        return cls(
            name,
            rectangles.withColumn("_level", level),
            sum(counts.values()),
            dict(level_bytes),
        )

    @property
    def size_bytes(self) -> int:
        return sum(self.level_bytes.values())

    @property
    def is_small(self) -> bool:
        """Whether the whole tile list is small enough to broadcast."""
        return fits_broadcast(self.entries.sparkSession, self.size_bytes)

    def renamed(self, name: str) -> RectangleIndex:
        """Return the same index under another struct name, for self-joins."""
        return replace(self, name=name)

    def on_levels(self, levels: Collection[int]) -> RectangleIndex:
        """Return the index filtered to the given levels."""
        entries = self.entries.filter(F.col("_level").isin(list(levels)))
        return replace(
            self,
            entries=entries,
            level_bytes={level: self.level_bytes[level] for level in levels},
        )

    def by_weight(self) -> tuple[RectangleIndex, RectangleIndex]:
        """Split the index into the levels that can be broadcast together and the rest. Either part may be empty.

        If the whole index is too large to broadcast, the first part holds the sparsely populated levels. Those are
        mostly the coarse ones, whose few tiles would be heavily skewed keys in a shuffle join.
        """
        spark = self.entries.sparkSession
        levels = self.level_bytes
        broadcast_levels = {
            level
            for level, size in levels.items()
            if self.is_small or fits_broadcast(spark, size * len(levels))
        }
        return self.on_levels(broadcast_levels), self.on_levels(
            levels.keys() - broadcast_levels
        )

    def tiles(self) -> DataFrame:
        """Return one row for each rectangle and ``tile`` that it intersects."""
        exploded = _explode_to_tiles(self.entries, self.name).select("tile", self.name)
        return (
            exploded
            if self.skipped is None
            else lookup_join(exploded, self.skipped, ["tile"], "left_anti")
        )

    def point_probes(self, points: DataFrame, prefix: str = "") -> DataFrame:
        """Explode each point to the ``tile`` that contains it on every level in use."""
        keys = [
            tile_key_for_point(
                F.col(f"{prefix}lon"), F.col(f"{prefix}lat"), F.lit(level)
            )
            for level in self.level_bytes
        ]
        return points.withColumn("tile", F.explode(F.array(*keys)))

    def rectangle_probes(self, probe_index: RectangleIndex, rise: int = 0) -> DataFrame:
        """Explode each probe rectangle to every ``tile`` it intersects on levels at least ``rise`` above its own."""
        probes_by_level = (
            probe_index.entries.withColumnRenamed("_level", "_own_level")
            .withColumn(
                "_level", F.explode(F.lit(list(self.level_bytes)).cast("array<int>"))
            )
            .filter(F.col("_level") >= F.col("_own_level") + rise)
            .drop("_own_level")
        )
        return _explode_to_tiles(probes_by_level, probe_index.name)

    def join_points(self, points: DataFrame, prefix: str = "") -> DataFrame:
        """Join each point to every rectangle that contains it. ``prefix`` is prepended to ``lon`` and ``lat``.

        An index too large to broadcast scans the points once for each of its :meth:`by_weight` parts.
        """
        candidates = self._meet(lambda subindex: subindex.point_probes(points, prefix))
        contains_point = Box.of(self.name).holds(
            F.col(f"{prefix}lon"), F.col(f"{prefix}lat")
        )
        return candidates.filter(contains_point).select(*points.columns, self.name)

    def join_counted(self, points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Like :meth:`join_points`, for counting: each row represents ``point_count`` identical points.

        Duplicates are pre-aggregated when they would be shuffled anyway, or when many rectangles could contain them.
        """
        if self.count <= _SHALLOW_THRESHOLD and self.is_small:
            return self.join_points(
                points.select("lon", "lat", *by, F.lit(1).alias("point_count"))
            )
        position_counts = count_by_position(points, by)
        return self.join_points(
            position_counts if self.is_small else materialise(position_counts)
        )

    def with_matches(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of the rectangles that contain each point, keeping one row per point."""
        empty_matches = F.array().cast(ArrayType(self.entries.drop("_level").schema))
        if not self.is_small:
            pairs = self.join_points(
                materialise(points.select("lon", "lat").distinct())
            )
            matches = pairs.groupBy("lon", "lat").agg(
                F.collect_list(self.name).alias(output_col)
            )
            matched = lookup_join(points, matches, ["lon", "lat"], "left")
            return matched.select(
                *points.columns, F.coalesce(output_col, empty_matches).alias(output_col)
            )
        lon, lat = F.col("lon"), F.col("lat")
        by_tile = self.tiles().groupBy(F.col("tile").alias("_tile"))
        tile_lookup = F.broadcast(
            by_tile.agg(F.collect_list(self.name).alias("_nearby"))
        )
        level_matches = F.filter(
            F.coalesce("_nearby", empty_matches),
            lambda entry: Box.of(entry).holds(lon, lat),
        )
        matched = points.withColumn(output_col, empty_matches)
        for level in self.level_bytes:
            candidates = matched.withColumn(
                "_tile", tile_key_for_point(lon, lat, F.lit(level))
            ).join(tile_lookup, "_tile", "left")
            matched = candidates.select(
                *points.columns, F.concat(output_col, level_matches).alias(output_col)
            )
        return matched

    def join_rectangles(self, other: RectangleIndex) -> DataFrame:
        """Return one row, as two structs, for each pair of intersecting rectangles from this index and ``other``.

        Each pair is joined on the coarser of its two levels.
        """
        return other.join_visitors(self).unionByName(self.join_visitors(other, rise=1))

    def join_visitors(self, probe_index: RectangleIndex, rise: int = 0) -> DataFrame:
        """Return the intersecting pairs in which this side's level is at least ``rise`` above the probe side's."""
        min_level = min(probe_index.level_bytes) + rise
        build_index = self.on_levels(
            [level for level in self.level_bytes if level >= min_level]
        )
        candidates = build_index._meet(
            lambda subindex: subindex.rectangle_probes(probe_index, rise)
        )
        build_box = Box.of(self.name)
        probe_box = Box.of(probe_index.name)
        # A pair may share several tiles; deduplicate by keeping only the tile with the minimum corner of its overlap.
        overlap = build_box.intersection(probe_box)
        is_reference_tile = tile_key_for_point(
            overlap.min_lon, overlap.min_lat, F.col("_level")
        ) == F.col("tile")
        return candidates.filter(
            build_box.touches(probe_box) & is_reference_tile
        ).select(probe_index.name, self.name)

    def _meet(self, make_probes: Callable[[RectangleIndex], DataFrame]) -> DataFrame:
        """Join probes to the rectangles in their tiles. Probes of empty tiles are dropped before any shuffle."""
        if self.is_small or not self.level_bytes:
            return lookup_join(
                make_probes(self), self.tiles(), ["tile"], "inner", self.size_bytes
            )
        broadcast_index, shuffle_index = self.by_weight()
        probes = make_probes(shuffle_index)
        if not probes.isStreaming:
            probes = materialise(
                filter_possible_matches(probes, shuffle_index.tiles(), ["tile"])
            )
        pairs = lookup_join(
            probes, shuffle_index.tiles(), ["tile"], "inner", shuffle_index.size_bytes
        )
        return (
            pairs.unionByName(broadcast_index._meet(make_probes))
            if broadcast_index.level_bytes
            else pairs
        )


def count_by_position(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one ``point_count`` per position and ``by`` group, so a busy location is joined only once."""
    return points.groupBy("lon", "lat", *by).agg(F.count("*").alias("point_count"))


def choose_levels(counts: Mapping[int, int]) -> dict[int, int]:
    """Choose a tile level for each size class, given its rectangle count. Class ``n`` is up to ``2**n`` wide.

    Every level adds a lookup per point, so a class reuses an existing level where that is cheap. Common classes are
    assigned first, then rare ones in descending order of size.
    """

    def is_suitable_level(size: int, level: int) -> bool:
        if level >= size:
            return level - size <= 2 or counts[size] <= _SMALL_COUNT_THRESHOLD
        return counts[size] * _max_tiles_per_rectangle(size, level) <= max(
            _EXTRA_TILE_BUDGET, 4 * max(counts.values())
        )

    levels: dict[int, int] = {}
    for size in sorted(
        counts,
        key=lambda size: (max(counts[size], _SMALL_COUNT_THRESHOLD), size),
        reverse=True,
    ):
        reusable_levels = [
            (abs(level - size), level)
            for level in levels.values()
            if is_suitable_level(size, level)
        ]
        new_level = size - 1 if is_suitable_level(size, size - 1) else size
        levels[size] = min(reusable_levels)[1] if reusable_levels else new_level
    return levels


def _max_tiles_per_rectangle(size: int, level: int) -> int:
    return (2 ** max(size - level, 0) + 1) ** 2


def _explode_to_tiles(entries: DataFrame, name: str) -> DataFrame:
    """Explode each entry, as the struct ``name``, to every ``tile`` that it intersects on its ``_level``."""
    box, level = Box.of(), F.col("_level")
    entry_struct = F.struct(
        *(column for column in entries.columns if column != "_level")
    ).alias(name)
    tile_columns = F.sequence(
        tile_index(box.min_lon, level), tile_index(box.max_lon, level)
    )
    tile_rows = F.sequence(
        tile_index(box.min_lat, level), tile_index(box.max_lat, level)
    )
    return (
        entries.withColumn("_column", F.explode(tile_columns))
        .withColumn("_row", F.explode(tile_rows))
        .select(
            entry_struct,
            level,
            tile_key(level, F.col("_column"), F.col("_row")).alias("tile"),
        )
    )
