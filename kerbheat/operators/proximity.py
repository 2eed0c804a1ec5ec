"""Joins by planar distance between pickups and taxi stands.

``stands`` have a unique ``stand_id``, ``lon`` and ``lat``. Stands at one position are deduplicated into one *site*.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.geometry import BOUNDS, MAX_LON, Box, squared_length
from kerbheat.functions.tiles import FINEST_LEVEL, tile_key_for_point
from kerbheat.operators.rectangle_index import RectangleIndex
from kerbheat.plans.joins import lookup_join
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import repartition_for_parallelism

# Absolute (degrees) and relative tolerances, well above floating-point error. They can only add candidates.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-13

_MAX_TILE_MAP_SITES = 5000
_MAP_TILES_PER_SIDE = 128
# Block widths, in tiles, for the successive passes that prune the tile map's candidate lists.
_MAP_STEPS = (8, 1)

_COARSEST_LEVEL = 6
_LEVELS_PER_STEP = 3
_CANDIDATES_PER_POSITION = 8


def count_points_near_stands(
    points: DataFrame, stands: DataFrame, radius: float = 0.002
) -> DataFrame:
    """For each stand, return the number of points within ``radius`` degrees and their mean distance."""
    lon, lat = F.col("lon"), F.col("lat")
    sites = (
        stands.select(lon, lat)
        .distinct()
        .withColumns(Box.around(lon, lat, radius + _ABSOLUTE_TOLERANCE).columns())
    )
    index = RectangleIndex.build(sites, "site")
    distance = F.sqrt(_squared_distance(F.col("site"), lon, lat))
    count = F.sum("point_count")
    totals = (
        index.join_counted(points)
        .filter(distance <= radius)
        .groupBy("site.lon", "site.lat")
        .agg(
            count.alias("point_count"),
            (F.sum(distance * F.col("point_count")) / count).alias("mean_distance"),
        )
    )
    joined = lookup_join(stands, totals, ["lon", "lat"], "left", index.size_bytes)
    return joined.select("stand_id", "point_count", "mean_distance").fillna(
        {"point_count": 0}
    )


def nearest_stand(
    points: DataFrame, stands: DataFrame, max_tile_map_sites: int = _MAX_TILE_MAP_SITES
) -> DataFrame:
    """Add the ``stand_id`` and ``distance`` of the nearest stand, with no distance limit. Ties go to the lowest id.

    Space is partitioned into tiles, and each tile keeps only the sites that could be nearest to some point in it
    (Kanungo et al., 2002). Up to ``max_tile_map_sites`` sites, a small tile map is used and the points aren't
    shuffled. With more, the tiles that contain points are refined iteratively.
    """
    sites = stands.groupBy("lon", "lat").agg(F.min("stand_id").alias("stand_id"))
    percentile_bounds = [
        F.percentile_approx(name, [0.02, 0.98]) for name in ("lon", "lat")
    ]
    site_count, *extents = sites.agg(F.count("*"), *percentile_bounds).first()
    sites = sites.select(F.struct("stand_id", "lon", "lat").alias("site"))
    if site_count > max_tile_map_sites:
        return _nearest_by_refinement(points, sites)
    return _nearest_by_tile_map(
        points, sites, *(_TileMapAxis.around(*(extent or (0, 0))) for extent in extents)
    )


class _TileMapAxis(NamedTuple):
    """One tile map axis, ``_MAP_TILES_PER_SIDE`` tiles long. Out-of-range coordinates are clamped to the end tiles."""

    origin: float
    step: float

    @classmethod
    def around(cls, low: float, high: float) -> _TileMapAxis:
        step = max(1.25 * (high - low), _ABSOLUTE_TOLERANCE) / _MAP_TILES_PER_SIDE
        return cls((low + high - step * _MAP_TILES_PER_SIDE) / 2, step)

    def index(self, degrees: Column) -> Column:
        return F.greatest(
            F.least(
                F.floor((degrees - self.origin) / self.step),
                F.lit(_MAP_TILES_PER_SIDE - 1),
            ),
            F.lit(0),
        )

    def middle(self, start: Column, width: int) -> Column:
        return self.origin + (start + width / 2) * self.step

    def edges(self, start: Column, width: int) -> tuple[Column, Column]:
        """Return the lower and upper bounds of ``width`` consecutive tiles from index ``start``."""
        return (
            F.when(
                start > 0, self.origin + start * self.step - _ABSOLUTE_TOLERANCE
            ).otherwise(-MAX_LON),
            F.when(
                start + width < _MAP_TILES_PER_SIDE,
                self.origin + (start + width) * self.step + _ABSOLUTE_TOLERANCE,
            ).otherwise(MAX_LON),
        )


def _build_tile_candidates(
    sites: DataFrame, lon_axis: _TileMapAxis, lat_axis: _TileMapAxis
) -> DataFrame:
    """For each ``column`` and ``row`` of the tile map, return the candidate nearest ``sites``, ascending by id."""
    lon, lat, reference_site, tolerance = map(F.col, ("lon", "lat", "leader", "slack"))
    box, width = Box.of(), _MAP_TILES_PER_SIDE
    tiles = sites.agg(F.sort_array(F.collect_list("site")).alias("sites"))
    tiles = tiles.withColumns({"column": F.lit(0), "row": F.lit(0)})
    for next_width in _MAP_STEPS:
        for index_col in ("column", "row"):
            tiles = tiles.withColumn(
                index_col,
                F.explode(
                    F.sequence(
                        index_col, F.col(index_col) + width - 1, F.lit(next_width)
                    )
                ),
            )
        if width == _MAP_TILES_PER_SIDE:
            tiles = repartition_for_parallelism(tiles, "column", "row")
        width = next_width
        (west, east), (south, north) = lon_axis.edges(
            F.col("column"), width
        ), lat_axis.edges(F.col("row"), width)
        tiles = (
            tiles.withColumns(Box(west, south, east, north).columns())
            .withColumns(
                {
                    "lon": lon_axis.middle(F.col("column"), width),
                    "lat": lat_axis.middle(F.col("row"), width),
                }
            )
            .withColumn(
                "leader",
                F.array_min(
                    F.transform(
                        "sites", lambda site: _distance_sort_key(site, lon, lat)
                    )
                )["site"],
            )
            .withColumn("slack", _distance_tolerance(reference_site, box))
            .select(
                "column",
                "row",
                F.filter(
                    "sites",
                    lambda site: _may_be_nearest(site, reference_site, box, tolerance),
                ).alias("sites"),
            )
        )
    return tiles


def _nearest_by_tile_map(
    points: DataFrame, sites: DataFrame, lon_axis: _TileMapAxis, lat_axis: _TileMapAxis
) -> DataFrame:
    """Assign each point the nearest of its tile's candidate sites."""
    tiles = _build_tile_candidates(sites, lon_axis, lat_axis)
    candidates = tiles.select(
        F.col("column") * _MAP_TILES_PER_SIDE + F.col("row"),
        "sites.stand_id",
        "sites.lon",
        "sites.lat",
    )
    lon, lat = F.col("lon"), F.col("lat")
    tiled_points = points.withColumn(
        "_tile", lon_axis.index(lon) * _MAP_TILES_PER_SIDE + lat_axis.index(lat)
    )
    distances = F.zip_with(
        "_lons", "_lats", lambda x, y: F.sqrt(squared_length(lon - x, lat - y))
    )
    min_distance = F.array_min("_distances")
    nearest_id = F.element_at(
        "_ids", F.array_position("_distances", min_distance).cast("int")
    )
    return (
        lookup_join(
            tiled_points, candidates.toDF("_tile", "_ids", "_lons", "_lats"), ["_tile"]
        )
        .withColumn("_distances", distances)
        .select(
            *points.columns,
            nearest_id.alias("stand_id"),
            min_distance.alias("distance"),
        )
    )


def _nearest_by_refinement(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Assign nearest sites by pruning candidates on successively finer tiles, until few remain per distinct position."""
    lon, lat, site, reference_site = map(F.col, ("lon", "lat", "site", "leader"))
    box = Box.of()
    centre = (box.min_lon + box.width / 2, box.min_lat + box.height / 2)
    positions = materialise(points.select(lon, lat).distinct())
    max_candidate_pairs = _CANDIDATES_PER_POSITION * positions.count()
    tile = F.lit(0).cast("long")
    candidates = sites.withColumn("tile", tile)
    for level in range(_COARSEST_LEVEL, FINEST_LEVEL - 1, -_LEVELS_PER_STEP):
        parent = tile
        tile = tile_key_for_point(lon, lat, F.lit(level))
        children = positions.groupBy(parent.alias("parent"), tile.alias("tile")).agg(
            F.count("*").alias("positions"), *Box(lon, lat, lon, lat).envelope()
        )
        child_candidates = lookup_join(
            candidates.select(F.col("tile").alias("parent"), "site"),
            children,
            ["parent"],
        )
        child_candidates = child_candidates.select("tile", "site", "positions", *BOUNDS)
        reference_sites = child_candidates.groupBy("tile").agg(
            F.min(_distance_sort_key(site, *centre))["site"].alias("leader")
        )
        pruned = lookup_join(child_candidates, reference_sites, ["tile"]).filter(
            _may_be_nearest(
                site, reference_site, box, _distance_tolerance(reference_site, box)
            )
        )
        candidates = materialise(pruned.select("tile", "site", "positions"))
        if (candidates.agg(F.sum("positions")).first()[0] or 0) <= max_candidate_pairs:
            break
    pairs = lookup_join(
        positions.withColumn("tile", tile), candidates.select("tile", "site"), ["tile"]
    )
    distance = F.sqrt(_squared_distance(site, lon, lat)).alias("distance")
    nearest = pairs.groupBy(lon, lat).agg(
        F.min(F.struct(distance, "site.stand_id")).alias("_nearest")
    )
    matched = lookup_join(points, nearest, ["lon", "lat"], "left")
    return matched.select(*points.columns, "_nearest.stand_id", "_nearest.distance")


def _squared_distance(site: Column, lon: Column, lat: Column) -> Column:
    return squared_length(lon - site["lon"], lat - site["lat"])


def _distance_sort_key(site: Column, lon: Column, lat: Column) -> Column:
    """Return a struct that orders sites by their distance from a point."""
    return F.struct(_squared_distance(site, lon, lat), site.alias("site"))


def _may_be_nearest(
    site: Column, reference_site: Column, box: Box, tolerance: Column
) -> Column:
    """Check whether ``site`` is as close as ``reference_site`` anywhere in ``box``, using its best-case corner."""

    def squared_distance_diff(axis: str, low: Column, high: Column) -> Column:
        corner = F.when(site[axis] > reference_site[axis], high).otherwise(low)
        return (reference_site[axis] - site[axis]) * (
            (corner - reference_site[axis]) + (corner - site[axis])
        )

    return (
        squared_distance_diff("lon", box.min_lon, box.max_lon)
        + squared_distance_diff("lat", box.min_lat, box.max_lat)
        <= tolerance
    )


def _distance_tolerance(reference_site: Column, box: Box) -> Column:
    """Return how much two squared distances from a point in ``box`` must differ to be ordered reliably."""
    squared_distance_bound = _squared_distance(
        reference_site, box.min_lon, box.min_lat
    ) + _squared_distance(reference_site, box.max_lon, box.max_lat)
    return _RELATIVE_TOLERANCE * squared_distance_bound
