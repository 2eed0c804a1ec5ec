"""Hot zone analysis: spatial joins and aggregations of pickups over rectangular zones.

``points`` must have ``lon`` and ``lat`` columns. ``zones`` must have bounds columns and the ``rectangle`` string,
which is the zone's key: the same bounds formatted differently are distinct zones. Boundaries are inclusive, and a
point is counted in every zone that contains it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.geometry import BOUNDS, MAX_LAT, MAX_LON, Box
from kerbheat.functions.logic import sum_if
from kerbheat.functions.statistics import gi_star
from kerbheat.grid import CITY_GRID, MONTH_CUBE, Grid
from kerbheat.operators.cells import clip_to_grid
from kerbheat.operators.getis_ord import getis_ord_scores, is_hot
from kerbheat.operators.rectangle_index import RectangleIndex
from kerbheat.plans.joins import with_summary
from kerbheat.plans.lineage import materialise


def points_in_rectangle(points: DataFrame, rectangle: str) -> DataFrame:
    """Filter to points inside a ``lon1,lat1,lon2,lat2`` rectangle. Supports predicate pushdown on typed tables."""
    return points.filter(Box.from_text(rectangle).holds(F.col("lon"), F.col("lat")))


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Return one row per zone, with its number of input rows as ``zone_rows``."""
    return zones.groupBy("rectangle", *BOUNDS).agg(F.count("*").alias("zone_rows"))


def index_zones(zones: DataFrame) -> RectangleIndex:
    """Build a spatial index of the distinct zones as struct ``zone``, so duplicates add no work to a join."""
    return RectangleIndex.build(deduplicate_zones(zones), "zone")


def join_points_to_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each point to every zone row that contains it, adding the ``rectangle`` column."""
    pairs = RectangleIndex.build(
        zones.select("rectangle", *BOUNDS), "zone"
    ).join_points(points)
    return pairs.select(*points.columns, "zone.rectangle")


def hot_zones(
    points: DataFrame, zones: DataFrame, include_empty: bool = False
) -> DataFrame:
    """Count the matching point-zone pairs per zone as ``point_count``. A zone listed twice counts its points twice."""
    grouped = (
        index_zones(zones)
        .join_counted(points)
        .groupBy("zone.rectangle", "zone.zone_rows")
    )
    pair_counts = grouped.agg(
        F.sum(F.col("point_count") * F.col("zone.zone_rows")).alias("point_count")
    )
    if not include_empty:
        return pair_counts
    distinct_zones = deduplicate_zones(zones).select("rectangle", "zone_rows")
    return distinct_zones.join(pair_counts, distinct_zones.columns, "left").fillna(
        {"point_count": 0}
    )


def sort_zones(counts: DataFrame) -> DataFrame:
    """Sort zones for reporting in ascending byte order of the ``rectangle`` string, not by location or count."""
    return counts.orderBy("rectangle")


def count_by_zone(
    points: DataFrame, zones: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``point_count`` for each distinct zone and ``by`` group that has at least one point."""
    pairs = index_zones(zones).join_counted(points, by)
    return pairs.groupBy("zone.rectangle", *by).agg(
        F.sum("point_count").alias("point_count")
    )


def count_by_zone_and_overall(
    points: DataFrame, zones: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`count_by_zone` result and each group's ``overall_count``, including points in no zone.

    A sentinel zone with global bounds and a null ``rectangle`` lets a single scan of the points produce both.
    """
    global_bounds = Box(*map(F.lit, (-MAX_LON, -MAX_LAT, MAX_LON, MAX_LAT)))
    global_zone = (
        points.sparkSession.range(1, numPartitions=1)
        .withColumns(global_bounds.columns())
        .select(*BOUNDS)
    )
    counts = materialise(
        count_by_zone(
            points, zones.unionByName(global_zone, allowMissingColumns=True), by
        )
    )
    is_global_zone = F.col("rectangle").isNull()
    overall = counts.filter(is_global_zone).select(
        *by, F.col("point_count").alias("overall_count")
    )
    return counts.filter(~is_global_zone), overall


def with_empty_zones(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join the distinct zones and their bounds to ``counts``, filling a missing ``point_count`` with 0."""
    return (
        deduplicate_zones(zones)
        .join(counts, "rectangle", "left")
        .fillna({"point_count": 0})
    )


def zone_density(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's points per square degree and share of all points, to compare zones of different sizes."""
    counts, overall = count_by_zone_and_overall(points, zones)
    area = Box.of().area
    return with_summary(with_empty_zones(counts, zones), overall).select(
        "rectangle",
        "point_count",
        area.alias("area"),
        F.try_divide("point_count", area).alias("density"),
        (F.col("point_count") / F.col("overall_count")).alias("share"),
    )


def assign_smallest_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_count`` and the smallest containing zone as ``rectangle``, so that points aren't double-counted.

    Ties on area go to the lowest ``rectangle`` string. A point outside every zone gets a null ``rectangle``.
    """
    zones_with_area = deduplicate_zones(zones).select(
        Box.of().area.alias("area"), "rectangle", *BOUNDS
    )
    matched = RectangleIndex.build(zones_with_area, "zone").with_matches(
        points, "_zones"
    )
    return matched.select(
        *points.columns,
        F.size("_zones").cast("long").alias("zone_count"),
        F.array_min("_zones")["rectangle"].alias("rectangle"),
    )


def find_coverage_gaps(
    points: DataFrame, zones: DataFrame, grid: Grid = CITY_GRID
) -> DataFrame:
    """Find the squares that have points outside every zone, with the count and share of those points."""
    matched = index_zones(zones).with_matches(
        clip_to_grid(points.select("lon", "lat"), grid), "zones"
    )
    point_count = F.count("*")
    uncovered_count = F.count_if(F.size("zones") == 0)
    squares = matched.groupBy(grid.keys).agg(
        point_count.alias("point_count"),
        uncovered_count.alias("uncovered_count"),
        (uncovered_count / point_count).alias("uncovered_share"),
    )
    return squares.filter(F.col("uncovered_count") > 0)


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips and sum ``fare_cents`` for each origin-destination pair of zones.

    ``trips`` must have origin columns ``from_lon``, ``from_lat`` and destination columns ``to_lon``, ``to_lat``.
    """
    index = index_zones(zones)
    with_origin = index.join_points(
        trips.select("from_lon", "from_lat", "to_lon", "to_lat", "fare_cents"), "from_"
    )
    with_origin = with_origin.select(
        F.col("zone.rectangle").alias("from_rectangle"),
        "to_lon",
        "to_lat",
        "fare_cents",
    )
    return (
        index.join_points(with_origin, "to_")
        .groupBy("from_rectangle", F.col("zone.rectangle").alias("to_rectangle"))
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("fare_cents").alias("total_fare_cents"),
        )
    )


def zone_getis_ord(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* score per zone. Its neighbours are the zones that intersect it, including itself."""
    zone_counts = materialise(with_empty_zones(count_by_zone(points, zones), zones))
    index = RectangleIndex.build(zone_counts, "zone")
    neighbour_sums = (
        index.join_rectangles(index.renamed("neighbour"))
        .groupBy("zone.rectangle", "zone.point_count")
        .agg(
            F.count("*").alias("weight"),
            F.sum("neighbour.point_count").alias("neighbour_sum"),
        )
    )
    moments = zone_counts.agg(
        F.count("*").alias("n"),
        F.avg("point_count").alias("mean"),
        F.stddev_pop("point_count").alias("sd"),
    )
    score = gi_star(*map(F.col, ("neighbour_sum", "weight", "n", "mean", "sd")))
    return with_summary(neighbour_sums, moments).select(
        *neighbour_sums.columns, score.alias("gi_score")
    )


def zone_hot_cell_share(
    events: DataFrame, zones: DataFrame, grid: Grid = MONTH_CUBE
) -> DataFrame:
    """Compute the share of each zone's events within the grid that fall in hot cells, and its highest cell score."""
    counts, overall = count_by_zone_and_overall(
        clip_to_grid(events, grid), zones, grid.keys
    )
    scores = getis_ord_scores(
        overall.withColumnRenamed("overall_count", "point_count"), grid
    )
    total_count = F.sum("point_count")
    hot_count = sum_if(is_hot(), F.col("point_count"))
    return (
        counts.join(scores.select(*grid.keys, "gi_score"), grid.keys)
        .groupBy("rectangle")
        .agg(
            total_count.alias("point_count"),
            hot_count.alias("hot_count"),
            (hot_count / total_count).alias("hot_share"),
            F.max("gi_score").alias("best_score"),
        )
    )
