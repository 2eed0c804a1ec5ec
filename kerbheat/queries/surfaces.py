"""Reports that map demand across the city."""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.operators import surfaces
from kerbheat.operators.cells import filter_to_period
from kerbheat.operators.parsing import parse_events
from kerbheat.queries import inputs
from kerbheat.queries.inputs import (
    PERIOD_EVENTS_SQL,
    POINTS_SQL,
    squares_sql,
    with_point_sql,
    with_square_sql,
    with_time_sql,
)
from kerbheat.sources.tables import read_table


def heat_map_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups at eight zoom levels for a zoomable heat map."""
    return surfaces.heat_map_pyramid(inputs.load_points(spark, data_dir))


HEAT_MAP_PYRAMID_SQL = f"""
    WITH {POINTS_SQL},
    levels AS (
        SELECT zoom_out, floor(x / 2 ** zoom_out)::BIGINT AS x, floor(y / 2 ** zoom_out)::BIGINT AS y,
            count(*) AS point_count
        FROM {with_square_sql("points", 0.001)}, range(8) AS zooms(zoom_out) GROUP BY 1, 2, 3
    )
    SELECT *, point_count / max(point_count) OVER (PARTITION BY zoom_out) AS intensity FROM levels
"""


def kernel_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a street-level kernel density surface, giving nearer pickups more weight."""
    return surfaces.kernel_density(inputs.load_points(spark, data_dir))


KERNEL_DENSITY_MAP_SQL = f"""
    WITH {squares_sql(0.001)}
    SELECT x + dx AS x, y + dy AS y, sum(if(dx = 0 AND dy = 0, point_count, 0))::BIGINT AS point_count,
        sum(point_count * (1 - (dx * dx + dy * dy) / 16) ** 2) AS density
    FROM squares, range(-4, 5) AS xs(dx), range(-4, 5) AS ys(dy)
    WHERE dx * dx + dy * dy < 16 AND x + dx BETWEEN -74500 AND -73691 AND y + dy BETWEEN 40500 AND 40909
    GROUP BY 1, 2
"""


def best_zone_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 0.01 by 0.01 degree zone that would cover the most pickups for each hour of the day."""
    return surfaces.find_best_placements(inputs.load_period_events(spark, data_dir))


BEST_ZONE_PLACEMENT_SQL = f"""
    WITH {PERIOD_EVENTS_SQL},
    placed AS (SELECT hour(ts) AS hour_of_day, x, y FROM {with_square_sql("events", 0.001)} WHERE in_city),
    placements AS (
        SELECT hour_of_day, x - dx AS x, y - dy AS y, count(*) AS point_count
        FROM placed, range(10) AS xs(dx), range(10) AS ys(dy) GROUP BY 1, 2, 3
    )
    SELECT placements.*, point_count / total AS share
    FROM placements JOIN (SELECT hour_of_day, count(*) AS total FROM placed GROUP BY ALL) USING (hour_of_day)
    WHERE x BETWEEN -74500 AND -73700 AND y BETWEEN 40500 AND 40900
    QUALIFY row_number() OVER (PARTITION BY hour_of_day ORDER BY point_count DESC, x, y) = 1
"""


def square_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net inflow of cabs (drop-offs minus pickups) by square and hour of the day."""
    endpoints_df = parse_events(
        surfaces.explode_trip_ends(read_table(spark, data_dir, "trips")),
        "point",
        "time",
    )
    return surfaces.net_flow(filter_to_period(endpoints_df))


SQUARE_NET_FLOW_SQL = f"""
    WITH ends AS (
        SELECT true AS is_pickup, pickup_point AS place, pickup_time AS moment FROM trips
        UNION ALL SELECT false, dropoff_point, dropoff_time FROM trips
    )
    SELECT x, y, hour(ts) AS hour_of_day, count(*) FILTER (is_pickup) AS pickups,
        count(*) FILTER (NOT is_pickup) AS dropoffs, dropoffs - pickups AS net_inflow
    FROM {with_square_sql(with_time_sql(with_point_sql("ends", "place"), "moment"))}
    WHERE in_city AND year(ts) BETWEEN 2009 AND 2012 GROUP BY 1, 2, 3
"""


def adaptive_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the city into quadtree blocks that are smaller where pickups are dense."""
    return surfaces.adaptive_zones(inputs.load_points(spark, data_dir))


ADAPTIVE_ZONES_SQL = f"""
    WITH {squares_sql(0.0001)},
    enclosing AS (
        SELECT x, y, point_count, 1::BIGINT << depth AS side,
            x - (x + 745000) % side AS block_x, y - (y - 405000) % side AS block_y
        FROM squares, range(14) AS depths(depth)
    ),
    filled AS (SELECT *, sum(point_count) OVER (PARTITION BY side, block_x, block_y)::BIGINT AS held FROM enclosing)
    SELECT DISTINCT block_x AS x, block_y AS y, side, held AS point_count
    FROM filled WHERE side = 1 OR held <= 10 OR held * 1000 <= (SELECT sum(point_count) FROM squares)
    QUALIFY side = max(side) OVER (PARTITION BY filled.x, filled.y)
"""
