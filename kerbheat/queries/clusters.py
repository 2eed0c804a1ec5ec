"""Reports that group high-demand locations into regions and clusters."""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.functions.geometry import polygon_wkt
from kerbheat.grid import CITY_GRID, MONTH_CUBE
from kerbheat.operators import clusters, nested_clusters, outlines
from kerbheat.operators.cells import count_by_cell
from kerbheat.operators.getis_ord import getis_ord_scores
from kerbheat.plans.lineage import materialise, new_scratch_path
from kerbheat.queries import inputs
from kerbheat.queries.cells import SCORED_CUBE_SQL
from kerbheat.queries.inputs import squares_sql
from kerbheat.sources.geojson import write_geojson

# Connected components of ``edges(node, other)``, which must list both directions and a self-loop for every node.
COMPONENTS_SQL = """
    reached(node, origin) AS (
        SELECT node, node FROM edges GROUP BY node HAVING min(other) = node
        UNION SELECT other, origin FROM reached JOIN edges USING (node) WHERE other > origin
    ),
    components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)
"""


def hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hot cells into connected space-time regions."""
    return clusters.hot_regions(inputs.load_month_cube(spark, data_dir), MONTH_CUBE)


HOT_REGIONS_SQL = f"""
    WITH RECURSIVE {SCORED_CUBE_SQL},
    hot AS (SELECT x, y, z, point_count, [x, y, z] AS node FROM scored WHERE gi_score >= 1.96),
    edges AS (
        SELECT a.node, b.node AS other
        FROM hot AS a JOIN hot AS b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
    ),
    {COMPONENTS_SQL}
    SELECT x, y, z, component[1] AS region_x, component[2] AS region_y, component[3] AS region_z,
        count(*) OVER whole AS region_cells, (sum(point_count) OVER whole)::BIGINT AS region_points
    FROM hot JOIN components USING (node) WINDOW whole AS (PARTITION BY component)
"""


def pickup_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup clusters of any shape, and noise, using grid-based DBSCAN at about ten-metre resolution."""
    return clusters.find_density_clusters(inputs.load_points(spark, data_dir))


PICKUP_DENSITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE {squares_sql(0.0001)},
    near AS (
        SELECT a.node, [b.x, b.y] AS other, b.point_count
        FROM (
            SELECT [x, y] AS node, x + dx AS nx, y + dy AS ny
            FROM squares, range(-5, 6) AS xs(dx), range(-5, 6) AS ys(dy) WHERE dx * dx + dy * dy <= 25
        ) AS a
        JOIN squares AS b ON b.x = nx AND b.y = ny
    ),
    cores AS (
        SELECT node FROM near GROUP BY node
        HAVING sum(point_count) >= 5 AND sum(point_count) * 10000 >= (SELECT sum(point_count) FROM squares)
    ),
    edges AS (SELECT node, other FROM near WHERE node IN (FROM cores) AND other IN (FROM cores)),
    {COMPONENTS_SQL},
    named AS (
        SELECT near.node, min(component) AS name, if(bool_or(other = near.node), 'core', 'border') AS kind
        FROM near JOIN components ON components.node = other GROUP BY near.node
    )
    SELECT squares.*, coalesce(kind, 'noise') AS kind, name[1] AS cluster_x, name[2] AS cluster_y
    FROM squares LEFT JOIN named ON node = [x, y]
"""


def hot_spot_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each street-level square to a local demand peak by hill climbing."""
    return clusters.hot_spot_basins(inputs.load_points(spark, data_dir))


HOT_SPOT_BASINS_SQL = f"""
    WITH RECURSIVE {squares_sql(0.001)},
    steps AS (
        SELECT here, first([b.x, b.y] ORDER BY b.point_count DESC, b.x, b.y) AS onward
        FROM (
            SELECT [x, y] AS here, x + dx AS nx, y + dy AS ny
            FROM squares, range(-1, 2) AS xs(dx), range(-1, 2) AS ys(dy)
        )
        JOIN squares AS b ON b.x = nx AND b.y = ny GROUP BY here
    ),
    climbs AS (
        SELECT x, y, point_count, [x, y] AS here, 0::BIGINT AS step_count FROM squares
        UNION ALL
        SELECT x, y, point_count, onward, step_count + 1 FROM climbs JOIN steps USING (here) WHERE onward <> here
    )
    SELECT x, y, point_count, here[1] AS peak_x, here[2] AS peak_y, step_count,
        (sum(point_count) OVER (PARTITION BY here))::BIGINT AS basin_points
    FROM climbs JOIN steps USING (here) WHERE onward = here
"""


def nested_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street-level clusters that are stable across density levels, to detect suburbs as well as the centre."""
    return nested_clusters.find_nested_density_clusters(
        inputs.load_points(spark, data_dir)
    )


def hot_region_outlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trace smooth polygons around the city's hot squares, over all dates, at 90, 95 and 99% confidence.

    The polygons are returned as well-known text (WKT) and exported as GeoJSON to ``output`` or a new scratch folder.
    """
    scored = getis_ord_scores(
        count_by_cell(inputs.load_points(spark, data_dir), CITY_GRID),
        CITY_GRID,
        include_empty=True,
    )
    polygons = materialise(outlines.trace_region_outlines(scored, CITY_GRID))
    write_geojson(polygons, output or new_scratch_path(spark, "outlines"))
    return polygons.withColumn("wkt", polygon_wkt(polygons.rings)).drop("rings")
