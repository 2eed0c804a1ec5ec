"""Reports on the space-time cube and its hot cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.functions.times import truncate_to_month
from kerbheat.grid import (
    CITY_GRID,
    DAY_OF_YEAR,
    HOUR_OF_WEEK,
    MONTH_CUBE,
    STREET_GRID,
    STUDY_PERIOD,
)
from kerbheat.operators import (
    autocorrelation,
    cells,
    estimates,
    getis_ord,
    neighbourhoods,
    significance,
)
from kerbheat.operators.parsing import parse_events
from kerbheat.queries import inputs
from kerbheat.queries.inputs import (
    EVENTS_SQL,
    MONTH_CUBE_SQL,
    PERIOD_EVENTS_SQL,
    with_point_sql,
    with_square_sql,
    with_time_sql,
)
from kerbheat.sources.tables import read_table

_RANKING_COLUMNS = ("rank", "x", "y", "z", "gi_score")
_VALID_PASSENGER_RANGE = (1, 9)

CITY_AXES = {"x": (-7450, -7370), "y": (4050, 4090)}
CUBE_AXES = {**CITY_AXES, "z": (1, 31)}


def scored_sql(
    axes: dict[str, tuple[int, int]], by: str = "true", radius: int = 1, wraps: str = ""
) -> str:
    """Build a subquery that adds Gi* and ``rank`` to ``cells`` per ``by`` group. ``wraps`` names a cyclic axis."""
    axis_sizes = {name: high - low + 1 for name, (low, high) in axes.items()}
    offsets = ", ".join(
        f"range({-radius}, {radius + 1}) AS along_{name}(d{name})" for name in axes
    )
    neighbour_coords = [
        (
            f"({name} + d{name} + {size}) % {size} AS n{name}"
            if name == wraps
            else f"{name} + d{name} AS n{name}"
        )
        for name, size in axis_sizes.items()
    ]
    side_lengths = [
        (
            f"{2 * radius + 1}"
            if name == wraps
            else f"(least({name} + {radius}, {high}) - greatest({name} - {radius}, {low}) + 1)"
        )
        for name, (low, high) in axes.items()
    ]
    return f"""(
        WITH own AS (SELECT *, {by} AS alone FROM cells),
        sums AS (
            SELECT a.* EXCLUDE ({", ".join(f"n{name}" for name in axes)}), sum(b.point_count)::BIGINT AS neighbour_sum
            FROM (SELECT own.*, {", ".join(neighbour_coords)} FROM own, {offsets}) AS a
            JOIN own AS b ON a.alone = b.alone AND {" AND ".join(f"a.n{name} = b.{name}" for name in axes)}
            GROUP BY ALL
        ),
        moments AS (
            SELECT alone, 1::DOUBLE * {" * ".join(map(str, axis_sizes.values()))} AS n, sum(point_count) / n AS mean,
                sqrt(greatest(sum(point_count * point_count) / n - mean * mean, 0)) AS sd
            FROM own GROUP BY alone
        ),
        scores AS (
            SELECT *, {" * ".join(side_lengths)} AS weight,
                (neighbour_sum - mean * weight) / nullif(sd * sqrt((n * weight - weight * weight) / (n - 1)), 0)
                    AS gi_score
            FROM sums JOIN moments USING (alone)
        )
        SELECT *, row_number() OVER (PARTITION BY alone ORDER BY gi_score DESC, {", ".join(axes)}) AS rank FROM scores
    )"""


SCORED_CUBE_SQL = f"{MONTH_CUBE_SQL}, scored AS {scored_sql(CUBE_AXES)}"

_LEGACY_CUBE_SQL = f"""
    {SCORED_CUBE_SQL},
    legacy AS (
        SELECT *, row_number() OVER (ORDER BY legacy_score DESC, x, y, z) AS legacy_rank
        FROM (
            SELECT *, CASE WHEN x = -7450 AND z = 31 THEN 11 WHEN x = -7450 OR z = 31 THEN 17 ELSE 26 END::BIGINT AS w,
                (neighbour_sum - mean * w) / nullif(sd * sqrt(n * w - w * w / (n - 1)), 0) AS legacy_score
            FROM scored
        )
    )
"""

_DENSE_CUBE_SQL = f"""(
    WITH {MONTH_CUBE_SQL}
    SELECT x, y, z, coalesce(point_count, 0) AS point_count
    FROM (FROM range(-7450, -7369) AS xs(x), range(4050, 4091) AS ys(y), range(1, 32) AS zs(z))
    LEFT JOIN cells USING (x, y, z)
)"""

NEIGHBOUR_PAIRS_SQL = """(
    SELECT a.*, b.point_count AS neighbour_points
    FROM (
        SELECT cells.*, x + dx AS nx, y + dy AS ny, z + dz AS nz
        FROM cells, range(-1, 2) AS xs(dx), range(-1, 2) AS ys(dy), range(-1, 2) AS zs(dz)
    ) AS a
    JOIN cells AS b ON b.x = a.nx AND b.y = a.ny AND b.z = a.nz
)"""


def count_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per city square and day of the month, as a sparse space-time cube."""
    return inputs.load_month_cube(spark, data_dir)


COUNT_BY_CELL_SQL = f"WITH {MONTH_CUBE_SQL} SELECT * FROM cells"


def grid_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the cube's counts, the baseline for hot spot scores."""
    return cells.grid_moments(inputs.load_month_cube(spark, data_dir), MONTH_CUBE)


GRID_MOMENTS_SQL = f"""
    SELECT count(*) AS n_cells, count(*) FILTER (point_count > 0) AS occupied_cells, sum(point_count)::BIGINT AS total,
        sum(point_count * point_count)::DOUBLE AS sum_sq, avg(point_count) AS mean, stddev_pop(point_count) AS sd
    FROM {_DENSE_CUBE_SQL}
"""


def join_neighbour_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each occupied cell to its occupied neighbours in space and time."""
    return neighbourhoods.join_neighbour_cells(
        inputs.load_month_cube(spark, data_dir), MONTH_CUBE
    )


JOIN_NEIGHBOUR_CELLS_SQL = (
    f"WITH {MONTH_CUBE_SQL} SELECT * EXCLUDE (point_count) FROM {NEIGHBOUR_PAIRS_SQL}"
)


def neighbourhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the pickups in each occupied cell's 3x3x3 neighbourhood."""
    return neighbourhoods.neighbourhood_sums(
        inputs.load_month_cube(spark, data_dir), MONTH_CUBE
    )


NEIGHBOURHOOD_SUMS_SQL = (
    f"WITH {SCORED_CUBE_SQL} SELECT x, y, z, point_count, neighbour_sum FROM scored"
)


def neighbourhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occupied cell's neighbourhood size, clipped to the grid, and the size the legacy score assumes."""
    return inputs.load_month_cube(spark, data_dir).select(
        *MONTH_CUBE.keys,
        getis_ord.neighbourhood_size(MONTH_CUBE).alias("weight"),
        getis_ord.neighbourhood_size(MONTH_CUBE, "legacy").alias("legacy_weight"),
    )


NEIGHBOURHOOD_SIZES_SQL = (
    f"WITH {_LEGACY_CUBE_SQL} SELECT x, y, z, weight, w AS legacy_weight FROM legacy"
)


def getis_ord_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Getis-Ord Gi* score for every occupied cell."""
    return getis_ord.getis_ord_scores(
        inputs.load_month_cube(spark, data_dir), MONTH_CUBE
    )


GETIS_ORD_SCORES_SQL = f"""
    WITH {SCORED_CUBE_SQL} SELECT x, y, z, point_count, neighbour_sum, weight, gi_score FROM scored
"""


def getis_ord_scores_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy score for every occupied cell."""
    scored = getis_ord.getis_ord_scores(
        inputs.load_month_cube(spark, data_dir), MONTH_CUBE, "legacy"
    )
    return scored.withColumnRenamed("gi_score", "score")


GETIS_ORD_SCORES_AS_CODED_SQL = f"""
    WITH {_LEGACY_CUBE_SQL} SELECT x, y, z, point_count, neighbour_sum, w AS weight, legacy_score AS score FROM legacy
"""


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest pickup cells with their Gi* scores."""
    return getis_ord.hot_cells(inputs.load_events(spark, data_dir)).select(
        *_RANKING_COLUMNS
    )


TOP_CELLS_SQL = f"WITH {SCORED_CUBE_SQL} SELECT rank, x, y, z, gi_score FROM scored WHERE rank <= 50"


def hot_cells_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells by the legacy score, for compatibility with earlier results."""
    ranking = getis_ord.hot_cells(inputs.load_events(spark, data_dir), profile="legacy")
    return ranking.select(
        "rank", "x", "y", "z", "weight", F.col("gi_score").alias("score")
    )


HOT_CELLS_AS_CODED_SQL = f"""
    WITH {_LEGACY_CUBE_SQL}
    SELECT legacy_rank AS rank, x, y, z, w AS weight, legacy_score AS score FROM legacy WHERE legacy_rank <= 50
"""


def hot_cell_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all occupied cells by both Gi* and the legacy score."""
    return getis_ord.find_hot_cells(inputs.load_month_cube(spark, data_dir), MONTH_CUBE)


HOT_CELL_FULL_RANKING_SQL = f"""
    WITH {_LEGACY_CUBE_SQL} SELECT x, y, z, gi_score, legacy_score, rank, legacy_rank FROM legacy
"""


def hot_cells_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells on a day-of-year axis, so that different months aren't aggregated together."""
    return getis_ord.hot_cells(
        inputs.load_events(spark, data_dir), CITY_GRID.over(DAY_OF_YEAR)
    ).select(*_RANKING_COLUMNS)


HOT_CELLS_DAY_OF_YEAR_SQL = f"""
    WITH {EVENTS_SQL},
    cells AS (
        SELECT x, y, dayofyear(ts) AS z, count(*) AS point_count
        FROM {with_square_sql("events")} WHERE in_city GROUP BY ALL
    )
    SELECT rank, x, y, z, gi_score FROM {scored_sql({**CITY_AXES, "z": (1, 366)})} WHERE rank <= 50
"""


def hot_cells_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells on an hour-of-week axis that wraps from Sunday night to Monday morning."""
    return getis_ord.hot_cells(
        inputs.load_period_events(spark, data_dir), CITY_GRID.over(HOUR_OF_WEEK)
    ).select(*_RANKING_COLUMNS)


HOT_CELLS_HOUR_OF_WEEK_SQL = f"""
    WITH {PERIOD_EVENTS_SQL},
    cells AS (
        SELECT x, y, 24 * (isodow(ts) - 1) + hour(ts) AS z, count(*) AS point_count
        FROM {with_square_sql("events")} WHERE in_city GROUP BY ALL
    )
    SELECT rank, x, y, z, gi_score FROM {scored_sql({**CITY_AXES, "z": (0, 167)}, wraps="z")} WHERE rank <= 50
"""


def hot_cells_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 50 hottest cells on a street-level, hourly grid of over eleven billion cells."""
    grid = STREET_GRID.over(STUDY_PERIOD.hours())
    scored = getis_ord.getis_ord_scores(
        cells.count_by_cell(inputs.load_events(spark, data_dir), grid), grid
    )
    monthly_scores = scored.withColumn(
        "pickup_month", truncate_to_month(STUDY_PERIOD.date_of_hour(F.col("z")))
    )
    ranking = getis_ord.top_cells(monthly_scores, grid, by=["pickup_month"])
    return ranking.select(
        "pickup_month", "rank", "x", "y", "z", "point_count", "gi_score"
    )


HOT_CELLS_FINE_GRID_SQL = f"""
    WITH {PERIOD_EVENTS_SQL},
    cells AS (
        SELECT x, y, date_diff('hour', TIMESTAMP '2009-01-01', ts) AS z, date_trunc('month', ts)::DATE AS pickup_month,
            count(*) AS point_count
        FROM {with_square_sql("events", 0.001)} WHERE in_city GROUP BY ALL
    ),
    monthly AS (
        SELECT pickup_month, row_number() OVER (PARTITION BY pickup_month ORDER BY scored.rank) AS rank,
            x, y, z, point_count, gi_score
        FROM {scored_sql({"x": (-74500, -73691), "y": (40500, 40909), "z": (0, 35063)})} AS scored
    )
    SELECT * FROM monthly WHERE rank <= 50
"""


def hot_cells_dropoff_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest drop-off cells, weighted by passenger count."""
    trips = read_table(spark, data_dir, "trips").filter(
        F.col("passenger_count").between(*_VALID_PASSENGER_RANGE)
    )
    ranking = getis_ord.hot_cells(
        parse_events(trips, "dropoff_point", "dropoff_time"), weight="passenger_count"
    )
    return ranking.select(
        "rank", "x", "y", "z", F.col("point_count").alias("passengers"), "gi_score"
    )


HOT_CELLS_DROPOFF_PASSENGERS_SQL = f"""
    WITH cells AS (
        SELECT x, y, day(ts) AS z, sum(passenger_count)::BIGINT AS point_count
        FROM {with_square_sql(with_time_sql(with_point_sql("trips", "dropoff_point"), "dropoff_time"))}
        WHERE in_city AND ts IS NOT NULL AND passenger_count BETWEEN 1 AND 9 GROUP BY ALL
    )
    SELECT rank, x, y, z, point_count AS passengers, gi_score FROM {scored_sql(CUBE_AXES)} WHERE rank <= 50
"""


def hot_cells_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells for each neighbourhood radius of 1, 2 and 3."""
    sweep = getis_ord.sweep_radii(inputs.load_month_cube(spark, data_dir), MONTH_CUBE)
    return sweep.select(
        "radius", "rank", "x", "y", "z", "neighbour_sum", "weight", "gi_score"
    )


HOT_CELLS_RADIUS_SWEEP_SQL = f"""
    WITH {MONTH_CUBE_SQL},
    sweep AS (
        SELECT 1 AS radius, * FROM {scored_sql(CUBE_AXES, radius=1)}
        UNION ALL SELECT 2, * FROM {scored_sql(CUBE_AXES, radius=2)}
        UNION ALL SELECT 3, * FROM {scored_sql(CUBE_AXES, radius=3)}
    )
    SELECT radius::BIGINT AS radius, rank, x, y, z, neighbour_sum, weight, gi_score FROM sweep WHERE rank <= 50
"""


def separated_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 hot spots with non-overlapping neighbourhoods, so that one location can't dominate the ranking."""
    return getis_ord.select_separated_cells(
        getis_ord_scores(spark, data_dir), MONTH_CUBE
    )


def significant_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all hot cells that are significant at a 10% false discovery rate, with their confidence levels."""
    return significance.find_significant_cells(
        inputs.load_month_cube(spark, data_dir), MONTH_CUBE
    )


def hot_cell_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a permutation p-value for each occupied cell, without assuming normally distributed counts."""
    return significance.permutation_test(
        inputs.load_month_cube(spark, data_dir), MONTH_CUBE
    )


def sampled_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 busiest neighbourhoods from a 10% random sample of the trips."""
    return estimates.estimate_busiest_blocks(
        parse_events(estimates.sample_rows(read_table(spark, data_dir, "trips")))
    )


def global_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overall clustering of pickups in the cube with Moran's I, Geary's C and the General G."""
    return autocorrelation.global_autocorrelation(
        inputs.load_month_cube(spark, data_dir), MONTH_CUBE
    )


GLOBAL_AUTOCORRELATION_SQL = f"""
    WITH cells AS {_DENSE_CUBE_SQL},
    totals AS (
        SELECT count(*) AS n, avg(point_count) AS m, var_pop(point_count) * n AS v,
            sum(point_count) ** 2 - sum(point_count * point_count) AS products
        FROM cells
    ),
    pairs AS (
        SELECT point_count AS a, neighbour_points AS b FROM {NEIGHBOUR_PAIRS_SQL} WHERE (x, y, z) <> (nx, ny, nz)
    )
    SELECT count(*) AS pair_count, n * sum((a - m) * (b - m)) / nullif(pair_count * v, 0) AS morans_i,
        (n - 1) * sum((a - b) ** 2) / nullif(2 * pair_count * v, 0) AS gearys_c,
        sum(a * b) / nullif(products, 0) AS general_g
    FROM pairs, totals GROUP BY n, v, products
"""


def local_moran_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify occupied cells as clusters (HH, LL) or spatial outliers (HL, LH) using local Moran's I."""
    return autocorrelation.local_moran(
        inputs.load_month_cube(spark, data_dir), MONTH_CUBE
    )


LOCAL_MORAN_CLUSTERS_SQL = f"""
    WITH {SCORED_CUBE_SQL}
    SELECT x, y, z, point_count, (neighbour_sum - point_count) / (weight - 1) AS neighbour_mean,
        (point_count - mean) * (neighbour_mean - mean) / nullif(sd * sd, 0) AS local_i,
        if(point_count > mean, 'H', 'L') || if(neighbour_mean > mean, 'H', 'L') AS quadrant
    FROM scored
"""
