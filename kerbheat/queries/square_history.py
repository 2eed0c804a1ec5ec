"""Reports on how demand in the city's grid squares changes over the study period."""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.operators import square_history, surges
from kerbheat.queries import inputs
from kerbheat.queries.cells import CITY_AXES, scored_sql
from kerbheat.queries.inputs import PERIOD_EVENTS_SQL, with_square_sql

_CITY_EVENTS_SQL = f"{PERIOD_EVENTS_SQL}, placed AS (SELECT x, y, ts FROM {with_square_sql('events')} WHERE in_city)"

_DAILY_CELLS_SQL = f"""
    {_CITY_EVENTS_SQL}, cells AS (SELECT ts::DATE AS pickup_date, x, y, count(*) AS point_count FROM placed GROUP BY ALL)
"""

_WEEKLY_CELLS_SQL = f"""
    {_CITY_EVENTS_SQL},
    weekly AS (
        SELECT (ts::DATE - DATE '2009-01-01') // 7 AS week, x, y, count(*) AS point_count FROM placed GROUP BY ALL
    ),
    weeks AS (SELECT unnest(range(min(week) + 1, max(week))) AS week FROM weekly),
    cells AS (SELECT * FROM weekly JOIN weeks USING (week))
"""


def daily_hot_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot squares for each date, scoring each date independently."""
    return square_history.daily_hot_squares(inputs.load_period_events(spark, data_dir))


DAILY_HOT_SQUARES_SQL = f"""
    WITH {_DAILY_CELLS_SQL}
    SELECT pickup_date, x, y, point_count, gi_score FROM {scored_sql(CITY_AXES, "pickup_date")} WHERE gi_score >= 1.96
"""


def hot_square_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find squares that stayed hot for three or more consecutive days."""
    return square_history.hot_square_streaks(inputs.load_period_events(spark, data_dir))


HOT_SQUARE_STREAKS_SQL = f"""
    WITH hot AS (
        SELECT *, pickup_date - (row_number() OVER (PARTITION BY x, y ORDER BY pickup_date))::INTEGER AS streak
        FROM ({DAILY_HOT_SQUARES_SQL})
    )
    SELECT x, y, min(pickup_date) AS first_date, max(pickup_date) AS last_date, count(*) AS day_count,
        sum(point_count)::BIGINT AS point_count, max(gi_score) AS best_score
    FROM hot GROUP BY x, y, streak HAVING count(*) >= 3
"""


def emerging_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hot squares by their weekly history."""
    return square_history.emerging_hot_spots(inputs.load_events(spark, data_dir))


EMERGING_HOT_SPOTS_SQL = f"""
    WITH {_WEEKLY_CELLS_SQL}
    SELECT x, y, count(*) AS hot_weeks,
        CASE WHEN count(*) >= 0.9 * (SELECT count(*) FROM weeks) THEN 'persistent'
            WHEN max(week) < (SELECT max(week) FROM weeks) THEN 'former'
            WHEN count(*) = 1 THEN 'new'
            WHEN max(week) - min(week) + 1 = count(*) THEN 'consecutive'
            ELSE 'sporadic' END AS pattern
    FROM {scored_sql(CITY_AXES, "week")} WHERE gi_score >= 1.96 GROUP BY x, y
"""


def square_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trend in each square's weekly demand with the Mann-Kendall test and Sen's slope."""
    return square_history.demand_trends(inputs.load_events(spark, data_dir))


SQUARE_DEMAND_TRENDS_SQL = f"""
    WITH {_WEEKLY_CELLS_SQL},
    series AS (
        SELECT x, y, week, coalesce(point_count, 0) AS point_count
        FROM (FROM (SELECT DISTINCT x, y FROM cells), weeks) LEFT JOIN cells USING (x, y, week)
    ),
    trends AS (
        SELECT x, y, sum(sign(b.point_count - a.point_count))::BIGINT AS trend_sum,
            median((b.point_count - a.point_count) / (b.week - a.week)) AS slope
        FROM series AS a JOIN series AS b USING (x, y) WHERE a.week < b.week GROUP BY x, y
    ),
    variances AS (
        SELECT x, y, (sum(t) * (sum(t) - 1) * (2 * sum(t) + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
        FROM (SELECT x, y, count(*) AS t FROM series GROUP BY x, y, point_count) GROUP BY x, y
    )
    SELECT x, y, trend_sum, if(trend_sum = 0, 0, (trend_sum - sign(trend_sum)) / sqrt(v)) AS trend_z, slope
    FROM trends JOIN variances USING (x, y)
"""


def monthly_hot_square_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hot-spot stability as the Jaccard similarity of the 50 hottest squares for each pair of months."""
    return square_history.monthly_overlap(inputs.load_period_events(spark, data_dir))


MONTHLY_HOT_SQUARE_OVERLAP_SQL = f"""
    WITH {_CITY_EVENTS_SQL},
    cells AS (
        SELECT date_trunc('month', ts)::DATE AS first_day, x, y, count(*) AS point_count FROM placed GROUP BY ALL
    ),
    hottest AS (
        SELECT first_day, list(x || ' ' || y) AS squares
        FROM {scored_sql(CITY_AXES, "first_day")} WHERE rank <= 50 GROUP BY first_day
    )
    SELECT a.first_day AS month_a, b.first_day AS month_b, len(list_intersect(a.squares, b.squares)) AS shared_squares,
        shared_squares / (len(a.squares) + len(b.squares) - shared_squares) AS jaccard
    FROM hottest AS a JOIN hottest AS b ON a.first_day < b.first_day
"""


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest short-lived local surge for each start date, controlling for location and date baselines."""
    return surges.space_time_scan(inputs.load_period_events(spark, data_dir))


SPACE_TIME_SCAN_SQL = f"""
    WITH {_DAILY_CELLS_SQL},
    blocks AS (
        SELECT pickup_date, x + dx AS x, y + dy AS y, radius, sum(point_count) AS point_count
        FROM cells, range(3) AS radii(radius), range(-2, 3) AS xs(dx), range(-2, 3) AS ys(dy)
        WHERE greatest(abs(dx), abs(dy)) <= radius AND x + dx BETWEEN -7450 AND -7370 AND y + dy BETWEEN 4050 AND 4090
        GROUP BY 1, 2, 3, 4
    ),
    runs AS (
        SELECT DISTINCT cells.pickup_date AS start_date, day_count, start_date + later::INTEGER AS pickup_date
        FROM cells, range(1, 4) AS lengths(day_count), range(3) AS days(later) WHERE later < day_count
    ),
    candidates AS (
        SELECT start_date, day_count, x, y, radius, sum(point_count)::BIGINT AS c
        FROM blocks JOIN runs USING (pickup_date) GROUP BY ALL
    ),
    places AS (SELECT x, y, radius, sum(point_count) AS a FROM blocks GROUP BY ALL),
    dates AS (
        SELECT start_date, day_count, sum(point_count) AS b FROM cells JOIN runs USING (pickup_date) GROUP BY ALL
    ),
    surges AS (
        SELECT *, a * b / t AS e
        FROM candidates JOIN places USING (x, y, radius) JOIN dates USING (start_date, day_count),
            (SELECT sum(point_count) AS t FROM cells)
        WHERE c > e
    )
    SELECT start_date, day_count, x, y, radius, c AS point_count, e AS expected,
        c * ln(c / e) + (t - c) * ln((t - c) / (t - e)) AS score
    FROM surges QUALIFY row_number() OVER (PARTITION BY start_date ORDER BY score DESC, radius, day_count, x, y) = 1
"""
