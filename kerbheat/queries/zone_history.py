"""Reports on demand in zones over the study period."""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.operators import zone_history
from kerbheat.queries import inputs
from kerbheat.queries.inputs import CONTAINS_SQL, PERIOD_EVENTS_SQL, ZONES_SQL

ZONE_EVENTS_SQL = f"""
    {PERIOD_EVENTS_SQL}, {ZONES_SQL},
    zone_events AS (SELECT rectangle, ts, cab_id FROM events JOIN distinct_zones ON {CONTAINS_SQL})
"""

_ZONE_DAYS_SQL = f"""
    {ZONE_EVENTS_SQL},
    dates AS (
        SELECT unnest(generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY))::DATE AS pickup_date FROM events
    ),
    days AS (
        SELECT rectangle, pickup_date, count(ts) AS point_count
        FROM (FROM distinct_zones, dates)
        LEFT JOIN (SELECT *, ts::DATE AS pickup_date FROM zone_events) USING (rectangle, pickup_date) GROUP BY ALL
    )
"""


def zone_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series for each zone, with a seven-day rolling mean and a running total."""
    return zone_history.daily_series(
        inputs.load_period_events(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_DAILY_SERIES_SQL = f"""
    WITH {_ZONE_DAYS_SQL}
    SELECT *, avg(point_count) OVER (history ROWS 6 PRECEDING) AS week_mean,
        (sum(point_count) OVER history)::BIGINT AS running_count
    FROM days WINDOW history AS (PARTITION BY rectangle ORDER BY pickup_date)
"""


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a zone's pickup count far exceeded its trailing four-week baseline."""
    return zone_history.detect_demand_spikes(
        inputs.load_period_events(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_DEMAND_SPIKES_SQL = f"""
    WITH {_ZONE_DAYS_SQL},
    baselines AS (
        SELECT *, count(*) OVER earlier AS n, sum(point_count) OVER earlier AS s,
            sum(point_count * point_count) OVER earlier AS q
        FROM days
        WINDOW earlier AS (PARTITION BY rectangle ORDER BY pickup_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    )
    SELECT rectangle, pickup_date, point_count, s / n AS baseline_mean, sqrt(n * q - s * s) / n AS baseline_sd
    FROM baselines
    WHERE n = 28 AND point_count >= 5 AND n * point_count > s
        AND (n * point_count - s) * (n * point_count - s) > 9 * (n * q - s * s)
"""


def zone_weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hour-of-week demand profile and its lift over the citywide profile."""
    return zone_history.weekly_seasonality(
        inputs.load_period_events(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_WEEKLY_RHYTHM_SQL = f"""
    WITH {ZONE_EVENTS_SQL},
    slots AS (
        SELECT rectangle, isodow(ts) AS day_of_week, hour(ts) AS hour_of_day, count(*) AS point_count
        FROM zone_events GROUP BY ALL
    ),
    overall AS (SELECT isodow(ts) AS day_of_week, hour(ts) AS hour_of_day, count(*) AS n FROM events GROUP BY ALL)
    SELECT slots.*, point_count / sum(point_count) OVER (PARTITION BY rectangle) AS share,
        share / (n / (SELECT count(*) FROM events)) AS lift
    FROM slots JOIN overall USING (day_of_week, hour_of_day)
"""


def zone_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by monthly pickup count, with the previous rank and month-over-month change."""
    return zone_history.monthly_ranking(
        inputs.load_period_events(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_MONTHLY_RANKING_SQL = f"""
    WITH {ZONE_EVENTS_SQL},
    ranked AS (
        SELECT rectangle, date_trunc('month', ts)::DATE AS pickup_month, count(*) AS point_count,
            rank() OVER (PARTITION BY pickup_month ORDER BY point_count DESC) AS rank
        FROM zone_events GROUP BY rectangle, pickup_month
    )
    SELECT a.*, b.rank AS previous_rank, a.point_count - coalesce(b.point_count, 0) AS count_change
    FROM ranked AS a
    LEFT JOIN ranked AS b ON a.rectangle = b.rectangle AND b.pickup_month = a.pickup_month - INTERVAL 1 MONTH
"""


def approx_zone_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cabs serving each zone, monthly and cumulatively."""
    return zone_history.count_distinct_cabs(
        inputs.load_period_events(spark, data_dir), inputs.zones(spark, data_dir)
    )
