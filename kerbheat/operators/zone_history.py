"""Time series of demand per zone.

``events`` must have ``lon``, ``lat`` and ``ts`` columns. They are aggregated to one row per zone and time step before
any window function runs, so window size depends on the date range and the number of zones, not on event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.functions.times import truncate_to_month
from kerbheat.operators.zones import (
    count_by_zone,
    count_by_zone_and_overall,
    deduplicate_zones,
    index_zones,
)
from kerbheat.plans.joins import with_summary


def daily_counts(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the ``point_count`` for every zone and ``pickup_date`` in the events' date range, filling gaps with 0.

    Each row also includes the date range as ``first_date`` and ``last_date``.
    """
    dated_events = events.withColumn("pickup_date", F.col("ts").cast("date"))
    counts, overall = count_by_zone_and_overall(dated_events, zones, ["pickup_date"])
    date_range = overall.agg(
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
    )
    return (
        with_summary(deduplicate_zones(zones).select("rectangle"), date_range)
        .withColumn("pickup_date", F.explode(F.sequence("first_date", "last_date")))
        .join(counts, ["rectangle", "pickup_date"], "left")
        .fillna({"point_count": 0})
    )


def daily_series(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Return a gap-filled daily series for each zone, with a seven-day moving average and a running total."""
    zone_window = Window.partitionBy("rectangle").orderBy("pickup_date")
    return daily_counts(events, zones).select(
        "rectangle",
        "pickup_date",
        "point_count",
        F.avg("point_count").over(zone_window.rowsBetween(-6, 0)).alias("week_mean"),
        F.sum("point_count").over(zone_window).alias("running_count"),
    )


def detect_demand_spikes(
    events: DataFrame,
    zones: DataFrame,
    days: int = 28,
    deviations: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Find dates on which a zone's count is more than ``deviations`` standard deviations above its baseline mean.

    The baseline is the preceding ``days`` days. The comparison is squared and scaled to use exact integer
    arithmetic, so rounding errors can't affect borderline dates.
    """
    baseline = (
        Window.partitionBy("rectangle").orderBy("pickup_date").rowsBetween(-days, -1)
    )
    count = F.col("point_count").cast("decimal(18,0)")
    total, sum_sq = F.col("total"), F.col("sum_sq")
    scaled_excess = days * count - total
    scaled_variance = days * sum_sq - total * total
    return (
        daily_counts(events, zones)
        .withColumns(
            {
                "total": F.sum(count).over(baseline),
                "sum_sq": F.sum(count * count).over(baseline),
            }
        )
        .filter(
            (F.datediff("pickup_date", "first_date") >= days) & (count >= min_count)
        )
        .filter(
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess > deviations**2 * scaled_variance)
        )
        .select(
            "rectangle",
            "pickup_date",
            "point_count",
            (total.cast("double") / days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / days).alias("baseline_sd"),
        )
    )


def weekly_seasonality(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the ``share`` of a zone's events in each hour of the week, and its ``lift`` over the overall share."""
    time_cols = {
        "day_of_week": (F.weekday("ts") + 1).cast("long"),
        "hour_of_day": F.hour("ts").cast("long"),
    }
    counts, overall = count_by_zone_and_overall(
        events.withColumns(time_cols), zones, list(time_cols)
    )
    overall = with_summary(overall, overall.agg(F.sum("overall_count").alias("total")))
    share = F.col("point_count") / F.sum("point_count").over(
        Window.partitionBy("rectangle")
    )
    lift = F.col("share") / (F.col("overall_count") / F.col("total"))
    shares = counts.withColumn("share", share)
    return with_summary(shares, overall, list(time_cols)).select(
        *shares.columns, lift.alias("lift")
    )


def monthly_ranking(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank the zones with events in each month, adding the prior calendar month's rank and the change in count."""
    counts = count_by_zone(
        events.withColumn("pickup_month", truncate_to_month(F.col("ts"))),
        zones,
        ["pickup_month"],
    )
    rank_window = Window.partitionBy("pickup_month").orderBy(F.desc("point_count"))
    zone_window = Window.partitionBy("rectangle").orderBy("pickup_month")
    has_previous_month = F.lag("pickup_month").over(zone_window) == F.add_months(
        "pickup_month", -1
    )
    previous_count = F.when(
        has_previous_month, F.lag("point_count").over(zone_window)
    ).otherwise(0)
    return (
        counts.withColumn("rank", F.rank().over(rank_window).cast("long"))
        .withColumn(
            "previous_rank", F.when(has_previous_month, F.lag("rank").over(zone_window))
        )
        .withColumn("count_change", F.col("point_count") - previous_count)
    )


def count_distinct_cabs(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the distinct ``cab_id`` values in each zone, per month and cumulatively.

    The counts are exact and therefore deterministic, whereas a sketch's estimate would depend on insertion order.
    Each task shuffles one row per zone, month and cab, so the fleet size bounds the shuffle.
    """
    pickups = events.select(
        "lon", "lat", "cab_id", truncate_to_month(F.col("ts")).alias("pickup_month")
    )
    cab_months = (
        index_zones(zones)
        .join_points(pickups)
        .groupBy("zone.rectangle", "cab_id", "pickup_month")
        .count()
    )
    first_month = F.min("pickup_month").over(Window.partitionBy("rectangle", "cab_id"))
    with_new_cabs = cab_months.withColumn(
        "newcomer", F.when(F.col("pickup_month") == first_month, F.col("cab_id"))
    )
    monthly_counts = with_new_cabs.groupBy("rectangle", "pickup_month").agg(
        F.sum("count").alias("point_count"),
        F.count("cab_id").alias("cab_count"),
        F.count("newcomer").alias("new"),
    )
    cumulative_cabs = F.sum("new").over(
        Window.partitionBy("rectangle").orderBy("pickup_month")
    )
    return monthly_counts.withColumn("cabs_to_date", cumulative_cabs).drop("new")
