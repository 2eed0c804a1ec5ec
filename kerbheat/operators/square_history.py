"""Daily, weekly and monthly hot spot analysis on a two-dimensional grid.

Each time step is scored independently, so high-volume steps don't dominate low-volume ones. After the first
aggregation a square has one row per time step, so the date range bounds the size of every group and window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.functions.times import truncate_to_month
from kerbheat.grid import CITY_GRID, STUDY_PERIOD, Grid, Period
from kerbheat.operators.cells import count_by_cell, filter_to_period
from kerbheat.operators.getis_ord import TOP_CELLS, getis_ord_scores, is_hot, top_cells
from kerbheat.plans.joins import with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import repartition_for_parallelism

_PERSISTENT_PERCENT = 90


def daily_square_counts(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return the ``point_count`` for each ``pickup_date`` and grid square."""
    return count_by_cell(
        events, grid, by=[F.col("ts").cast("date").alias("pickup_date")]
    )


def daily_hot_squares(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return the non-empty squares that are hot spots on each date."""
    scored = getis_ord_scores(
        daily_square_counts(events, grid), grid, by=["pickup_date"]
    )
    return scored.filter(is_hot()).select(
        "pickup_date", "x", "y", "point_count", "gi_score"
    )


def hot_square_streaks(
    events: DataFrame, grid: Grid = CITY_GRID, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive dates on which a square was a hot spot."""
    hot_day_number = F.row_number().over(
        Window.partitionBy("x", "y").orderBy("pickup_date")
    )
    return (
        daily_hot_squares(events, grid)
        .withColumn("streak", F.date_sub("pickup_date", hot_day_number))
        .groupBy("x", "y", "streak")
        .agg(
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("point_count").alias("point_count"),
            F.max("gi_score").alias("best_score"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("streak")
    )


def emerging_hot_spots(
    events: DataFrame, grid: Grid = CITY_GRID, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Classify each square that was hot in at least one week as persistent, former, new, consecutive or sporadic."""
    counts, week_range = _count_by_complete_week(events, grid, period)
    hot_spots = getis_ord_scores(counts, grid, by=["week"]).filter(is_hot())
    hot_weeks = F.col("hot_weeks")
    first_hot_week = F.col("first")
    last_hot_week = F.col("last")
    squares = hot_spots.groupBy("x", "y").agg(
        F.count("*").alias("hot_weeks"),
        F.min("week").alias("first"),
        F.max("week").alias("last"),
    )
    pattern = (
        F.when(
            100 * hot_weeks >= _PERSISTENT_PERCENT * F.col("week_count"), "persistent"
        )
        .when(last_hot_week < F.col("week_count"), "former")
        .when(hot_weeks == 1, "new")
        .when(last_hot_week - first_hot_week + 1 == hot_weeks, "consecutive")
        .otherwise("sporadic")
    )
    return with_summary(squares, week_range).select(
        "x", "y", hot_weeks, pattern.alias("pattern")
    )


def demand_trends(
    events: DataFrame, grid: Grid = CITY_GRID, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the tie-corrected Mann-Kendall test and Sen's slope for each square's weekly counts.

    Each square's time series is collected into an array, so weeks are compared pairwise without a self-join.
    """
    counts, week_range = _count_by_complete_week(events, grid, period)
    counts_by_week = F.map_from_entries(F.collect_list(F.struct("week", "point_count")))
    squares = (
        repartition_for_parallelism(counts, "x", "y")
        .groupBy("x", "y")
        .agg(counts_by_week.alias("by_week"))
    )
    n = F.col("week_count")
    series = F.col("series")
    slopes = F.col("slopes")
    trend = F.col("trend_sum")

    def pairwise_slopes(count: Column, week: Column) -> Column:
        return F.transform(
            F.slice(series, 1, week),
            lambda prior_count, i: (count - prior_count) / (week - i),
        )

    def add_tie_term(acc: Column, count: Column) -> Column:
        return acc + _kendall_variance_term(n - F.size(F.array_remove(series, count)))

    ties = F.aggregate(F.array_distinct(series), F.lit(0).cast("long"), add_tie_term)
    z = F.when(
        trend != 0,
        (trend - F.signum(trend)) / F.sqrt((_kendall_variance_term(n) - ties) / 18),
    ).otherwise(0.0)
    median_slope = (
        slopes[F.shiftright(F.size(slopes) - 1, 1)]
        + slopes[F.shiftright(F.size(slopes), 1)]
    ) / 2
    weeks = F.sequence(F.lit(1), n)
    return (
        with_summary(squares, week_range)
        .filter(n >= 2)
        .withColumn(
            "series",
            F.transform(
                weeks, lambda week: F.coalesce(F.col("by_week")[week], F.lit(0))
            ),
        )
        .withColumn(
            "slopes", F.sort_array(F.flatten(F.transform(series, pairwise_slopes)))
        )
        .withColumn(
            "trend_sum",
            F.aggregate(slopes, F.lit(0.0), lambda acc, slope: acc + F.signum(slope)),
        )
        .select(
            "x",
            "y",
            trend.cast("long").alias("trend_sum"),
            z.alias("trend_z"),
            median_slope.alias("slope"),
        )
    )


def monthly_overlap(
    events: DataFrame, grid: Grid = CITY_GRID, k: int = TOP_CELLS
) -> DataFrame:
    """Compute the Jaccard similarity of the top ``k`` squares between each month and every later month."""
    counts = count_by_cell(
        events, grid, by=[truncate_to_month(F.col("ts")).alias("month")]
    )
    top_squares = top_cells(
        getis_ord_scores(counts, grid, by=["month"]), grid, k, by=["month"]
    )
    months = materialise(
        top_squares.groupBy("month").agg(
            F.collect_list(grid.cell_number()).alias("squares")
        )
    )
    base_months = with_summary(
        months.toDF("month_a", "squares_a"), months.agg(F.max("month").alias("last"))
    )
    shared_count = F.size(F.array_intersect("squares_a", "squares_b")).cast("long")
    jaccard = shared_count / F.size(F.array_union("squares_a", "squares_b"))
    return (
        base_months.withColumn(
            "month_b",
            F.explode(
                F.sequence("month_a", "last", F.make_ym_interval(months=F.lit(1)))
            ),
        )
        .filter(F.col("month_a") < F.col("month_b"))
        .join(months.toDF("month_b", "squares_b"), "month_b")
        .select(
            "month_a",
            "month_b",
            shared_count.alias("shared_squares"),
            jaccard.alias("jaccard"),
        )
    )


def _count_by_complete_week(
    events: DataFrame, grid: Grid, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return the counts per square and 1-based ``week``, and a single-row DataFrame with the ``week_count``.

    The first and last weeks that have events are excluded because their data may be incomplete.
    """
    weekly = count_by_cell(
        filter_to_period(events, period),
        grid,
        by=[period.week_of(F.col("ts")).alias("week")],
    )
    counts = materialise(weekly)
    week_range = counts.agg(
        F.min("week").alias("week_zero"),
        (F.max("week") - F.min("week") - 1).alias("week_count"),
    )
    renumbered = with_summary(counts, week_range).withColumn(
        "week", F.col("week") - F.col("week_zero")
    )
    return (
        renumbered.filter(F.col("week").between(1, F.col("week_count"))).select(
            counts.columns
        ),
        week_range,
    )


def _kendall_variance_term(size: Column) -> Column:
    return size * (size - 1) * (2 * size + 5)
