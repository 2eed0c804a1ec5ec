"""One-day-ahead forecasts, backtested on the most recent dates in the data.

To avoid leakage, features use only earlier dates, and models are trained on all dates before the holdout period.
Features without enough history fall back to the expanding mean, which is 0 on the first date. Inputs spanning
fewer than ``min_days`` days produce no rows.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.functions.statistics import HOT_SPOT_Z_SCORE
from kerbheat.grid import CITY_GRID, Grid
from kerbheat.operators.getis_ord import getis_ord_scores, is_hot
from kerbheat.operators.square_history import daily_square_counts
from kerbheat.operators.zone_history import daily_counts
from kerbheat.plans.joins import with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import repartition_for_parallelism

_DAYS_PER_WEEK = 7
_RIDGE_PENALTY = 1e-3


def forecast_zone_demand(
    events: DataFrame, zones: DataFrame, held_out_days: int = 14, min_days: int = 56
) -> DataFrame:
    """Return ``actual_count`` and ``predicted_count`` for each zone and held-out date.

    A single linear model shared by all zones predicts the deviation from a zone's long-run mean using lagged,
    rolling and same-weekday features. Medians are included alongside means so that a one-off spike need not distort
    later forecasts. Rows are weighted by inverse variance, which downweights those with little history.
    """
    lag_features = _LagFeatures(["rectangle"])
    count = F.col("point_count")
    baseline = F.col("usual")
    feature_exprs = {
        "weekday": lag_features.weekday_mean(count),
        "yesterday": lag_features.earlier(count, 1),
        "week_before": lag_features.earlier(count, _DAYS_PER_WEEK),
        "last_week": lag_features.recent_mean(count, _DAYS_PER_WEEK),
        "last_month": lag_features.recent_mean(count, 4 * _DAYS_PER_WEEK),
        "typical_weekday": lag_features.weekday_median(count),
        "typical_last_week": lag_features.recent_median(count, _DAYS_PER_WEEK),
        "typical_last_month": lag_features.recent_median(count, 4 * _DAYS_PER_WEEK),
    }
    daily_df = _mark_held_out_dates(
        daily_counts(events, zones), held_out_days, min_days
    )
    daily_df = materialise(
        daily_df.withColumns({"usual": lag_features.mean(count), **feature_exprs})
    )
    features = array_to_vector(
        F.array([F.coalesce(name, baseline) - baseline for name in feature_exprs])
    )
    history_days = F.datediff("pickup_date", "first_date") + 1
    weight = history_days / (history_days + 2 * _DAYS_PER_WEEK) / (baseline + 1)
    features_df = daily_df.withColumns(
        {"features": features, "label": count - baseline, "weight": weight}
    )
    train_df = features_df.filter(~F.col("held_out"))
    test_df = features_df.filter("held_out")
    if _has_variance(train_df):
        estimator = LinearRegression(
            solver="normal",
            weightCol="weight",
            fitIntercept=False,
            regParam=_RIDGE_PENALTY,
        )
        predictions = estimator.fit(train_df).transform(test_df)
    else:
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    forecast = F.greatest(baseline + F.col("prediction"), F.lit(0.0))
    return predictions.select(
        "rectangle",
        "pickup_date",
        count.alias("actual_count"),
        forecast.alias("predicted_count"),
    )


def forecast_hot_squares(
    events: DataFrame,
    grid: Grid = CITY_GRID,
    held_out_days: int = 14,
    min_days: int = 56,
) -> DataFrame:
    """Return ``is_hot`` and its predicted ``probability`` for each grid square and held-out date.

    Fits a logistic regression on the square's hot spot rate (overall, recent and same-weekday) and its mean
    Gi* score relative to the hot spot threshold. Identical training examples, mostly from squares that never have
    a positive score, are aggregated into weighted rows.
    """
    counts = materialise(daily_square_counts(events, grid))
    scores = getis_ord_scores(counts, grid, by=["pickup_date"], include_empty=True)
    date_range = counts.agg(
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
    )
    squares = events.sparkSession.range(grid.size).select(grid.cell_at(F.col("id")))
    daily_df = (
        with_summary(repartition_for_parallelism(squares, "x", "y"), date_range)
        .withColumn("pickup_date", F.explode(F.sequence("first_date", "last_date")))
        .join(scores.filter(F.col("gi_score") > 0), ["x", "y", "pickup_date"], "left")
        .withColumn(
            "label", F.when(is_hot() & (F.col("point_count") > 0), 1.0).otherwise(0.0)
        )
    )
    lag_features = _LagFeatures(["x", "y"])
    label = F.col("label")
    feature_exprs = {
        "usual": lag_features.mean(label),
        "last_week": lag_features.recent_mean(label, _DAYS_PER_WEEK),
        "last_month": lag_features.recent_mean(label, 4 * _DAYS_PER_WEEK),
        "weekday": lag_features.weekday_mean(label),
        "warmth": lag_features.mean(
            F.least(
                F.greatest(F.col("gi_score") / HOT_SPOT_Z_SCORE, F.lit(0.0)), F.lit(1.0)
            )
        ),
    }
    features = F.array([_log_odds(F.coalesce(name, "usual")) for name in feature_exprs])
    held_out_keys = [
        F.when(F.col("held_out"), F.col(name)).alias(name)
        for name in ("pickup_date", "x", "y", "usual")
    ]
    features_df = _mark_held_out_dates(daily_df, held_out_days, min_days).withColumns(
        feature_exprs
    )
    examples = materialise(
        features_df.groupBy(
            features.alias("features"), "label", "held_out", *held_out_keys
        ).count()
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    train_df = examples.filter(~F.col("held_out"))
    test_df = examples.filter("held_out")
    if _has_variance(train_df):
        model = LogisticRegression(
            weightCol="count", regParam=1e-5, maxIter=30, tol=1e-4
        ).fit(train_df)
        predictions = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        predictions = test_df.withColumn("probability", F.col("usual"))
    return predictions.select(
        "pickup_date", "x", "y", (label == 1).alias("is_hot"), "probability"
    )


class _LagFeatures:
    """Build lag and rolling-window features over a gap-free daily series, excluding the current date."""

    def __init__(self, keys: list[str]) -> None:
        self._days = Window.partitionBy(keys).orderBy("pickup_date")
        self._weekdays = Window.partitionBy(*keys, F.weekday("pickup_date")).orderBy(
            "pickup_date"
        )

    def earlier(self, value: Column, days: int) -> Column:
        return F.lag(value, days).over(self._days)

    def mean(self, value: Column) -> Column:
        return F.coalesce(
            F.avg(value).over(self._days.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0.0),
        )

    def recent_mean(self, value: Column, days: int) -> Column:
        return F.avg(value).over(self._days.rowsBetween(-days, -1))

    def weekday_mean(self, value: Column) -> Column:
        return F.avg(value).over(
            self._weekdays.rowsBetween(Window.unboundedPreceding, -1)
        )

    def recent_median(self, value: Column, days: int) -> Column:
        return F.percentile(value, 0.5).over(self._days.rowsBetween(-days, -1))

    def weekday_median(self, value: Column) -> Column:
        return F.percentile(value, 0.5).over(
            self._weekdays.rowsBetween(Window.unboundedPreceding, -1)
        )


def _mark_held_out_dates(
    daily_df: DataFrame, held_out_days: int, min_days: int
) -> DataFrame:
    """Drop series shorter than ``min_days`` and flag the last ``held_out_days`` dates as ``held_out``."""
    if min_days <= held_out_days:
        raise ValueError("min_days must exceed held_out_days")
    eligible_df = daily_df.filter(F.datediff("last_date", "first_date") + 1 >= min_days)
    return eligible_df.withColumn(
        "held_out", F.datediff("last_date", "pickup_date") < held_out_days
    )


def _has_variance(train_df: DataFrame) -> bool:
    """Return whether both the labels and the features vary; otherwise there is nothing to fit."""
    features = vector_to_array("features")
    return bool(
        train_df.agg(
            (F.min("label") < F.max("label")) & (F.min(features) < F.max(features))
        ).first()[0]
    )


def _log_odds(probability: Column, epsilon: float = 1e-3) -> Column:
    return F.log((probability + epsilon) / (1 - probability + epsilon))
