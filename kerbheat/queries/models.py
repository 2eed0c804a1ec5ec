"""Reports that fit a model to the pickups."""

from pyspark.sql import DataFrame, SparkSession

from kerbheat.learning import centres, ellipses, forecasts, rhythms
from kerbheat.queries import inputs


def pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 demand centres as candidate waiting locations for cabs."""
    return centres.fit_pickup_centres(inputs.load_points(spark, data_dir))


def hot_spot_ellipses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model demand as eight weighted ellipses, each with a centre, size and orientation."""
    return ellipses.fit_hot_spot_ellipses(inputs.load_points(spark, data_dir))


def square_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city squares into four clusters by hourly profile, such as office, residential, travel and nightlife."""
    return rhythms.cluster_hourly_profiles(inputs.load_period_events(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's pickups one day ahead, alongside the actual counts for the last two weeks."""
    return forecasts.forecast_zone_demand(
        inputs.load_period_events(spark, data_dir), inputs.zones(spark, data_dir)
    )


def next_day_hot_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each square's probability of being hot the next day, alongside the outcomes for the last two weeks."""
    return forecasts.forecast_hot_squares(inputs.load_period_events(spark, data_dir))
