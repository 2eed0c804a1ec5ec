"""Tests for model quality against baselines, minimum data requirements and look-ahead leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbheat.learning.centres import fit_pickup_centres
from kerbheat.learning.ellipses import fit_hot_spot_ellipses
from kerbheat.learning.forecasts import forecast_hot_squares, forecast_zone_demand
from kerbheat.learning.rhythms import cluster_hourly_profiles
from kerbheat.operators.parsing import parse_rectangles
from kerbheat.queries import inputs, models
from kerbheat.queries.inputs import PERIOD_EVENTS_SQL, POINTS_SQL, with_square_sql
from kerbheat.queries.square_history import DAILY_HOT_SQUARES_SQL
from kerbheat.queries.zone_history import ZONE_DAILY_SERIES_SQL
from tests.support import (
    assert_same_rows,
    make_df,
    make_points_df,
    collect_rows,
    run_sql_to_pandas,
)

EVENTS_SCHEMA = "lon double, lat double, ts timestamp_ntz"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_city_points(data_dir):
    sql = f"WITH {POINTS_SQL} SELECT lon, lat, x, y FROM {with_square_sql('points')} WHERE in_city"
    return run_sql_to_pandas(sql, data_dir)


def make_nearby_positions(count):
    return [(-74 + i / 1e6, 40.7) for i in range(count)]


def gaussian_log_density(positions, mean, covariance):
    offsets = positions - mean
    squared_mahalanobis = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
    return -squared_mahalanobis / 2 - np.log(
        2 * np.pi * np.sqrt(np.linalg.det(covariance))
    )


def rmse(predicted, actual):
    return np.sqrt(((predicted - actual) ** 2).to_numpy().mean())


def test_centres_beat_grid_baseline_and_report_correct_squared_error(spark, data_dir):
    points = load_city_points(data_dir)
    positions = points[["lon", "lat"]]
    centres = (
        models.pickup_centres(spark, data_dir).toPandas().sort_values(["lon", "lat"])
    )
    squared_distances = (
        (positions.to_numpy()[:, None] - centres[["lon", "lat"]].to_numpy()) ** 2
    ).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert centres.centre_id.tolist() == list(range(20))
    assert centres.point_count.tolist() == np.bincount(labels).tolist()
    assert centres.squared_error.to_numpy() == pytest.approx(
        np.bincount(labels, squared_distances.min(axis=1))
    )
    grid_groups = positions.groupby([(points.x + 7450) // 17, (points.y - 4050) // 11])
    assert (
        centres.squared_error.sum()
        <= 0.8 * ((positions - grid_groups.transform("mean")) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("positions", [1, 7, 20, 23])
def test_one_centre_per_distinct_position_capped_at_twenty(spark, positions):
    points_df = make_points_df(
        spark,
        [(-73.8, 40.6)] * 500 + make_nearby_positions(positions - 1) * 3 + [(0, 0)],
    )
    centres = fit_pickup_centres(points_df).toPandas()
    assert sorted(centres.centre_id) == list(range(min(positions, 20)))
    assert centres.point_count.sum() == 500 + 3 * (positions - 1)


def test_gaussian_mixture_beats_single_gaussian_without_degenerate_components(
    spark, data_dir
):
    positions = load_city_points(data_dir)[["lon", "lat"]].to_numpy()
    components = (
        models.hot_spot_ellipses(spark, data_dir).orderBy("component_id").collect()
    )
    weights = [row.weight for row in components]
    log_densities = []
    assert len(weights) == 8 and weights == sorted(weights, reverse=True)
    assert min(weights) > 0 and sum(weights) == pytest.approx(1)
    for row in components:
        covariance = np.array(
            [[row.var_lon, row.covariance], [row.covariance, row.var_lat]]
        )
        assert np.linalg.eigvalsh(covariance).min() >= 1e-6
        log_densities.append(
            np.log(row.weight)
            + gaussian_log_density(positions, [row.mean_lon, row.mean_lat], covariance)
        )
    baseline_log_density = gaussian_log_density(
        positions, positions.mean(axis=0), np.cov(positions.T, bias=True)
    )
    assert np.logaddexp.reduce(log_densities).mean() >= baseline_log_density.mean() + 1


@pytest.mark.parametrize(("positions", "components"), [(7, 0), (8, 8)])
def test_gaussian_mixture_requires_one_distinct_position_per_component(
    spark, positions, components
):
    ellipses = fit_hot_spot_ellipses(
        make_points_df(spark, make_nearby_positions(positions) * 5)
    ).toPandas()
    assert len(ellipses) == components
    assert (ellipses.weight > 0).all() and (ellipses.var_lat >= 1e-6).all()


def test_hourly_profile_clusters_explain_at_least_ten_percent_of_variance(
    spark, data_dir
):
    sql = f"WITH {PERIOD_EVENTS_SQL} SELECT x, y, hour(ts) AS hour FROM {with_square_sql('events')} WHERE in_city"
    hourly_counts = (
        run_sql_to_pandas(sql, data_dir)
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
        .sort_index(axis=1)
    )
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    squares = (
        models.square_rhythm_clusters(spark, data_dir)
        .toPandas()
        .set_index(["x", "y"])
        .sort_index()
    )
    assert squares.point_count.to_dict() == hourly_counts.sum(axis=1).to_dict()
    assert squares.peak_hour.tolist() == hourly_counts.idxmax(axis=1).tolist()
    assert set(squares.cluster_id) == {0, 1, 2, 3}
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    residuals = profiles - profiles.groupby(squares.cluster_id).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("peaks", [(8,), (8, 9, 17, 23)])
def test_one_cluster_per_distinct_hourly_profile(spark, peaks):
    events = [
        (-74.405 + square / 100, 40.705, datetime(2012, 1, 1, hour))
        for square, hour in enumerate(peaks * 3)
        for _ in range(20 + square)
    ]
    pairs = set(
        collect_rows(
            cluster_hourly_profiles(make_df(spark, events, EVENTS_SCHEMA)).select(
                "peak_hour", "cluster_id"
            )
        )
    )
    assert sorted(hour for hour, _ in pairs) == list(peaks)
    assert sorted(cluster for _, cluster in pairs) == list(range(len(peaks)))


def test_zone_forecast_rmse_is_within_tolerance_of_best_baseline(spark, data_dir):
    counts = (
        run_sql_to_pandas(ZONE_DAILY_SERIES_SQL, data_dir)
        .pivot(index="pickup_date", columns="rectangle")
        .point_count
    )
    forecast = (
        models.zone_demand_forecast(spark, data_dir)
        .toPandas()
        .pivot(index="pickup_date", columns="rectangle")
    )
    actual = counts[-14:]
    pd.testing.assert_frame_equal(forecast.actual_count, actual)
    assert (forecast.predicted_count >= 0).all(axis=None)
    baseline_rmse = min(
        rmse(counts[:-14].mean(), actual), rmse(counts.shift(7)[-14:], actual)
    )
    assert rmse(forecast.predicted_count, actual) <= 1.1 * baseline_rmse


def test_zone_forecast_beats_seasonal_naive_on_high_volume_low_noise_series(spark):
    counts = pd.Series([(1 + day % 7) * (200 + 5 * day) for day in range(98)])
    daily_rows = [
        (-74.0, 40.7, datetime(2012, 1, 1) + timedelta(days=day), count)
        for day, count in counts.items()
    ]
    events_df = make_df(spark, daily_rows, f"{EVENTS_SCHEMA}, n int").withColumn(
        "n", F.explode(F.sequence(F.lit(1), "n"))
    )
    zones_df = parse_rectangles(
        make_df(spark, [("-75,40,-73,41",)], "rectangle string")
    )
    forecast = forecast_zone_demand(events_df, zones_df).toPandas()
    assert rmse(forecast.predicted_count, forecast.actual_count) < rmse(
        counts.shift(7)[-14:], counts[-14:]
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
def test_hot_square_forecast_meets_brier_score_and_auc_thresholds(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    hot_squares = run_sql_to_pandas(DAILY_HOT_SQUARES_SQL, data_dir)
    forecast = models.next_day_hot_squares(spark, data_dir).toPandas()
    holdout_start = hot_squares.pickup_date.max() - timedelta(days=13)
    keys = ["pickup_date", "x", "y"]
    assert len(forecast) == 14 * 3321 and forecast.probability.between(0, 1).all()
    assert_same_rows(
        forecast[forecast.is_hot][keys].itertuples(index=False),
        hot_squares[hot_squares.pickup_date >= holdout_start][keys].itertuples(
            index=False
        ),
    )
    training_days = (holdout_start - hot_squares.pickup_date.min()).days
    base_rates = (
        hot_squares[hot_squares.pickup_date < holdout_start].groupby(["x", "y"]).size()
        / training_days
    )
    baseline = forecast.join(base_rates.rename("share"), on=["x", "y"]).share.fillna(0)
    assert (
        rmse(forecast.probability, forecast.is_hot) ** 2
        <= 1.1 * rmse(baseline, forecast.is_hot) ** 2
    )
    positives = forecast.is_hot.sum()
    negatives = (~forecast.is_hot).sum()
    roc_auc = (
        forecast.probability.rank()[forecast.is_hot].mean() - (positives + 1) / 2
    ) / negatives
    assert roc_auc >= 0.8


def test_forecasts_do_not_leak_same_day_or_future_data(spark, small_dir):
    events_df = inputs.load_period_events(spark, small_dir)
    zones_df = inputs.zones(spark, small_dir)
    cutoff_date = date(2012, 3, 25)
    perturbed_df = events_df.withColumn(
        "lon", F.when(F.col("ts") >= cutoff_date, -74.12).otherwise(F.col("lon"))
    )
    for forecast_fn, columns in [
        (
            lambda df: forecast_zone_demand(df, zones_df),
            ["rectangle", "pickup_date", "predicted_count"],
        ),
        (forecast_hot_squares, ["x", "y", "pickup_date", "probability"]),
    ]:
        before, after = (
            forecast_fn(df).select(columns).orderBy(columns).toPandas()
            for df in (events_df, perturbed_df)
        )
        unchanged = np.isclose(before[columns[-1]], after[columns[-1]], rtol=1e-6)
        assert (
            unchanged[before.pickup_date <= cutoff_date].all() and not unchanged.all()
        )


@pytest.mark.parametrize(("days", "held_out"), [(55, 0), (56, 14)])
def test_forecasts_require_eight_weeks_and_handle_constant_demand(
    spark, days, held_out
):
    events_df = make_df(
        spark,
        [
            (-74.0, 40.7, datetime(2012, 1, 1) + timedelta(days=day))
            for day in range(days)
        ],
        EVENTS_SCHEMA,
    )
    zones_df = parse_rectangles(
        make_df(spark, [("-75,40,-73,41",)], "rectangle string")
    )
    assert (
        collect_rows(
            forecast_zone_demand(events_df, zones_df).select("predicted_count")
        )
        == [(1.0,)] * held_out
    )
    squares = forecast_hot_squares(events_df).toPandas()
    assert len(squares) == 3321 * held_out
    assert ((squares.probability > 0.5) == squares.is_hot).all()


@pytest.mark.parametrize("scattered", [0, 400])
def test_centres_converge_to_exact_centroids_regardless_of_occupied_square_count(
    spark, scattered
):
    rng = np.random.default_rng(0)
    repeated_positions = [(-74.0035, 40.7005), (-74.0005, 40.7035)] * 3000
    positions = np.vstack(
        [repeated_positions, rng.uniform((-74.1, 40.6), (-73.9, 40.8), (scattered, 2))]
    )
    centres = (
        fit_pickup_centres(make_points_df(spark, positions), k=6)
        .toPandas()[["lon", "lat"]]
        .to_numpy()
    )
    squared_distances = ((positions[:, None] - centres) ** 2).sum(axis=2)
    cluster_means = (
        pd.DataFrame(positions)
        .groupby(squared_distances.argmin(axis=1))
        .transform("mean")
        .to_numpy()
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 1.002 * ((positions - cluster_means) ** 2).sum() + 1e-18
    )
