"""Model demand as weighted ellipses using a Gaussian mixture fitted by expectation-maximisation (EM).

MLlib's Gaussian mixture has no variance floor, so a component would collapse onto a heavily duplicated point.
Here each EM iteration is one Spark job whose tasks return sufficient statistics for each component.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from kerbheat.grid import CITY_GRID, Grid
from kerbheat.learning.kmeans import fill_empty_clusters, fit_centres
from kerbheat.learning.summaries import summarise_points
from kerbheat.operators.cells import clip_to_grid
from kerbheat.plans.literals import create_literal_table

_SCHEMA = """
    component_id bigint, weight double, mean_lon double, mean_lat double,
    var_lon double, var_lat double, covariance double
"""
_POSITION_COLUMNS = ("lon", "lat")
_SEEDING_STEPS = 3
_MIN_COMPONENT_MASS = 1e-9


class _GaussianMixture(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def fit_hot_spot_ellipses(
    points: DataFrame,
    grid: Grid = CITY_GRID,
    k: int = 8,
    min_variance: float = 1e-6,
    max_iter: int = 50,
    tolerance: float = 2e-3,
    seed: int = 0,
) -> DataFrame:
    """Fit ``k`` Gaussian components to the points inside the grid, ordered by descending weight.

    Returns no rows if there are fewer than ``k`` distinct positions. Every component has a variance of at least
    ``min_variance`` in every direction. EM runs first on squares of width ``sqrt(min_variance)`` and then on the
    exact positions. Each phase stops once the mean log-likelihood improves by less than ``tolerance``, or after
    ``max_iter`` iterations.
    """
    spark = points.sparkSession
    squares, positions = summarise_points(clip_to_grid(points, grid), min_variance**0.5)
    initial_centres = fit_centres(
        squares, _POSITION_COLUMNS, k, seed, _SEEDING_STEPS, weight="weight"
    )
    centres = np.array(
        [
            cluster.centre
            for cluster in fill_empty_clusters(
                positions, _POSITION_COLUMNS, initial_centres, k
            )
        ]
    )
    if len(centres) < k:
        return create_literal_table(spark, [], _SCHEMA)
    mixture = _GaussianMixture(
        np.full(k, 1 / k), centres, np.tile(min_variance * np.eye(2), (k, 1, 1))
    )
    for weighted_points in (squares, positions):
        prev_log_likelihood = -np.inf
        for _ in range(max_iter):
            mixture, log_likelihood = _run_em_step(
                weighted_points, mixture, min_variance
            )
            if log_likelihood - prev_log_likelihood < tolerance:
                break
            prev_log_likelihood = log_likelihood
    covariance_terms = mixture.covariances[:, [0, 1, 0], [0, 1, 1]]
    components = sorted(
        np.column_stack([mixture.weights, mixture.means, covariance_terms]).tolist(),
        reverse=True,
    )
    return create_literal_table(
        spark,
        [(component_id, *values) for component_id, values in enumerate(components)],
        _SCHEMA,
    )


def _run_em_step(
    weighted_points: DataFrame, mixture: _GaussianMixture, min_variance: float
) -> tuple[_GaussianMixture, float]:
    """Run one EM iteration. Return the updated mixture and the mean log-likelihood under the input mixture."""
    partial_sums = weighted_points.mapInPandas(
        partial(_compute_sufficient_stats, mixture=mixture), "sums array<double>"
    )
    sums = np.sum([row.sums for row in partial_sums.collect()], axis=0)
    log_likelihood = sums[0]
    moments = sums[1:].reshape(-1, 3, 3)
    mass = np.maximum(moments[:, 0, 0], _MIN_COMPONENT_MASS)
    mean_shifts = moments[:, 0, 1:] / mass[:, None]
    covariances = (
        moments[:, 1:, 1:] / mass[:, None, None]
        - mean_shifts[:, :, None] * mean_shifts[:, None, :]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    # The margin keeps rounding error from breaching the variance floor when the matrix is reconstructed.
    eigenvalues = np.maximum(eigenvalues, min_variance * (1 + 1e-6))
    covariances = np.einsum("kij,kj,klj->kil", eigenvectors, eigenvalues, eigenvectors)
    return (
        _GaussianMixture(mass / mass.sum(), mixture.means + mean_shifts, covariances),
        log_likelihood / mass.sum(),
    )


def _compute_sufficient_stats(
    batches: Iterator[pd.DataFrame], mixture: _GaussianMixture
) -> Iterator[pd.DataFrame]:
    """Yield one row per partition: its log-likelihood, then each component's ``(1, dx, dy)`` moments about its mean."""
    precisions = np.linalg.inv(mixture.covariances)
    log_scales = np.log(
        mixture.weights / (2 * np.pi * np.sqrt(np.linalg.det(mixture.covariances)))
    )
    log_likelihood = 0.0
    moments = np.zeros((len(mixture.weights), 3, 3))
    for batch in batches:
        weights = batch.weight.to_numpy()
        offsets = batch[["lon", "lat"]].to_numpy() - mixture.means[:, None, :]
        log_joint = (
            log_scales[:, None] - ((offsets @ precisions) * offsets).sum(axis=2) / 2
        )
        log_marginal = np.logaddexp.reduce(log_joint, axis=0)
        responsibilities = np.exp(log_joint - log_marginal) * weights
        augmented_offsets = np.insert(offsets, 0, 1.0, axis=2)
        moments += (augmented_offsets * responsibilities[:, :, None]).transpose(
            0, 2, 1
        ) @ augmented_offsets
        log_likelihood += log_marginal @ weights
    yield pd.DataFrame({"sums": [np.append(log_likelihood, moments)]})
