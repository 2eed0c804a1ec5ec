"""Find demand centres with k-means: locations that put waiting cabs close to many pickups."""

from pyspark.sql import DataFrame

from kerbheat.grid import CITY_GRID, Grid
from kerbheat.learning.kmeans import fit_centres, refine_clusters
from kerbheat.learning.summaries import summarise_points
from kerbheat.operators.cells import clip_to_grid
from kerbheat.plans.literals import create_literal_table

_POSITION_COLUMNS = ("lon", "lat")
_SCHEMA = (
    "centre_id bigint, lon double, lat double, point_count bigint, squared_error double"
)


def fit_pickup_centres(
    points: DataFrame,
    grid: Grid = CITY_GRID,
    k: int = 20,
    resolution: float = 0.004,
    seed: int = 0,
) -> DataFrame:
    """Fit ``k`` centres to the points inside the grid, with each cluster's ``point_count`` and ``squared_error``.

    Most iterations run on weighted squares of ``resolution`` degrees, whose number is bounded by the grid extent.
    The centres are then refined and evaluated on the exact positions.
    """
    squares, positions = summarise_points(clip_to_grid(points, grid), resolution)
    initial_centres = fit_centres(squares, _POSITION_COLUMNS, k, seed, weight="weight")
    clusters = refine_clusters(
        positions, _POSITION_COLUMNS, initial_centres, k, weight="weight"
    )
    rows = [
        (centre_id, *centre, size, error)
        for centre_id, (centre, size, error, _) in enumerate(clusters)
    ]
    return create_literal_table(points.sparkSession, rows, _SCHEMA)
