"""Pre-aggregate points into weighted summaries for iterative models that scan their input many times."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.plans.lineage import materialise


class PointSummaries(NamedTuple):
    """Tables of ``lon``, ``lat`` and ``weight``: coarse ``squares`` to start a fit, exact ``positions`` to refine it."""

    squares: DataFrame
    positions: DataFrame


def summarise_points(points: DataFrame, resolution: float) -> PointSummaries:
    """Return the centroid of each ``resolution``-degree square and each distinct position, weighted by point count."""
    positions = materialise(
        points.groupBy("lon", "lat").agg(F.count("*").alias("weight"))
    )
    weighted_means = [
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
        for name in ("lon", "lat")
    ]
    squares = positions.groupBy(
        F.floor(F.col("lon") / resolution), F.floor(F.col("lat") / resolution)
    )
    squares = squares.agg(*weighted_means, F.sum("weight").alias("weight")).select(
        positions.columns
    )
    return PointSummaries(materialise(squares), positions)
