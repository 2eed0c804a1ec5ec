"""Smoothed outlines of hotspot regions, as polygons with holes for mapping."""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.grid import Grid
from kerbheat.operators.clusters import find_regions_by_level
from kerbheat.plans.lineage import materialise

_POLYGON_SCHEMA = "region bigint, rings array<array<array<double>>>"

# The offset to the adjacent square across each side, counter-clockwise from the southern side.
_NEIGHBOUR_OFFSETS = ((0, -1), (1, 0), (0, 1), (-1, 0))


def trace_region_outlines(
    scored: DataFrame,
    grid: Grid,
    confidences: Sequence[int] = (90, 95, 99),
    smoothing: int = 2,
) -> DataFrame:
    """Return one polygon per two-sided ``confidence`` and connected region of squares whose ``gi_score`` reaches it.

    ``rings`` are closed lists of ``[lon, lat]``: the exterior ring first, counter-clockwise, then the holes,
    clockwise. Spark finds the regions and their boundary edges; the pandas UDF only links one region's edges into
    rings and applies ``smoothing`` iterations of corner cutting.
    """
    confidences = sorted(confidences)
    thresholds = F.lit(
        [NormalDist().inv_cdf(0.5 + confidence / 200) for confidence in confidences]
    )
    top_level = (
        F.size(F.filter(thresholds, lambda threshold: F.col("gi_score") >= threshold))
        - 1
    )
    with_levels = scored.select(
        "x", "y", "point_count", "gi_score", top_level.alias("top_level")
    )
    members = materialise(
        find_regions_by_level(
            materialise(with_levels.where(F.col("top_level") >= 0)), grid
        )
    )
    regions = members.groupBy("region", "level").agg(
        F.count("*").alias("square_count"),
        F.sum("point_count").alias("point_count"),
        F.max("gi_score").alias("best_score"),
    )
    edges_by_region = _find_boundary_edges(members).groupBy("region")
    polygons = edges_by_region.applyInPandas(
        lambda edges: _trace_rings(edges, grid.step, smoothing), _POLYGON_SCHEMA
    )
    return regions.join(polygons, "region").select(
        F.get(F.lit(confidences), F.col("level").cast("int"))
        .cast("long")
        .alias("confidence"),
        *grid.cell_at(F.col("region"), "region_"),
        "square_count",
        "point_count",
        "best_score",
        (F.size("rings") - 1).cast("long").alias("hole_count"),
        "rings",
    )


def _find_boundary_edges(members: DataFrame) -> DataFrame:
    """Return the edges of a region's squares that are adjacent to a square outside the region."""
    edges = members.select(
        "region",
        "level",
        "x",
        "y",
        F.posexplode(F.lit(list(map(list, _NEIGHBOUR_OFFSETS)))),
    )
    neighbour_coords = {
        "across_x": F.col("x") + F.col("col")[0],
        "across_y": F.col("y") + F.col("col")[1],
    }
    member_squares = members.select("level", "x", "y").toDF("level", *neighbour_coords)
    boundary_edges = edges.withColumns(neighbour_coords).join(
        member_squares, member_squares.columns, "left_anti"
    )
    return boundary_edges.select("region", "x", "y", F.col("pos").alias("side"))


def _trace_rings(edges: pd.DataFrame, step: float, smoothing: int) -> pd.DataFrame:
    """Trace a region's boundary edges into rings through their midpoints, keeping the region on the left."""
    boundary = set(zip(edges.x, edges.y, edges.side))
    unvisited, rings = set(boundary), []
    # The lowest western edge is on the exterior ring, so that ring comes first.
    for x, y, side in sorted(boundary, key=lambda edge: (edge[0], edge[1], -edge[2])):
        midpoints = []
        while (x, y, side) in unvisited:
            unvisited.remove((x, y, side))
            (normal_x, normal_y), (tangent_x, tangent_y) = (
                _NEIGHBOUR_OFFSETS[side],
                _NEIGHBOUR_OFFSETS[(side + 1) % 4],
            )
            midpoints.append((x + (1 + normal_x) / 2, y + (1 + normal_y) / 2))
            right = (x + tangent_x + normal_x, y + tangent_y + normal_y, (side - 1) % 4)
            straight, left = (x + tangent_x, y + tangent_y, side), (
                x,
                y,
                (side + 1) % 4,
            )
            x, y, side = next(
                edge for edge in (right, straight, left) if edge in boundary
            )
        if midpoints:
            ring = (
                (_smooth_ring(np.array(midpoints), smoothing) * step).round(8).tolist()
            )
            rings.append([*ring, ring[0]])
    return pd.DataFrame({"region": [edges.region.iloc[0]], "rings": [rings]})


def _smooth_ring(ring: np.ndarray, iterations: int) -> np.ndarray:
    """Apply Chaikin's smoothing: replace each edge with its quarter and three-quarter points."""
    for _ in range(iterations):
        next_vertices = np.roll(ring, -1, axis=0)
        ring = (
            np.stack(
                [3 * ring + next_vertices, ring + 3 * next_vertices], axis=1
            ).reshape(-1, 2)
            / 4
        )
    return ring
