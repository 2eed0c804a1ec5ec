"""Exact skew handling for tiles with so many overlapping rectangles that a join would cause a row explosion.

These tiles are excluded from the join. Their rectangles and probes are split into chunks of bounded size instead,
and each task processes whole groups of matches at once, similar to a k-d tree search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.arrays import points_in_boxes, union_sets
from kerbheat.functions.geometry import BOUNDS
from kerbheat.operators.rectangle_index import RectangleIndex
from kerbheat.plans.joins import bounded_join
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import get_chunk_rows, get_shuffle_partitions

CROWDED_TILE_SETTING = "spark.kerbheat.crowdedTileRectangles"

_DEFAULT_CROWDED_THRESHOLD = 256
# Searching costs more per row than the other chunked operations, so the chunk size is divided by this factor.
_CHUNK_SPLIT_FACTOR = 8
_TASK_KEYS = ("tile", "_listed_chunk", "_probe_chunk")


@dataclass(frozen=True)
class CrowdedTiles:
    """The crowded tiles of a fence index. ``loads`` has the fence count per tile; ``count`` is the number of tiles."""

    index: RectangleIndex
    loads: DataFrame
    count: int

    @classmethod
    def find(cls, index: RectangleIndex) -> CrowdedTiles | None:
        """Return the tiles whose fence count exceeds ``spark.kerbheat.crowdedTileRectangles``, or ``None``."""
        threshold = int(
            index.entries.sparkSession.conf.get(
                CROWDED_TILE_SETTING, str(_DEFAULT_CROWDED_THRESHOLD)
            )
        )
        if index.count <= threshold:
            return None
        tile_counts = materialise(
            index.tiles().groupBy("tile").count().where(F.col("count") > threshold)
        )
        count = tile_counts.count()
        return cls(index, tile_counts, count) if count else None

    @property
    def rest(self) -> RectangleIndex:
        """The index with the crowded tiles excluded."""
        return replace(self.index, skipped=self.loads.select("tile"))

    def totals(self, probes: DataFrame) -> DataFrame:
        """Return partial counts and the first and last ``second`` of the probes inside each fence while active."""
        schema = "fence_id bigint, point_count bigint, first_second bigint, last_second bigint"
        return self._search(probes, _aggregate_fence_events, schema)

    def links(self) -> DataFrame:
        """Return enough ``fence_id`` pairs to connect all intersecting fences in these tiles."""
        probes = self.index.rectangle_probes(self.index).select(
            "tile", f"{self.index.name}.*"
        )
        return self._search(probes, _link_fences, "fence_id bigint, linked_id bigint")

    def areas(self, points: DataFrame) -> DataFrame:
        """Return the points inside a fence in these tiles, with that fence's ``area_id``. May contain duplicates."""
        schema = "lon double, lat double, point_count bigint, area_id bigint"
        return self._search(
            self.index.point_probes(points), _assign_points_to_areas, schema
        )

    def _search(
        self,
        probes: DataFrame,
        search_fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to every pair of a fence chunk and a chunk of distinct ``probes`` within each tile."""
        num_chunks = F.ceil(
            F.col("count") * _CHUNK_SPLIT_FACTOR / get_chunk_rows(probes.sparkSession)
        )
        chunk_counts = materialise(
            self.loads.select("tile", num_chunks.alias("_listed_chunks")).join(
                probes.groupBy("tile")
                .count()
                .select("tile", num_chunks.alias("_probe_chunks")),
                "tile",
            )
        )

        def salt_and_replicate(
            df: DataFrame, chunk_col: str, other_chunk_col: str
        ) -> DataFrame:
            chunk_id = F.pmod(F.xxhash64(*df.columns), F.col(f"{chunk_col}s"))
            other_chunk_ids = F.explode(
                F.sequence(F.lit(0), F.col(f"{other_chunk_col}s") - 1)
            )
            joined = bounded_join(df, chunk_counts, ["tile"], self.count)
            replicated = joined.select(
                *df.columns,
                chunk_id.alias(chunk_col),
                other_chunk_ids.alias(other_chunk_col),
            )
            return replicated.repartition(
                get_shuffle_partitions(df.sparkSession), *_TASK_KEYS
            )

        def search_non_empty(
            fence_chunk: pd.DataFrame, probe_chunk: pd.DataFrame
        ) -> pd.DataFrame:
            return (
                pd.DataFrame()
                if fence_chunk.empty or probe_chunk.empty
                else search_fn(fence_chunk, probe_chunk)
            )

        salted_fences = salt_and_replicate(
            self.index.tiles().select("tile", f"{self.index.name}.*"),
            "_listed_chunk",
            "_probe_chunk",
        )
        salted_probes = salt_and_replicate(probes, "_probe_chunk", "_listed_chunk")
        return (
            salted_fences.groupBy(*_TASK_KEYS)
            .cogroup(salted_probes.groupBy(*_TASK_KEYS))
            .applyInPandas(search_non_empty, schema)
        )


def _aggregate_fence_events(fences: pd.DataFrame, events: pd.DataFrame) -> pd.DataFrame:
    events = events.sort_values("second")
    weights = events.point_count.to_numpy()
    seconds = events.second.to_numpy()
    lower_bounds = _to_matrix(fences, ["min_lon", "min_lat", "from_second"])
    upper_bounds = _to_matrix(fences, ["max_lon", "max_lat", "to_second"])
    counts, first_idx, last_idx = (
        np.full(len(fences), initial) for initial in (0, len(events) - 1, 0)
    )
    for fence_idx, event_idx, contains in points_in_boxes(
        _to_matrix(events, ["lon", "lat", "second"]), lower_bounds, upper_bounds
    ):
        counts[fence_idx] += np.einsum("fe,e->f", contains, weights[event_idx])
        first_idx[fence_idx] = np.minimum(
            first_idx[fence_idx], event_idx[contains.argmax(axis=1)]
        )
        last_idx[fence_idx] = np.maximum(
            last_idx[fence_idx], event_idx[-1 - contains[:, ::-1].argmax(axis=1)]
        )
    totals = fences[["fence_id"]].assign(
        point_count=counts,
        first_second=seconds[first_idx],
        last_second=seconds[last_idx],
    )
    return totals[counts > 0]


def _link_fences(fences: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
    ids = np.concatenate([fences.fence_id, probes.fence_id])
    roots = np.arange(len(ids))
    for probe_idx, fence_idx, intersects in points_in_boxes(
        _to_matrix(fences, BOUNDS), *_intersection_ranges(_to_matrix(probes, BOUNDS))
    ):
        first_match = fence_idx[intersects.argmax(axis=1)]
        rows, cols = np.nonzero(intersects)
        roots = union_sets(roots, first_match[rows], fence_idx[cols])
        roots = union_sets(
            roots, np.broadcast_to(first_match, len(probe_idx)), len(fences) + probe_idx
        )
    return pd.DataFrame({"fence_id": ids, "linked_id": ids[roots]})[ids != ids[roots]]


def _assign_points_to_areas(fences: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    bounds = _to_matrix(fences, BOUNDS)
    matched_fence = np.full(len(points), -1)
    for fence_idx, point_idx, contains in points_in_boxes(
        _to_matrix(points, ["lon", "lat"]), bounds[:, :2], bounds[:, 2:]
    ):
        has_match = contains.any(axis=0)
        if has_match.any():
            matched_fence[point_idx[has_match]] = fence_idx[
                contains.argmax(axis=0)[has_match]
            ]
    return points[["lon", "lat", "point_count"]].assign(
        area_id=fences.area_id.to_numpy()[matched_fence]
    )[matched_fence >= 0]


def _intersection_ranges(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``bounds``, return the minimum and maximum bounds an intersecting rectangle can have."""
    unbounded = np.full((len(bounds), 2), np.inf)
    return np.hstack([-unbounded, bounds[:, :2]]), np.hstack([bounds[:, 2:], unbounded])


def _to_matrix(pdf: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return np.ascontiguousarray(pdf[list(columns)].to_numpy(np.float64))
