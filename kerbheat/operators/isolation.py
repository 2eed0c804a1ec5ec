"""Exact k-nearest-neighbour (kNN) distances for every position, robust to spatial skew.

Positions are sorted along a Hilbert curve and split into chunks of bounded size. A local search within each chunk
gives an upper bound on a position's search radius. Usually that radius stays within the chunk's own key range, so
the local result is final. Only boundary positions are searched against other chunks with positions in their radius.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.arrays import knn_distances
from kerbheat.functions.curves import (
    hilbert_key,
    is_within_key_range,
    key_range_block_ids,
)
from kerbheat.functions.geometry import MAX_LAT, MAX_LON, Box
from kerbheat.operators.rectangle_index import RectangleIndex, count_by_position
from kerbheat.plans.joins import lookup_join, measure_bytes
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import iter_chunks, get_shuffle_partitions

# In degrees; well above the floating-point rounding error of any coordinate or distance.
_ROUNDING_TOLERANCE = 1e-11

_POSITION_COLUMNS = ["lon", "lat", "point_count"]
_DISTANCES_SCHEMA = "lon double, lat double, point_count long, distances array<double>"
_LOCAL_SEARCH_SCHEMA = f"{_DISTANCES_SCHEMA}, chunk long, block long, reach double"


def compute_knn_distances(
    points: DataFrame, k: int = 5, chunk_size: int = 65_536
) -> DataFrame:
    """Return each distinct position with its ``point_count`` and ``distances`` to its ``k`` nearest neighbours.

    Distances are planar, in degrees and sorted ascending. Fewer than ``k`` are returned only if there are not enough
    positions. ``chunk_size`` limits how many positions a task searches at once and does not affect the result.
    """
    size = max(chunk_size, k + 1)
    sort_cols = ["key", "lon", "lat"]
    positions = count_by_position(
        points.select(F.col("lon").cast("double"), F.col("lat").cast("double"))
    )
    positions = positions.withColumn("key", hilbert_key(F.col("lon"), F.col("lat")))
    positions = positions.repartitionByRange(
        get_shuffle_partitions(points.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    positions = positions.withColumn("serial", F.monotonically_increasing_id())
    local_knn = materialise(
        positions.mapInArrow(
            partial(_search_local_chunks, k=k, size=size), _LOCAL_SEARCH_SCHEMA
        )
    )

    is_boundary = F.col("reach").isNotNull()
    boundary_positions = materialise(local_knn.filter(is_boundary))
    remote_knn = _search_remote_chunks(
        materialise(_find_candidate_chunks(boundary_positions, local_knn)),
        local_knn,
        k,
        size,
    )
    k_smallest = F.slice(F.sort_array(F.flatten(F.collect_list("distances"))), 1, k)
    merged = (
        boundary_positions.select(*remote_knn.columns)
        .union(remote_knn)
        .groupBy(*_POSITION_COLUMNS)
        .agg(k_smallest.alias("distances"))
    )
    return local_knn.filter(~is_boundary).select(*merged.columns).union(merged)


def _search_local_chunks(
    batches: Iterator[pa.RecordBatch], k: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Split Hilbert-sorted positions into chunks and compute kNN distances within each chunk.

    ``reach`` is the search radius: null if the local result is final, infinite if the chunk has too few positions.
    """
    for buffered in iter_chunks(batches, 3 * size):
        for row_indices in np.array_split(
            np.arange(buffered.num_rows), -(-buffered.num_rows // size)
        ):
            chunk = buffered.slice(row_indices[0], len(row_indices))
            coords = _to_coordinate_array(chunk)
            keys = chunk["key"].to_numpy()
            distances = knn_distances(coords, coords, k + 1)
            search_radius = distances[:, -1] + _ROUNDING_TOLERANCE
            result_cols = {
                "distances": _to_list_array(distances[:, 1:]),
                "chunk": pa.repeat(chunk["serial"][0], len(row_indices)),
                "block": key_range_block_ids(keys),
                "reach": pa.array(
                    search_radius,
                    mask=is_within_key_range(*coords, search_radius, keys[0], keys[-1]),
                ),
            }
            yield from pa.table(
                {name: chunk[name] for name in _POSITION_COLUMNS} | result_cols
            ).to_batches()


def _find_candidate_chunks(
    boundary_positions: DataFrame, positions: DataFrame
) -> DataFrame:
    """Pair each boundary position with every other chunk (``host``) that may have positions in its search radius.

    Each chunk is indexed by one bounding box per block of its key range. A single box per chunk would be too
    coarse, because a chunk of GPS outliers can surround the whole city.
    """
    lon, lat = F.col("lon"), F.col("lat")
    world_bounds = Box(*map(F.lit, (-MAX_LON, -MAX_LAT, MAX_LON, MAX_LAT)))
    search_boxes = boundary_positions.withColumns(
        Box.around(lon, lat, F.col("reach")).intersection(world_bounds).columns()
    )
    query_index = RectangleIndex.build(
        search_boxes.drop("distances", "block", "reach"), "visitor"
    )
    block_boxes = positions.groupBy(F.col("chunk").alias("host"), "block").agg(
        *Box.around(lon, lat, 0).envelope()
    )
    block_index = RectangleIndex.build(materialise(block_boxes.drop("block")), "area")
    candidates = query_index.join_rectangles(block_index).select(
        "visitor.*", "area.host"
    )
    return (
        candidates.filter(F.col("host") != F.col("chunk"))
        .select(*_POSITION_COLUMNS, "host")
        .distinct()
    )


def _search_remote_chunks(
    queries: DataFrame, positions: DataFrame, k: int, size: int
) -> DataFrame:
    """Compute each query's kNN distances in its ``host`` chunk, salting queries into groups of about ``size``."""

    def search_group(query_table: pa.Table, host_table: pa.Table) -> pa.Table:
        distances = knn_distances(
            _to_coordinate_array(query_table), _to_coordinate_array(host_table), k
        )
        return query_table.select(_POSITION_COLUMNS).append_column(
            "distances", _to_list_array(distances)
        )

    salt_counts = materialise(
        queries.groupBy("host").agg(F.ceil(F.count("*") / size).alias("parties"))
    )
    with_salt_counts = partial(
        lookup_join,
        lookup=salt_counts,
        keys=["host"],
        lookup_bytes=measure_bytes(salt_counts),
    )
    salt = F.pmod(F.xxhash64("lon", "lat"), "parties")
    all_salts = F.sequence(F.lit(0), F.col("parties") - 1)
    salted_queries = with_salt_counts(queries).select(
        "host", salt.alias("party"), *_POSITION_COLUMNS
    )
    host_positions = with_salt_counts(
        positions.select(F.col("chunk").alias("host"), "lon", "lat")
    )
    host_positions = host_positions.select(
        "host", F.explode(all_salts).alias("party"), "lon", "lat"
    )
    cogrouped = salted_queries.groupBy("host", "party").cogroup(
        host_positions.groupBy("host", "party")
    )
    return cogrouped.applyInArrow(search_group, _DISTANCES_SCHEMA)


def _to_coordinate_array(positions: pa.Table) -> np.ndarray:
    return np.array([positions[axis].to_numpy() for axis in ("lon", "lat")])


def _to_list_array(distances: np.ndarray) -> pa.Array:
    is_finite = np.isfinite(distances)
    return pa.ListArray.from_arrays(
        np.append(0, is_finite.sum(axis=1).cumsum()).astype(np.int32),
        distances[is_finite],
    )
