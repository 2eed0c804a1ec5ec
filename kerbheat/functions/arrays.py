"""NumPy helpers that run on bounded batches of rows inside Spark tasks."""

from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 128
_KNN_LEAF_SIZE = 12
_PAIR_BATCH_SIZE = 8192


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets linked by each ``(left, right)`` pair, using vectorized union-find.

    Both ``roots`` and the result map each element to the smallest element of its set.
    """
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def points_in_boxes(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, leaf: int = _LEAF_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Match points to the closed boxes ``low..high`` in any number of dimensions by recursively bisecting the points.

    Yields batches of box indices, ascending point indices and a boolean box-by-point containment mask. Boxes
    that contain an entire group of points share a single mask row and are pruned from further splits, so only
    points near a box's boundary are tested individually. Each match is yielded once.
    """
    stack = [(np.arange(len(low)), np.arange(len(points)))]
    while stack:
        box_ids, point_ids = stack.pop()
        group = points[point_ids]
        lows = low[box_ids]
        highs = high[box_ids]
        group_min = group.min(axis=0)
        group_max = group.max(axis=0)
        full_overlap = ((lows <= group_min) & (highs >= group_max)).all(axis=1)
        partial_overlap = ((lows <= group_max) & (highs >= group_min)).all(
            axis=1
        ) & ~full_overlap
        if full_overlap.any():
            yield box_ids[full_overlap], point_ids, np.ones((1, len(point_ids)), bool)
        if not partial_overlap.any():
            continue
        box_ids, lows, highs = (
            box_ids[partial_overlap],
            lows[partial_overlap],
            highs[partial_overlap],
        )
        crossing_counts = ((lows > group_min) | (highs < group_max)).sum(axis=0)
        if len(point_ids) > leaf:
            halves = np.array_split(
                point_ids[np.argsort(group[:, crossing_counts.argmax()])], 2
            )
            stack += [(box_ids, np.sort(half)) for half in halves]
        else:
            contains = np.ones((len(box_ids), len(point_ids)), bool)
            for axis in np.flatnonzero(crossing_counts):
                values = group[:, axis].copy()
                contains &= (lows[:, axis, None] <= values) & (
                    highs[:, axis, None] >= values
                )
            matched = contains.any(axis=1)
            yield box_ids[matched], point_ids, contains[matched]


def knn_distances(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return one row per query with the distances to its ``k`` nearest ``points``, ascending and padded with inf.

    Both inputs have one row per axis. Each query searches its own k-d tree leaf first, then visits only nodes
    closer than its current k-th distance. Points with NaN coordinates never match.
    """
    leaves, splits, bounds = _build_kd_tree(points, max(_KNN_LEAF_SIZE, 2 * k))
    all_query_ids = np.arange(queries.shape[1])
    query_leaf = np.zeros(queries.shape[1], np.int64)
    for axis, split_value in splits:
        query_leaf = 2 * query_leaf + (
            queries[axis[query_leaf], all_query_ids] >= split_value[query_leaf]
        )

    def squared_distances(query_ids: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        return sum(
            (query_coords[query_ids, None] - leaf_coords[leaf]) ** 2
            for query_coords, leaf_coords in zip(queries, leaves)
        )

    best_sq_dists = np.fmin(
        np.sort(squared_distances(all_query_ids, query_leaf))[:, :k], np.inf
    )
    stack = [(0, all_query_ids, np.zeros_like(query_leaf))]
    while stack:
        level, query_ids, node_ids = stack.pop()
        if len(query_ids) > _PAIR_BATCH_SIZE:
            stack += zip(
                (level, level),
                np.array_split(query_ids, 2),
                np.array_split(node_ids, 2),
            )
        elif level < len(bounds):
            query_ids, node_ids = (
                query_ids.repeat(2),
                np.column_stack([2 * node_ids, 2 * node_ids + 1]).ravel(),
            )
            coords, (low, high) = queries.take(query_ids, axis=1), bounds[level].take(
                node_ids, axis=2
            )
            in_range = np.flatnonzero(
                ((coords - coords.clip(low, high)) ** 2).sum(axis=0)
                < best_sq_dists[query_ids, -1]
            )
            stack.append((level + 1, query_ids[in_range], node_ids[in_range]))
        else:
            unvisited = node_ids != query_leaf[query_ids]
            _merge_k_smallest(
                best_sq_dists,
                query_ids[unvisited],
                squared_distances(query_ids[unvisited], node_ids[unvisited]),
            )
    return np.sqrt(best_sq_dists)


def _build_kd_tree(
    points: np.ndarray, leaf: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], list[np.ndarray]]:
    """Build a balanced k-d tree with equal-sized leaves of at least ``leaf`` slots, padded with NaN.

    Returns the leaves, each level's split axes and values, and each level's child bounding boxes.
    """
    num_dims, num_points = points.shape
    depth = max(num_points // leaf, 1).bit_length() - 1
    padding = max(-num_points % (1 << depth), leaf - num_points)
    nodes = np.pad(points, ((0, 0), (0, padding)), constant_values=np.nan)[:, None]
    splits = []
    bounds = []
    while True:
        low = np.fmin.reduce(nodes, axis=2)
        high = np.fmax.reduce(nodes, axis=2)
        bounds.append(np.array([low, high]))
        if len(splits) == depth:
            return nodes, splits, bounds[1:]
        axis = (high - low).argmax(axis=0)
        node_ids = np.arange(nodes.shape[1])
        child_size = nodes.shape[2] // 2
        order = (
            np.argpartition(nodes[axis, node_ids], child_size)
            + 2 * child_size * node_ids[:, None]
        )
        nodes = nodes.reshape(num_dims, -1).take(order.reshape(-1, child_size), axis=1)
        splits.append((axis, nodes[axis, 2 * node_ids + 1, 0]))


def _merge_k_smallest(
    best: np.ndarray, rows: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge each ``candidates[i]`` into the sorted row ``best[rows[i]]`` in place, keeping the k smallest values."""
    k = best.shape[1]
    row_idx, col_idx = np.nonzero(candidates < best[rows, -1:])
    rows = rows[row_idx]
    values = candidates[row_idx, col_idx]
    values = values[np.lexsort((values, rows))]
    rows, counts = np.unique(rows, return_counts=True)
    k_smallest = values.take(
        (counts.cumsum() - counts)[:, None] + np.arange(k), mode="clip"
    )
    k_smallest[np.arange(k) >= counts[:, None]] = np.inf
    best[rows] = np.sort(np.hstack([best[rows], k_smallest]))[:, :k]
