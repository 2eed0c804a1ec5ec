"""Connected components for graphs of any size and diameter."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.arrays import union_sets
from kerbheat.plans.joins import lookup_join
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import get_chunk_rows, iter_chunks, get_shuffle_partitions

# Multiplying by an odd constant is a bijection on 64-bit integers, giving a collision-free pseudorandom order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two integer columns of ``edges`` with its ``component``, the lowest reachable node.

    Each task first contracts its local edges to one edge per node. Only nodes seen by multiple tasks can still
    connect components, so the much smaller graph of these boundary edges is solved recursively until it fits in
    one chunk. Each iteration ends with a checkpoint.
    """
    contracted = materialise(_contract_edges(edges, scrambled=True))
    edge_count = contracted.count()
    chunk_rows = get_chunk_rows(edges.sparkSession)
    if edge_count <= chunk_rows:
        return materialise(_contract_edges(contracted.coalesce(1), scrambled=False))
    labels = materialise(
        contracted.groupBy("node").agg(F.min("component").alias("part"))
    )
    boundary_edges = (
        contracted.join(labels, "node")
        .select("part", "component")
        .filter(F.col("part") != F.col("component"))
    )
    num_partitions = min(
        2 * (edge_count - labels.count()) // chunk_rows + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    merged = connected_components(
        _partition_edges_by_node(boundary_edges, num_partitions)
    ).toDF("part", "whole")
    labels = lookup_join(labels, merged, ["part"], "left").withColumn(
        "whole", F.coalesce("whole", "part")
    )
    min_nodes = labels.groupBy("whole").agg(F.min("node").alias("component"))
    return materialise(
        lookup_join(labels, min_nodes, ["whole"]).select("node", "component")
    )


def _partition_edges_by_node(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition and sort edges, in both directions, to co-locate each node's edges. Hub nodes are split."""
    left, right = edges.columns
    symmetric_edges = edges.select(
        F.stack(F.lit(2), left, right, right, left).alias("node", "neighbour")
    ).distinct()
    return symmetric_edges.repartitionByRange(
        num_partitions, "node", "neighbour"
    ).sortWithinPartitions("node")


def _contract_edges(edges: DataFrame, scrambled: bool) -> DataFrame:
    """Map each node in a chunk of edges to the lowest node of its component within that chunk.

    If ``scrambled``, use the lowest node in hash order instead. This removes a constant fraction of the nodes per
    iteration for any graph, even a sorted path (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    contract_chunks = partial(
        _contract_edge_chunks,
        size=get_chunk_rows(edges.sparkSession),
        scrambled=scrambled,
    )
    typed_edges = edges.toDF("left", "right").select(
        F.col("left").cast("long"), F.col("right").cast("long")
    )
    return typed_edges.mapInArrow(contract_chunks, "node bigint, component bigint")


def _contract_edge_chunks(
    batches: Iterator[pa.RecordBatch], size: int, scrambled: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size):
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in chunk.columns]),
            return_inverse=True,
        )
        if scrambled:
            order = np.argsort(nodes.view(np.uint64) * _HASH_MULTIPLIER)
            nodes = nodes[order]
            endpoints = np.argsort(order)[endpoints]
        roots = union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
