"""Shard documents with balanced bytes, tokens and rows using vector bin packing (Panigrahy et al., 2011)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.llm.columns import (
    stashed_column_name,
    fingerprint,
    restore_input_columns,
    stash_input_columns,
    text_column,
)
from kerbheat.llm.words import word_count
from kerbheat.plans.joins import bounded_join, lookup_join, salted_join
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import get_chunk_rows
from kerbheat.plans.ranking import with_row_number

ROW_OVERHEAD_BYTES = 16

_LOAD_COLUMNS = ["bytes", "tokens", "rows"]
_GROUP_KEYS = ["text_key", "piece"]
_OUTPUT_COLUMNS = ("size", "n_tokens", "text_crc32", "shard", "slot")
_BYTES_TOLERANCE = 0.005
_LOAD_WEIGHTS = np.array([64, 16, 1])
_LARGE_GROUP_FRACTION = 1 / 64
_LANE_GROUPS = 16_384
_LANE_GROUPS_PER_SHARD = 64


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    tokens: Column | None = None,
    keep_together: int = 64,
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a shard and a slot.

    The result replaces ``text`` with ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot``.

    A row's size is the UTF-8 length of its text plus 16 bytes. Its token count is ``tokens`` if given, otherwise its
    word count. Identical texts form a group with a load vector of bytes, tokens and rows, and a shard's capacity is
    an equal share of each total. In descending order of load, each group is assigned to the shard whose residual
    capacity has the highest dot product with its load, among those whose byte capacity it would exceed by at most
    0.5%. Bytes have the highest weight in the dot product.

    The few groups larger than 1/64 of a shard are assigned first. The rest are hash-partitioned into lanes of bounded
    size, which are packed in parallel, each into its share of every shard's residual capacity. A group is split into
    ``n_shards`` pieces only if it exceeds a shard's capacity and has more than ``keep_together`` rows. Slots are
    numbered from 0 within each shard, ordered by ``doc_id``.

    Every row gets a unique slot, including duplicate rows and null ids (which sort first). Null texts form one group
    and have zero text bytes, zero tokens and checksum 0. Small inputs may leave some shards empty. Output columns
    overwrite input columns of the same name.
    """
    return restore_input_columns(
        _assign_shards_and_slots(docs, n_shards, tokens, keep_together),
        docs,
        *_OUTPUT_COLUMNS,
    )


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tokens: Column | None = None,
    keep_together: int = 64,
) -> DataFrame:
    """Like :func:`plan_shards`, but keep the texts. They are shuffled once, after all assignments are computed."""
    assignments = _assign_shards_and_slots(
        docs, n_shards, tokens, keep_together
    ).withColumn("id_hash", F.hash("doc_id"))
    keys = ["text_key", "id_hash"]
    texts = docs.select(fingerprint(text_column()), F.hash("doc_id"), "text").toDF(
        *keys, stashed_column_name(docs, "text")
    )
    skewed_keys = (
        assignments.groupBy(keys)
        .count()
        .filter(F.col("count") > get_chunk_rows(docs.sparkSession))
    )
    join_fn = DataFrame.join if skewed_keys.isEmpty() else salted_join
    return restore_input_columns(
        join_fn(assignments, texts.distinct(), keys), docs, *_OUTPUT_COLUMNS
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of :func:`shard_documents` to a new ``folder``, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def pack_bins(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each row of ``loads``, in order, to a bin and return the bin indices.

    ``residual`` holds each bin's remaining capacity. Column 0 of both arrays is bytes.
    """
    residual = residual.copy()
    bins = np.empty(len(loads), np.int32)
    free_bytes = residual[:, 0]
    free_bytes += _BYTES_TOLERANCE * free_bytes.mean()
    for i, (load, weighted_load) in enumerate(zip(loads, loads * _LOAD_WEIGHTS)):
        scores = np.where(free_bytes >= load[0], residual @ weighted_load, -np.inf)
        best_bin = scores.argmax()
        if free_bytes[best_bin] < load[0]:
            best_bin = free_bytes.argmax()
        residual[best_bin] -= load
        bins[i] = best_bin
    return bins


def _assign_shards_and_slots(
    docs: DataFrame, n_shards: int, tokens: Column | None, keep_together: int
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = F.coalesce(text_column(), F.lit("")).cast("binary")
    rows = stash_input_columns(
        docs,
        doc_id=F.col("doc_id"),
        text_key=fingerprint(text_column()),
        size=F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES,
        n_tokens=(
            word_count(text_column())
            if tokens is None
            else F.greatest(tokens.cast("long"), F.lit(0))
        ),
        text_crc32=F.crc32(text_bytes),
        origin=F.spark_partition_id(),
    )
    rows = materialise(rows.drop(stashed_column_name(docs, "text")))
    capacity = (
        np.array([max(total or 0, 1) for total in _aggregate_loads(rows).first()])
        / n_shards
    )
    load_fraction = F.greatest(
        *(F.col(name) / float(limit) for name, limit in zip(_LOAD_COLUMNS, capacity))
    )
    rows = _split_oversized_groups(
        rows, (load_fraction > 1) & (F.col("rows") > keep_together), n_shards
    )
    groups = materialise(
        _aggregate_loads(rows, *_GROUP_KEYS).withColumn(
            "large", load_fraction > _LARGE_GROUP_FRACTION
        )
    )

    residual = np.ones((n_shards, len(_LOAD_COLUMNS)))
    large_groups = materialise(
        _pack_lanes(groups.filter("large"), 1, capacity, residual)
    )
    for shard, *load in large_groups.groupBy("shard").sum(*_LOAD_COLUMNS).collect():
        residual[shard] -= load / capacity
    small_groups = groups.filter(~F.col("large"))
    n_lanes = (
        math.ceil(
            small_groups.count() / max(_LANE_GROUPS, _LANE_GROUPS_PER_SHARD * n_shards)
        )
        or 1
    )
    assignments = large_groups.unionByName(
        _pack_lanes(small_groups, n_lanes, capacity, residual)
    ).select(*_GROUP_KEYS, "shard")

    numbered_df = with_row_number(
        salted_join(rows, assignments, _GROUP_KEYS),
        ["shard", "doc_id", "text_key", "origin"],
        "place",
    )
    shard_offsets = numbered_df.groupBy("shard").agg(F.min("place").alias("first"))
    return bounded_join(numbered_df, shard_offsets, ["shard"], n_shards).withColumn(
        "slot", F.col("place") - F.col("first")
    )


def _aggregate_loads(rows: DataFrame, *keys: str) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.sum("size"), F.sum("n_tokens"), F.count("*"))
        .toDF(*keys, *_LOAD_COLUMNS)
    )


def _split_oversized_groups(
    rows: DataFrame, is_oversized: Column, n_shards: int
) -> DataFrame:
    """Add a ``piece`` column, assigned round-robin within oversized groups and 0 for all other groups."""
    oversized_keys = materialise(
        _aggregate_loads(rows, "text_key").filter(is_oversized).select("text_key")
    )
    unsplit_df = rows.withColumn("piece", F.lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return unsplit_df
    numbered_df = with_row_number(
        lookup_join(rows, oversized_keys, ["text_key"]),
        ["text_key", "doc_id", "origin"],
        "place",
    )
    split_df = numbered_df.withColumn("piece", F.col("place") % n_shards).drop("place")
    return lookup_join(
        unsplit_df, oversized_keys, ["text_key"], "left_anti"
    ).unionByName(split_df)


def _pack_lanes(
    groups: DataFrame, n_lanes: int, capacity: np.ndarray, residual: np.ndarray
) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        # Permute the shards per lane so that tie-breaking doesn't favour the same shards in every lane.
        shards = (
            np.random.default_rng(lane["lane"][0].as_py())
            .permutation(len(residual))
            .astype(np.int32)
        )
        lane = lane.select([*_GROUP_KEYS, *_LOAD_COLUMNS]).sort_by(
            [(name, "descending") for name in (*_LOAD_COLUMNS, *_GROUP_KEYS)]
        )
        loads = (
            np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS])
            / capacity
        )
        order = np.argsort(-loads.sum(axis=1), kind="stable")
        lane_capacity = (
            loads.sum(axis=0) / len(shards)
            + (residual[shards] - residual.mean(axis=0)) / n_lanes
        )
        return lane.take(order).append_column(
            "shard", pa.array(shards[pack_bins(loads[order], lane_capacity)])
        )

    by_lane = groups.withColumn(
        "lane", F.pmod(F.xxhash64(*_GROUP_KEYS), F.lit(n_lanes))
    ).groupBy("lane")
    return by_lane.applyInArrow(
        pack_lane,
        "text_key binary, piece long, bytes long, tokens long, rows long, shard int",
    )
