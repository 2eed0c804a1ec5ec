"""Exact Jaccard self-join on word n-grams, computed as a blocked product of the incidence matrix and its transpose.

The matrix has one row per distinct text and one column per n-gram. It is first partitioned into column blocks,
where single-entry columns are dropped, since they contribute to no overlap, and identical columns are merged into
one weighted column. The much smaller result is partitioned into row blocks. Two size-based filters prune the
candidate pairs (Bayardo, Ma and Srikant, 2007): a row must share most of its n-grams with other rows (overlap
bound), and two similar rows must share one of their rarest n-grams (prefix filter). Multiplying two blocks gives
their overlaps, and each task emits only the node degrees and a spanning forest of the similarity graph.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.functions.arrays import union_sets
from kerbheat.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    slice_by_cost,
    limit_arrow_batch_size,
    flatten_text_bytes,
    slice_texts,
)
from kerbheat.llm.columns import (
    fingerprint,
    restore_input_columns,
    stash_input_columns,
    text_column,
    uniform,
)
from kerbheat.llm.words import NOT_SPACE, split_words
from kerbheat.operators.components import connected_components
from kerbheat.plans.joins import lookup_join, measure_bytes, salted_join, with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import get_shuffle_partitions

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SAMPLES_PER_BLOCK = 64
_MAX_COMMON_GRAMS = 1 << 21
_COMMON_GRAM_BUCKET = -1
_MAX_TASKS = 1 << 17
_EXPECTED_COLLISIONS = 1 << 17
_LONG_ROW_ID_BYTES = 8
# Memory cost of one row-block cell in column-block entries, given that row blocks are processed in pairs.
_ENTRIES_PER_CELL = 4
# Above this many full blocks in one bucket, a second pass is cheaper than multiplying all block pairs.
_SKEWED_BUCKET_BLOCKS = 32
_MAX_CHUNK_CELLS = 1 << 21
_DENSITY_THRESHOLD = 1 / 256

_ENTRY_SCHEMA = "row long, column long, frequency long, home long, weight long"


class _BlockSize(NamedTuple):
    """Block size limits: ``entries`` per column block and maximum ``rows`` per row block."""

    entries: int
    rows: int

    def blocks_for(self, rows: Column, cells: Column) -> Column:
        """Return the number of blocks needed to hold ``rows`` rows with ``cells`` cells in total."""
        return F.ceil(
            F.greatest(rows / self.rows, cells * _ENTRIES_PER_CELL / self.entries)
        )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_entries: int = 1 << 21,
    block_rows: int = 1024,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` to ``docs`` (doc_id, text).

    Each text is represented by its set of ``shingle_words``-word shingles; a shorter text forms a single shingle.
    Texts are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. Two rows are
    linked if their Jaccard similarity is at least ``threshold``, evaluated in exact arithmetic.
    ``n_links`` is the number of other rows a row is linked to, and ``component_id`` is the smallest ``doc_id`` in
    its connected component. There are no false negatives, and the block sizes do not affect the result.

    Null texts and texts without words have an empty set and no links. Duplicate rows are linked to each other. Null
    ids sort last, so ``component_id`` is null only if every id in the component is null. Result columns replace
    input columns of the same name.
    """
    block_size = _BlockSize(block_entries, block_rows)
    clusters = materialise(
        _cluster_texts(docs, shingle_words, threshold, block_size, count_links=True)
    )
    rows = stash_input_columns(
        docs, text_key=fingerprint(text_column()), doc_id=F.col("doc_id")
    )
    rows = salted_join(
        rows,
        clusters,
        ["text_key"],
        counts=clusters.withColumnRenamed("copies", "count"),
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return restore_input_columns(
        rows.withColumn("component_id", component_id),
        docs,
        "n_shingles",
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_entries: int = 1 << 21,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each cluster of :func:`cluster_near_duplicates`.

    Rows without words are singleton clusters, so all of them are kept. Clusters are exact, but because link counts
    are not needed, most pairs within a very large cluster are never compared.
    """
    clusters = _cluster_texts(
        docs,
        shingle_words,
        threshold,
        _BlockSize(block_entries, block_rows),
        count_links=False,
    )
    linked = clusters.filter(F.col("n_links") > 0).select(
        "text_key", "leads", "first_id"
    )
    rows = stash_input_columns(
        docs, text_key=fingerprint(text_column()), doc_id=F.col("doc_id")
    )
    rows = lookup_join(rows, linked, ["text_key"], "left")
    representatives = rows.filter(
        F.col("leads") & F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    row_hash = F.xxhash64(F.struct(rows.columns).cast("string"))
    row_number = F.row_number().over(Window.partitionBy("text_key").orderBy(row_hash))
    representatives = (
        representatives.withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
        .drop("turn")
    )
    return restore_input_columns(
        rows.filter(F.col("leads").isNull()).unionByName(representatives), docs
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the number of hashes per text."""
    terms, codes, bounds = split_words(texts, NOT_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_pylist()), np.uint64, len(terms)
    )[codes]
    lengths = np.diff(bounds)
    # Zero-pad each text to complete the single shingle of a short text and keep shingles from spanning texts.
    word_hashes = np.insert(word_hashes, np.repeat(bounds[1:], shingle_words), 0)
    hashes = np.zeros(len(word_hashes) - shingle_words, np.uint64)
    for position in range(shingle_words):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[position : position + len(hashes)]
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    hashes = hashes[
        concat_ranges(bounds[:-1] + shingle_words * np.arange(len(texts)), counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], np.diff(lengths_to_offsets(is_distinct)[offsets])


def _cluster_texts(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_size: _BlockSize,
    count_links: bool,
) -> DataFrame:
    """Return one row per distinct text with its copy, shingle and link counts and its cluster's ``first_id``.

    ``leads`` flags the cluster's representative. Without ``count_links``, ``n_links`` is not an exact count: a
    positive value only indicates that the text has links.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    keyed_docs = docs.select(
        fingerprint(text_column()).alias("text_key"),
        "doc_id",
        text_column().alias("text"),
    )
    width = _choose_row_id_width(docs.count())
    with limit_arrow_batch_size(docs.sparkSession):
        texts = _deduplicate_texts(
            keyed_docs,
            shingle_words,
            min(1.0, _SAMPLES_PER_BLOCK / block_size.entries),
            width,
        )
        entries = _build_shared_entries(
            keyed_docs, texts, shingle_words, block_size.entries, width
        )
        candidates = materialise(_select_candidate_rows(entries, texts, ratio))
    components = _find_components(candidates, ratio, block_size, count_links)

    members = materialise(texts.drop("sample").join(components, "row", "left"))
    min_member = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias(
        "first"
    )
    representatives = (
        members.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(min_member)
    )
    members = members.withColumn("component", F.coalesce("component", "row"))
    link_count = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return salted_join(members, representatives, ["component"], "left").select(
        "text_key",
        "copies",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, link_count).otherwise(0).alias("n_links"),
        F.coalesce("first.doc_id", "doc_id").alias("first_id"),
        (F.coalesce("first.text_key", "text_key") == F.col("text_key")).alias("leads"),
    )


def _deduplicate_texts(
    keyed_docs: DataFrame, shingle_words: int, sample_fraction: float, width: int
) -> DataFrame:
    """Return each distinct text's ``row`` id, ``size``, ``copies`` and smallest id, plus its ``sample`` if sampled.

    When short row ids collide, the first text keeps the id. The others get long ids prefixed with their collision rank.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        sizes = [
            hash_shingles(texts[chunk], shingle_words)[1]
            for chunk in slice_texts(texts)
        ]
        return pa.array(np.concatenate(sizes))

    size = F.arrow_udf(count_shingles, "long")("text").alias("size")
    sample = F.when(uniform("text_key") < sample_fraction, F.col("text")).alias(
        "sample"
    )
    texts = keyed_docs.select("text_key", "doc_id", size, sample).groupBy(
        "text_key", "size", "sample"
    )
    texts = texts.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    texts = texts.withColumn("row", _short_row_number(width))
    collision_rank = (
        F.row_number().over(Window.partitionBy("row").orderBy("text_key")).cast("long")
        - 1
    )
    return materialise(
        texts.withColumn("row", F.shiftleft(collision_rank, 8 * width) + F.col("row"))
    )


def _choose_row_id_width(texts: int) -> int:
    """Return the smallest short row id width, in bytes, that keeps collisions rare. Every shuffled entry has an id."""
    valid_widths = (
        width
        for width in range(4, _LONG_ROW_ID_BYTES)
        if math.comb(texts, 2) <= _EXPECTED_COLLISIONS * 256**width
    )
    return next(valid_widths, _LONG_ROW_ID_BYTES - 1)


def _short_row_number(width: int) -> Column:
    """Derive the short row id by hashing ``text_key``, so no join is needed to look it up."""
    return F.shiftrightunsigned(
        F.xxhash64("text_key"), 8 * (_LONG_ROW_ID_BYTES - width)
    )


def _build_shared_entries(
    keyed_docs: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    block_entries: int,
    width: int,
) -> DataFrame:
    """Build the matrix entries, dropping single-entry columns and merging identical columns.

    N-grams common enough to skew their column block bypass this step and remain separate columns. They are
    estimated from the sample, which affects only load balancing and not the result.
    """

    def hash_sampled_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["sample"]):
                yield pa.record_batch(
                    {
                        "gram": hash_shingles(batch["sample"][chunk], shingle_words)[
                            0
                        ].view(np.int64)
                    }
                )

    counts = (
        texts.select("sample")
        .dropna()
        .mapInArrow(hash_sampled_texts, "gram long")
        .groupBy("gram")
        .count()
    )
    counts = counts.filter(F.col("count") > _SAMPLES_PER_BLOCK // 2).orderBy(
        F.desc("count"), "gram"
    )
    common = np.sort(
        counts.limit(_MAX_COMMON_GRAMS).toArrow()["gram"].to_numpy().view(np.uint64)
    )
    total_entries = texts.agg(F.sum("size")).first()[0] or 0
    blocks = max(
        math.ceil(total_entries / block_entries),
        get_shuffle_partitions(keyed_docs.sparkSession),
    )

    long_ids = texts.filter(F.col("row") != _short_row_number(width)).select(
        "text_key", "row"
    )
    docs_with_ids = lookup_join(keyed_docs, long_ids, ["text_key"], "left")
    docs_with_ids = docs_with_ids.select(
        F.coalesce("row", _short_row_number(width)).alias("row"), "text"
    )
    partition_fn = partial(
        _partition_by_column,
        shingle_words=shingle_words,
        blocks=blocks,
        common=common,
        width=width,
    )
    pieces = docs_with_ids.mapInArrow(
        partition_fn, "block int, width int, grams binary, rows binary"
    )
    by_block = pieces.repartitionById(min(blocks, _MAX_TASKS), "block").groupBy("block")
    return by_block.applyInArrow(
        lambda block: _merge_duplicate_columns(block, common), _ENTRY_SCHEMA
    )


def _partition_by_column(
    batches: Iterator[pa.RecordBatch],
    shingle_words: int,
    blocks: int,
    common: np.ndarray,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of each chunk of rows, packed by column block. Rows are deduplicated within a task."""
    seen = set()
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            index_by_row = {
                row: index
                for index, row in enumerate(batch["row"][chunk].to_pylist())
                if row not in seen
            }
            seen.update(index_by_row)
            long_id_rows = {
                row: index_by_row.pop(row)
                for row in list(index_by_row)
                if row >= 256**width
            }
            for group, id_width in (
                (index_by_row, width),
                (long_id_rows, _LONG_ROW_ID_BYTES),
            ):
                if group:
                    grams, sizes = hash_shingles(
                        batch["text"][chunk].take(list(group.values())), shingle_words
                    )
                    yield _pack_entries(
                        grams,
                        np.repeat(np.fromiter(group, "<u8"), sizes),
                        id_width,
                        blocks,
                        common,
                    )


def _pack_entries(
    grams: np.ndarray, rows: np.ndarray, width: int, blocks: int, common: np.ndarray
) -> pa.RecordBatch:
    """Pack the entries into one record per non-empty block, encoding each row id in ``width`` bytes."""
    salted_keys = np.where(_isin_sorted(grams, common), splitmix64(grams + rows), grams)
    block_ids = (salted_keys % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
    order = np.argsort(block_ids, kind="stable")
    block_ids = block_ids[order]
    bounds = np.append(np.flatnonzero(run_start_mask(block_ids)), len(block_ids))
    low_bytes = (
        rows[order].view(np.uint8).reshape(-1, _LONG_ROW_ID_BYTES)[:, :width].ravel()
    )
    return pa.record_batch(
        {
            "block": block_ids[bounds[:-1]].astype(np.int32),
            "width": np.full(len(bounds) - 1, width, np.int32),
            "grams": to_binary_array(grams[order], bounds).cast(pa.binary()),
            "rows": to_binary_array(low_bytes, bounds * width).cast(pa.binary()),
        }
    )


def _unpack_entries(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the n-gram hashes and row ids of all entries packed in ``pieces``."""
    pieces = pieces.sort_by("width")
    grams, gram_bounds = flatten_text_bytes(pieces["grams"].combine_chunks())
    low_bytes, bounds = flatten_text_bytes(pieces["rows"].combine_chunks())
    grams = grams.view(np.uint64)
    entry_bounds = gram_bounds // 8
    widths = pieces["width"].to_numpy()
    rows = np.zeros((len(grams), _LONG_ROW_ID_BYTES), np.uint8)
    for width in np.unique(widths):
        start, end = np.searchsorted(widths, [width, width + 1])
        entry_slice = slice(entry_bounds[start], entry_bounds[end])
        rows[entry_slice, :width] = low_bytes[bounds[start] : bounds[end]].reshape(
            -1, width
        )
    return grams, rows.view("<u8").ravel()


def _merge_duplicate_columns(block: pa.Table, common: np.ndarray) -> pa.Table:
    """Merge a block's identical columns into weighted columns and drop single-entry columns.

    A merged column's id is a hash of its rows, so it is consistent across blocks. Its bucket key (``home``) is its
    first row id.
    """
    grams, rows = _unpack_entries(block)
    order = np.argsort(grams)
    sorted_grams = grams[order]
    is_common = _isin_sorted(sorted_grams, common)
    is_duplicate = ~run_start_mask(sorted_grams)
    order = order[is_duplicate | np.roll(is_duplicate, -1) | is_common]
    order = order[np.lexsort((rows[order], grams[order]))]
    order = order[run_start_mask(grams[order], rows[order])]
    grams, rows = grams[order], rows[order]

    starts = np.flatnonzero(run_start_mask(grams))
    counts, is_common = np.diff(starts, append=len(grams)), _isin_sorted(
        grams[starts], common
    )
    column_ids = np.where(
        is_common,
        grams[starts],
        np.add.reduceat(splitmix64(rows + _HASH_MULTIPLIER), starts),
    )
    column_ids, unique_idx, weights = np.unique(
        column_ids.view(np.int64), return_index=True, return_counts=True
    )
    starts, counts, is_common, rows = (
        starts[unique_idx],
        counts[unique_idx],
        is_common[unique_idx],
        rows.view(np.int64),
    )
    columns = {
        "column": column_ids,
        "frequency": np.where(is_common, np.iinfo(np.int64).max, counts),
        "home": np.where(is_common, _COMMON_GRAM_BUCKET, rows[starts]),
        "weight": weights,
    }
    counts = np.where(is_common | (counts > 1), counts, 0)
    columns = {name: np.repeat(values, counts) for name, values in columns.items()}
    return pa.table({"row": rows[concat_ranges(starts, counts)], **columns})


def _isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.searchsorted(ascending[:-1], values)] == values


def _select_candidate_rows(
    entries: DataFrame, texts: DataFrame, ratio: Fraction
) -> DataFrame:
    """Apply the prefix filter and return the candidate rows with the buckets (``homes``) of their rarest columns.

    A link requires an overlap of at least ``ratio`` times the row's size. The rarest column shared by two linked
    rows, together with the more frequent columns, therefore reaches that weight in both rows, so both are assigned
    to its bucket.
    """
    cells = entries.repartition("row").groupBy("row", "frequency", "column", "home")
    cells = cells.agg(F.sum("weight").alias("weight")).join(
        texts.select("row", "size", "copies"), "row"
    )
    in_prefix = _reaches_min_overlap(ratio, F.desc("frequency"), "column")
    rows = cells.withColumn("home", F.when(in_prefix, F.col("home"))).groupBy(
        "row", "size", "copies"
    )
    buckets = F.collect_set("home")
    cells = F.collect_list(F.struct("column", "weight"))
    return rows.agg(
        F.sort_array(buckets).alias("homes"), F.sort_array(cells).alias("cells")
    ).filter(F.size("homes") > 0)


def _reaches_min_overlap(ratio: Fraction, *order_by: Column | str) -> Column:
    """Check whether a row's running ``weight``, ordered by ``order_by``, reaches the minimum overlap for a link."""
    running_weight = F.sum("weight").over(Window.partitionBy("row").orderBy(*order_by))
    return running_weight * ratio.denominator >= F.col("size") * ratio.numerator


def _find_components(
    rows: DataFrame, ratio: Fraction, block_size: _BlockSize, count_links: bool
) -> DataFrame:
    """Return the connected ``component`` and the number of ``links`` of each linked row.

    Texts that differ only in n-grams unique to them, such as one page with different timestamps, have identical rows
    at this point. They are deduplicated, so only one row per group enters the product, however large the group is.
    """
    distinct_rows = rows.groupBy("size", "homes", "cells").agg(
        F.min("row").alias("row"), F.sum("copies").alias("copies")
    )
    distinct_rows = materialise(distinct_rows)
    edges = _find_edges(distinct_rows, ratio, block_size, count_links)
    components = connected_components(edges.select("row", "root")).toDF(
        "row", "component"
    )
    external_links = (
        edges.groupBy("row").agg(F.sum("links").alias("links")).join(components, "row")
    )

    group_key = F.struct(
        F.xxhash64("size", "cells"), F.xxhash64("cells", "size")
    ).alias("kind")
    overlap = F.aggregate(
        "cells.weight", F.lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    linked_within_group = overlap * (
        ratio.numerator + ratio.denominator
    ) >= 2 * ratio.numerator * F.col("size")
    linked = distinct_rows.join(external_links, "row", "left").filter(
        linked_within_group | F.col("links").isNotNull()
    )
    group_copies = F.when(linked_within_group, F.col("copies")).alias("twins")
    linked = linked.select(
        group_key,
        F.coalesce("component", "row").alias("component"),
        "links",
        group_copies,
    )
    total_links = F.zeroifnull("links") + F.zeroifnull(F.col("twins") - F.col("copies"))
    members = salted_join(rows.select(group_key, "row", "copies"), linked, ["kind"])
    return members.select("row", "component", total_links.alias("links"))


def _find_edges(
    rows: DataFrame, ratio: Fraction, block_size: _BlockSize, count_links: bool
) -> DataFrame:
    """Find the edges of the similarity graph by multiplying all block pairs within each bucket.

    Without ``count_links``, each block of a skewed bucket is compared only with itself and its neighbours in a ring.
    That connects nearly all of a large cluster, and a second pass searches only for edges between components.
    """
    block, blocks = F.col("block"), F.col("blocks")
    bucketed = rows.withColumn("home", F.explode("homes"))
    buckets = materialise(_count_bucket_blocks(bucketed, block_size))
    bucketed = lookup_join(
        bucketed, buckets, ["home"], lookup_bytes=measure_bytes(buckets)
    )
    bucketed = bucketed.withColumn("block", F.pmod(F.xxhash64("row"), blocks))
    all_blocks = F.sequence(F.lit(0), blocks - 1)
    if count_links or buckets.filter("crowded").isEmpty():
        return _multiply_blocks(bucketed, all_blocks, ratio)

    ring_blocks = F.array(*(F.pmod(block + step, blocks) for step in (-1, 0, 1)))
    # Keep an edge in every bucket that finds it, since its rows may not be compared in their lowest shared bucket.
    bucketed = bucketed.withColumn("homes", F.array("home"))
    edges = _multiply_blocks(
        bucketed, F.when(F.col("crowded"), ring_blocks).otherwise(all_blocks), ratio
    )
    components = connected_components(edges.select("row", "root")).toDF("row", "part")
    skewed_rows = rows.join(
        bucketed.filter("crowded").select("row"), "row", "left_semi"
    ).join(components, "row", "left")
    skewed_rows = materialise(skewed_rows.withColumn("part", F.coalesce("part", "row")))
    return edges.union(_find_cross_component_edges(skewed_rows, ratio, block_size))


def _count_bucket_blocks(bucketed: DataFrame, block_size: _BlockSize) -> DataFrame:
    """Return the number of ``blocks`` and a skew flag (``crowded``) for each bucket with more than one row.

    For load balancing, a bucket with a large fraction of all rows is split into more blocks than memory requires,
    so that its block pairs occupy the same fraction of the tasks.
    """
    stats = bucketed.groupBy("home").agg(
        F.count("*").alias("rows"), F.sum(F.size("cells")).alias("cells")
    )
    stats = stats.filter(F.col("rows") > 1)
    blocks_for_memory = block_size.blocks_for(F.col("rows"), F.col("cells"))
    blocks_for_balance = F.floor(
        F.sqrt(
            2
            * get_shuffle_partitions(bucketed.sparkSession)
            * F.col("rows")
            / F.col("total")
        )
    )
    blocks = F.least(F.greatest(blocks_for_memory, blocks_for_balance), "rows").alias(
        "blocks"
    )
    stats = with_summary(stats, stats.agg(F.sum("rows").alias("total")))
    return stats.select(
        "home", blocks, (blocks_for_memory > _SKEWED_BUCKET_BLOCKS).alias("crowded")
    )


def _find_cross_component_edges(
    rows: DataFrame, ratio: Fraction, block_size: _BlockSize
) -> DataFrame:
    """Find every edge between ``rows`` in different components (``part``). Edges may be found more than once.

    In each component's bucket, external rows (``guest_blocks``) are compared with each other and with the component's
    members (``host_blocks``). Members are already connected, so they are not compared with each other.
    """
    is_external = F.col("part") != F.col("home")
    external_blocks = F.col("guest_blocks")
    member_blocks = F.col("host_blocks")
    bucketed = materialise(
        rows.drop("homes").join(_find_candidate_components(rows, ratio), "row")
    )

    def count_blocks(condition: Column) -> Column:
        return block_size.blocks_for(
            F.count_if(condition), F.sum(F.when(condition, F.size("cells")))
        )

    buckets = bucketed.groupBy("home").agg(
        count_blocks(is_external).alias("guest_blocks"),
        count_blocks(~is_external).alias("host_blocks"),
    )
    bucketed = lookup_join(bucketed, buckets.filter(external_blocks > 0), ["home"])
    row_hash = F.xxhash64("row")
    block = F.when(is_external, F.pmod(row_hash, external_blocks)).otherwise(
        external_blocks + F.pmod(row_hash, member_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), external_blocks + F.when(is_external, member_blocks).otherwise(0) - 1
    )
    return _multiply_blocks(
        bucketed.withColumns({"block": block, "homes": F.array("home")}),
        paired_blocks,
        ratio,
    )


def _find_candidate_components(rows: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the component buckets (``home``) in which each ``row`` may have an edge.

    Each column is owned by the largest component that contains it. The prefix filter of
    :func:`_select_candidate_rows` holds for any column order, including descending owner size. Two clusters that
    share only a passage are therefore never compared.
    """
    cells = lookup_join(rows, rows.groupBy("part").count(), ["part"])
    cells = cells.select(
        "row", "size", F.struct("count", "part").alias("holder"), F.inline("cells")
    )
    owners = cells.groupBy("column").agg(F.max("holder").alias("owner"))
    by_owner = lookup_join(cells.drop("holder"), owners, ["column"]).groupBy(
        "row", "size", "owner"
    )
    bucket = F.when(
        _reaches_min_overlap(ratio, F.desc("owner")), F.col("owner.part")
    ).alias("home")
    return by_owner.agg(F.sum("weight").alias("weight")).select("row", bucket).dropna()


def _multiply_blocks(
    bucketed: DataFrame, paired_blocks: Column, ratio: Fraction
) -> DataFrame:
    """Replicate each block for its ``paired_blocks`` in the bucket and compare each pair. Pairing must be symmetric."""
    num_tasks = get_shuffle_partitions(bucketed.sparkSession)
    left = F.col("left")
    right = F.col("right")
    replicated = bucketed.select(
        "home",
        "block",
        "row",
        "size",
        "copies",
        "homes",
        "cells",
        F.explode(paired_blocks).alias("to"),
    )
    replicated = replicated.withColumns(
        {"left": F.least("block", "to"), "right": F.greatest("block", "to")}
    ).drop("to")
    task_id = F.pmod(
        F.hash("home") + F.shiftright(right * (right + 1), 1) + left, F.lit(num_tasks)
    ).cast("int")
    pairs = (
        replicated.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "home", "left", "right")
    )
    return materialise(
        pairs.applyInArrow(
            lambda pair: _compare_block_pair(pair, ratio),
            "row long, root long, links long",
        )
    )


class _SparseMatrix(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _compare_block_pair(pair: pa.Table, ratio: Fraction) -> pa.Table:
    """Multiply two blocks and return each linked row with its number of ``links`` and its union-find ``root``."""
    bucket, left_block, right_block = (
        pair[name][0].as_py() for name in ("home", "left", "right")
    )
    rows, sizes, copies, blocks = (
        pair[name].to_numpy() for name in ("row", "size", "copies", "block")
    )
    row_masks = blocks == left_block, blocks == right_block
    left, right = map(np.flatnonzero, row_masks)

    cells = pair["cells"].combine_chunks()
    columns, weights = (field.to_numpy() for field in cells.flatten().flatten())
    overlaps = _compute_overlaps(
        *_split(cells.value_parent_indices().to_numpy(), columns, weights, row_masks)
    )
    min_scaled_overlap = ratio.numerator * (sizes[left, None] + sizes[right])
    linked = overlaps * (ratio.numerator + ratio.denominator) >= min_scaled_overlap
    if left_block == right_block:
        linked = np.triu(linked, 1)

    # Two rows can share several buckets; count their link only in the lowest one.
    buckets = pair["homes"].combine_chunks()
    row_indices = buckets.value_parent_indices().to_numpy()
    buckets = buckets.flatten().to_numpy()
    if (is_lower := buckets < bucket).any() and linked.any():
        linked &= (
            _compute_overlaps(
                *_split(
                    row_indices[is_lower],
                    buckets[is_lower],
                    np.ones(is_lower.sum()),
                    row_masks,
                )
            )
            == 0
        )

    links = np.zeros(len(rows), np.int64)
    links[left] += linked @ copies[right]
    links[right] += copies[left] @ linked
    left_idx, right_idx = np.nonzero(linked)
    roots = union_sets(np.arange(len(rows)), left[left_idx], right[right_idx])
    return pa.table(
        {
            "row": rows[links > 0],
            "root": rows[roots[links > 0]],
            "links": links[links > 0],
        }
    )


def _split(
    rows: np.ndarray, column_ids: np.ndarray, values: np.ndarray, row_masks: tuple
) -> Iterator[_SparseMatrix]:
    """Yield one sparse matrix per mask in ``row_masks``, with the same column indexing in all of them."""
    order = np.argsort(column_ids)
    rows = rows[order]
    columns = np.cumsum(run_start_mask(column_ids[order])) - 1
    values = values[order]
    for row_mask in row_masks:
        entry_mask = row_mask[rows]
        yield _SparseMatrix(
            int(row_mask.sum()),
            (np.cumsum(row_mask) - 1)[rows[entry_mask]],
            columns[entry_mask],
            values[entry_mask],
        )


def _compute_overlaps(left: _SparseMatrix, right: _SparseMatrix) -> np.ndarray:
    """Sum the values of the shared columns for each pair of rows. All entries in a column must have the same value.

    Sparse columns are accumulated as outer products. Dense columns use a dense matrix product, which is cheaper.
    """
    overlaps = np.zeros((left.height, right.height))
    num_columns = max(left.columns.max(initial=0), right.columns.max(initial=0)) + 1
    left_counts, right_counts = (
        np.bincount(side.columns, minlength=num_columns) for side in (left, right)
    )
    is_dense = left_counts * right_counts > max(
        overlaps.size * _DENSITY_THRESHOLD, left.height + right.height
    )

    sparse_entries = np.flatnonzero(~is_dense[left.columns])
    starts = lengths_to_offsets(right_counts)[left.columns[sparse_entries]]
    counts = right_counts[left.columns[sparse_entries]]
    for chunk in slice_by_cost(counts, _MAX_CHUNK_CELLS):
        entries = np.repeat(sparse_entries[chunk], counts[chunk])
        right_rows = right.rows[concat_ranges(starts[chunk], counts[chunk])]
        flat_indices = left.rows[entries] * right.height + right_rows
        overlaps += np.bincount(
            flat_indices, left.values[entries], overlaps.size
        ).reshape(overlaps.shape)

    dense_columns = np.flatnonzero(is_dense)
    chunk_size = max(1, _MAX_CHUNK_CELLS // (left.height + right.height))
    for start in range(0, len(dense_columns), chunk_size):
        columns = dense_columns[start : start + chunk_size]
        overlaps += _to_dense(left, columns) @ np.sign(_to_dense(right, columns)).T
    return overlaps.astype(np.int64)


def _to_dense(matrix: _SparseMatrix, columns: np.ndarray) -> np.ndarray:
    dense = np.zeros((matrix.height, len(columns)))
    entry_mask = _isin_sorted(matrix.columns, columns)
    dense[
        matrix.rows[entry_mask], np.searchsorted(columns, matrix.columns[entry_mask])
    ] = matrix.values[entry_mask]
    return dense
