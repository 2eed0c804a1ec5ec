"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus (Lee et al., 2022).

A corpus-wide suffix array is too large for a single task, and sorting the suffixes of unique text is wasted work.
Instead, each window is assigned an *anchor* (a minimizer): the minimum hash of its short substrings. Identical
windows have the same anchor, and adjacent windows usually do too; a run of windows sharing an anchor is an
*excerpt*. Only excerpts whose anchor occurs more than once are fetched. These are batched by anchor into
collections. Each collection's Burrows-Wheeler transform (BWT) and longest common prefixes are built column by
column and used to identify duplicate windows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.llm import collection_bwt
from kerbheat.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    run_start_mask,
    splitmix64,
    flatten_text_bytes,
    slice_texts,
)
from kerbheat.llm.collection_bwt import (
    FIELD_TYPES,
    MAX_STRING_BYTES,
    SYMBOL_BYTES,
    BwtState,
)
from kerbheat.llm.columns import (
    KEY_BYTES,
    stashed_column_name,
    fingerprint,
    restore_input_columns,
    bind_once,
    stash_input_columns,
    text_column,
)
from kerbheat.llm.shared_passages import find_shared_passages
from kerbheat.llm.spans import SPANS_TYPE, merge_spans, merge_spans_by_owner
from kerbheat.plans.joins import lookup_join, filter_possible_matches, salted_join
from kerbheat.plans.lineage import Workspace, materialise
from kerbheat.plans.parallel import get_shuffle_partitions

_ANCHOR_BYTES = 64
_NO_ANCHOR = -1
_CHUNK_WINDOWS = 1 << 16
_COLLECTION_BYTES = 1 << 18
_REFINEMENT_STEPS = (64, 8, 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOCATION_DTYPE = np.dtype([("text_key", f"V{KEY_BYTES}"), ("start", "<i8")])
_EXCERPT_LOCATION_SCHEMA = (
    "text_key binary, start long, length long, lead long, anchor long"
)
_BWT_STATE_SCHEMA = ", ".join(
    f"{name} binary" for name in ("places", *BwtState._fields)
)
_SPAN_SCHEMA = "text_key binary, start long, end long"


class _ExcerptCollection(NamedTuple):
    """The BWT state of a batch of excerpts, with each excerpt's text key and starting byte offset."""

    places: np.ndarray
    transform: BwtState


_CollectionLoader = Callable[[Iterable[pa.RecordBatch]], Iterator[_ExcerptCollection]]


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    columns_per_pass: int = 32,
    max_excerpts_per_anchor: int = 512,
    min_shared_words: int | None = None,
) -> DataFrame:
    """Add ``removed``, the maximal duplicate byte spans in ``text``, and ``kept_bytes``, the remaining bytes.

    A byte of the UTF-8 text is removed if it is part of a ``min_length``-byte substring that also occurs at another
    position in the input, in the same or a different document. Occurrences may overlap but never cross document
    boundaries. Removal can split a multi-byte character, so ``kept_bytes`` may not be valid UTF-8.

    Byte matching misses multi-word passages that are shorter than ``min_length`` or differ in case or whitespace.
    Setting ``min_shared_words`` also adds ``shared``: the maximal spans of 0-based word offsets covered by a
    sequence of that many words that also occurs in another document. These spans are informational and do not
    affect what is removed.

    BWT state is checkpointed to sequential files in the shared folder every ``columns_per_pass`` columns, so losing
    an executor costs one pass. Anchors with more than ``max_excerpts_per_anchor`` excerpts are subdivided to limit
    skew. Neither setting affects the result.

    Null text is treated as empty. Identical rows count as duplicates of each other, and ids are ignored. Output
    columns overwrite input columns with the same name.
    """
    if not 2 * SYMBOL_BYTES <= min_length <= MAX_STRING_BYTES // 2:
        raise ValueError(
            f"min_length must lie between {2 * SYMBOL_BYTES} and {MAX_STRING_BYTES // 2}"
        )
    if min_shared_words is not None and min_shared_words < 1:
        raise ValueError("min_shared_words must be positive")
    texts = docs.select(
        fingerprint(text_column()).alias("text_key"),
        _text_to_binary(text_column()).alias("content"),
    )
    with Workspace(docs.sparkSession, "repeats") as workspace:
        locations = workspace.table(
            texts.mapInArrow(
                partial(_locate_excerpts, min_length=min_length),
                _EXCERPT_LOCATION_SCHEMA,
            )
        )
        text_counts = materialise(
            locations.filter(F.col("start") == 0).groupBy("text_key").count()
        )
        by_text = _filter_shared_anchors(
            locations.dropna(), max_excerpts_per_anchor
        ).groupBy("text_key")
        candidates = by_text.agg(
            F.collect_set(
                F.struct("start", "length", "lead", "anchor", "crowded")
            ).alias("wanted")
        )
        excerpts = workspace.table(
            _fetch_excerpt_content(texts, workspace.table(candidates), text_counts)
        )
        excerpts, duplicate_span_dfs = _reduce_anchor_skew(
            excerpts, min_length, max_excerpts_per_anchor, workspace
        )
        span_dfs = [
            _search(excerpts, min_length, columns_per_pass, workspace),
            locations.filter("anchor IS NULL AND length > 0").selectExpr(
                "text_key", "start", "start + length"
            ),
            *duplicate_span_dfs,
        ]
        by_text = reduce(DataFrame.union, span_dfs).groupBy("text_key")
        text_spans = materialise(
            by_text.agg(
                merge_spans(F.collect_set(F.struct("start", "end"))).alias("removed")
            )
        )
    if min_shared_words:
        text_spans = text_spans.join(
            find_shared_passages(texts, min_shared_words, max_excerpts_per_anchor),
            "text_key",
            "full",
        )
    span_columns = text_spans.drop("text_key").columns
    df = salted_join(
        stash_input_columns(docs, text_key=fingerprint(text_column())),
        text_spans,
        ["text_key"],
        "left",
        text_counts,
    )
    df = df.withColumns(
        {name: F.coalesce(name, F.array().cast(SPANS_TYPE)) for name in span_columns}
    )
    kept_bytes = _remove_spans(
        _text_to_binary(text_column(stashed_column_name(docs, "text"))),
        F.col("removed"),
    )
    return restore_input_columns(
        df.withColumn("kept_bytes", kept_bytes), docs, *span_columns, "kept_bytes"
    )


def _text_to_binary(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _remove_spans(content: Column, spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", gaps).cast("binary")

    return F.when(F.size(spans) > 0, bind_once(content, concat_gaps)).otherwise(content)


def _locate_excerpts(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each excerpt's location and the offset of its anchor within it (``lead``).

    Every text has exactly one row starting at 0. A row with a null anchor is either a known duplicate or a
    zero-length placeholder for a text shorter than one window.
    """
    for batch in batches:
        for chunk in slice_texts(batch["content"]):
            data, offsets = flatten_text_bytes(batch["content"][chunk])
            excerpts_per_text = [
                _split_into_excerpts(data[begin:end], min_length)
                for begin, end in zip(offsets, offsets[1:])
            ]
            start, length, anchor_offset, anchor = np.hstack(excerpts_per_text)
            keys = batch["text_key"][chunk].take(
                np.repeat(
                    np.arange(len(excerpts_per_text)),
                    [excerpts.shape[1] for excerpts in excerpts_per_text],
                )
            )
            anchor = pa.array(anchor, mask=anchor_offset == _NO_ANCHOR)
            yield pa.record_batch(
                {
                    "text_key": keys,
                    "start": start,
                    "length": length,
                    "lead": anchor_offset,
                    "anchor": anchor,
                }
            )


def _split_into_excerpts(text: np.ndarray, min_length: int) -> np.ndarray:
    """Return an array with one column per excerpt and the rows start, length, lead and anchor.

    Every window belongs to exactly one excerpt.
    """
    if len(text) < min_length:
        return np.array([[0], [0], [_NO_ANCHOR], [0]])
    chunks = []
    for chunk_start in range(0, len(text) - min_length + 1, _CHUNK_WINDOWS):
        hashes, min_positions = _compute_minimizers(
            text[chunk_start : chunk_start + _CHUNK_WINDOWS + min_length - 1],
            min_length,
        )
        starts = np.flatnonzero(run_start_mask(min_positions))
        lengths = np.append(starts[1:], len(min_positions)) - starts + min_length - 1
        chunks.append(
            np.array(
                [
                    chunk_start + starts,
                    lengths,
                    min_positions[starts] - starts,
                    hashes[min_positions[starts]],
                ]
            )
        )
    excerpts = np.hstack(chunks)
    if len(set(excerpts[3].tolist())) == excerpts.shape[1]:
        return excerpts

    # Repetitive text yields an excerpt per repetition. Two copies are enough to detect the duplicate, so emit the
    # rest as known duplicate spans.
    excerpt_counts = {}
    is_redundant = []
    content = text.tobytes()
    for start, length in excerpts[:2].T.tolist():
        excerpt = content[start : start + length]
        excerpt_counts[excerpt] = count = excerpt_counts.get(excerpt, 0) + 1
        is_redundant.append(count > 2)
    starts, lengths = excerpts[:2, is_redundant]
    zeros, starts, ends = merge_spans_by_owner(
        np.zeros_like(starts), starts, starts + lengths
    )
    return np.hstack(
        [
            excerpts[:, np.logical_not(is_redundant)],
            [starts, ends - starts, zeros + _NO_ANCHOR, zeros],
        ]
    )


def _compute_minimizers(
    text: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at each byte offset and the position of the leftmost minimum in each window."""
    width = SYMBOL_BYTES
    hashes = splitmix64(
        np.ndarray(len(text) - width + 1, "<u8", text, strides=1).copy()
    )
    while 2 * width <= min(_ANCHOR_BYTES, min_length // 2):
        hashes = (hashes[:-width] * _HASH_MULTIPLIER) ^ hashes[width:]
        width = 2 * width
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    hashes_per_window = min_length - width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes.view(np.int64), minima.view(np.int64) & 0xFFFFFFFF


def _fetch_excerpt_content(
    texts: DataFrame, candidates: DataFrame, text_counts: DataFrame
) -> DataFrame:
    """Return the candidate excerpts with their ``content``, once per input row with that text.

    Texts without candidates are prefiltered to avoid shuffling them.
    """

    def extract_excerpts(content: Column) -> Column:
        def with_content(location: Column) -> Column:
            return location.withField(
                "content",
                F.substring(content, location["start"] + 1, location["length"]),
            )

        return F.transform(F.sort_array("wanted"), with_content)

    joined = salted_join(
        filter_possible_matches(texts, candidates, ["text_key"]),
        candidates,
        ["text_key"],
        counts=text_counts,
    )
    return joined.select(
        "text_key", F.inline(bind_once(F.col("content"), extract_excerpts))
    ).drop("length")


def _filter_shared_anchors(excerpts: DataFrame, skew_threshold: int) -> DataFrame:
    """Keep excerpts whose anchor occurs more than once, flagging anchors above ``skew_threshold`` as ``crowded``.

    Skewed anchors are detected first and salted with their source partition id to keep window partitions small.
    """
    skewed_anchors = (
        excerpts.groupBy("anchor").count().filter(F.col("count") > skew_threshold)
    )
    is_skewed = F.col("count").isNotNull()
    flagged = lookup_join(excerpts, skewed_anchors, ["anchor"], "left")
    flagged = flagged.withColumns(
        {"crowded": is_skewed, "origin": F.when(is_skewed, F.spark_partition_id())}
    )
    counted = flagged.withColumn(
        "count", F.count("*").over(Window.partitionBy("anchor", "origin"))
    )
    return counted.filter(F.col("crowded") | (F.col("count") > 1)).drop(
        "count", "origin"
    )


def _reduce_anchor_skew(
    excerpts: DataFrame, min_length: int, skew_threshold: int, workspace: Workspace
) -> tuple[DataFrame, list[DataFrame]]:
    """Return excerpts with at most ``skew_threshold`` per anchor, and the spans of those deduplicated in the process.

    Identical excerpts are duplicates over their full length, so one representative is enough. The distinct excerpts
    of a skewed anchor are progressively subdivided down to single windows, which share an anchor only if identical.
    """
    balanced_dfs, duplicate_span_dfs = [], []
    for step in (*(step for step in _REFINEMENT_STEPS if step < min_length), None):
        balanced_dfs.append(excerpts.filter(~F.col("crowded")))
        skewed = excerpts.filter("crowded").withColumn(
            "content_key", fingerprint(F.col("content"))
        )
        if skewed.isEmpty():
            break
        representative = F.min(F.struct("text_key", "start", "lead", "content")).alias(
            "first"
        )
        distinct_excerpts = workspace.table(
            skewed.groupBy("anchor", "content_key").agg(
                F.count("*").alias("times"), representative
            )
        )
        duplicates = distinct_excerpts.filter(F.col("times") > 1).select(
            "anchor", "content_key"
        )
        duplicates = lookup_join(skewed, duplicates, ["anchor", "content_key"])
        duplicate_span_dfs.append(
            duplicates.select("text_key", "start", F.col("start") + F.length("content"))
        )
        if step:
            subdivided = workspace.table(
                _subdivide_excerpts(
                    distinct_excerpts.select("anchor", "first.*"), min_length, step
                )
            )
            excerpts = _filter_shared_anchors(subdivided, skew_threshold)
    return reduce(DataFrame.unionByName, balanced_dfs), duplicate_span_dfs


def _subdivide_excerpts(excerpts: DataFrame, min_length: int, step: int) -> DataFrame:
    """Bucket windows by distance from the anchor, ``step`` per bucket, and rekey each by a hash of its shared bytes."""
    anchor_offset = F.col("lead")
    last_window = F.length("content") - min_length
    buckets = F.sequence(
        F.floor((anchor_offset - last_window) / step), F.floor(anchor_offset / step)
    )
    shared_start = anchor_offset - F.col("group") * step
    first = F.greatest(shared_start - step + 1, F.lit(0))
    last = F.least(shared_start, last_window)
    return excerpts.withColumn("group", F.explode(buckets)).select(
        "text_key",
        (F.col("start") + first).alias("start"),
        (anchor_offset - first).alias("lead"),
        F.xxhash64(
            "anchor",
            "group",
            F.substring("content", shared_start + 1, min_length - step + 1),
        ).alias("anchor"),
        F.substring("content", first + 1, last - first + min_length).alias("content"),
    )


def _search(
    excerpts: DataFrame, min_length: int, columns_per_pass: int, workspace: Workspace
) -> DataFrame:
    """Build each collection's BWT in checkpointed passes and return the duplicate spans."""
    state = excerpts.select("anchor", "text_key", "start", "lead", "content")
    state = state.repartition(
        get_shuffle_partitions(excerpts.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    load = _build_collections
    max_columns = math.ceil(2 * min_length / SYMBOL_BYTES) + 1
    for _ in range(max(1, round(max_columns / columns_per_pass)) - 1):
        next_state = state.mapInArrow(
            partial(_run_bwt_pass, load=load, columns=columns_per_pass),
            _BWT_STATE_SCHEMA,
        )
        state = workspace.table(next_state, LARGE_ROW_PARQUET_OPTIONS)
        load = _deserialize_collections
    return state.mapInArrow(
        partial(
            _run_final_bwt_pass, load=load, columns=max_columns, min_length=min_length
        ),
        _SPAN_SCHEMA,
    )


def _build_collections(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[_ExcerptCollection]:
    """Batch excerpts into collections sized to minimise the cost per BWT column, without splitting an anchor."""

    def create_collection(excerpts: list[tuple]) -> _ExcerptCollection:
        _, keys, starts, anchor_offsets, contents = zip(*excerpts)
        return _ExcerptCollection(
            np.array(list(zip(keys, starts)), _LOCATION_DTYPE),
            collection_bwt.init_bwt(contents, np.array(anchor_offsets)),
        )

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffered_bytes = [], 0
    for _, excerpts in groupby(rows, itemgetter(0)):
        for excerpt in excerpts:
            buffer.append(excerpt)
            buffered_bytes += len(excerpt[-1])
        if buffered_bytes >= _COLLECTION_BYTES:
            yield create_collection(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield create_collection(buffer)


def _deserialize_collections(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[_ExcerptCollection]:
    for batch in batches:
        for row in range(batch.num_rows):
            fields = {
                name: np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in FIELD_TYPES.items()
            }
            yield _ExcerptCollection(
                np.frombuffer(batch["places"][row].as_py(), _LOCATION_DTYPE),
                BwtState(**fields),
            )


def _run_bwt_pass(
    batches: Iterator[pa.RecordBatch], load: _CollectionLoader, columns: int
) -> Iterator[pa.RecordBatch]:
    for locations, bwt_state in load(batches):
        fields = collection_bwt.extend_bwt(bwt_state, columns)._asdict()
        serialized = {
            name: [values.astype(FIELD_TYPES[name], copy=False).tobytes()]
            for name, values in fields.items()
        }
        yield pa.record_batch({"places": [locations.tobytes()], **serialized})


def _run_final_bwt_pass(
    batches: Iterator[pa.RecordBatch],
    load: _CollectionLoader,
    columns: int,
    min_length: int,
) -> Iterator[pa.RecordBatch]:
    for locations, bwt_state in load(batches):
        excerpt_ids, offsets = collection_bwt.find_repeated_windows(
            collection_bwt.extend_bwt(bwt_state, columns), min_length
        )
        excerpt_ids, starts, ends = merge_spans_by_owner(
            excerpt_ids, offsets, offsets + min_length
        )
        keys = pa.array(locations["text_key"][excerpt_ids].tolist(), pa.binary())
        excerpt_starts = locations["start"][excerpt_ids]
        yield pa.record_batch(
            {
                "text_key": keys,
                "start": excerpt_starts + starts,
                "end": excerpt_starts + ends,
            }
        )
