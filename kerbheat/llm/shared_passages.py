"""Find long word sequences that occur in more than one document, regardless of their length in bytes.

One row per sliding window of words would be several times the size of the corpus. Instead, each window gets an
*anchor*: the minimum hash of its word n-grams, where n is a third of the window length (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Identical windows have identical anchors, and consecutive windows with the same anchor
form an *excerpt*. Only windows whose anchor occurs in multiple distinct texts are compared, using 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbheat.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    limit_arrow_batch_size,
    slice_texts,
)
from kerbheat.llm.spans import merge_spans, merge_spans_by_owner
from kerbheat.llm.words import NOT_SPACE, split_words
from kerbheat.plans.joins import filter_possible_matches, salted_join
from kerbheat.plans.lineage import Workspace, materialise

_EXCERPT_WINDOWS = 1 << 10

_EXCERPT_METADATA_SCHEMA = "text_key binary, start long, n_windows long, anchor long"
_EXCERPT_SCHEMA = (
    "text_key binary, start long, anchor long, crowded boolean, windows array<long>"
)
_SPAN_SCHEMA = "text_key binary, start long, end long"


def find_shared_passages(
    texts: DataFrame, min_words: int, max_excerpts_per_anchor: int
) -> DataFrame:
    """Return one row per ``text_key`` whose ``content`` shares ``min_words`` consecutive words with another row.

    ``shared`` holds the maximal spans of shared words, as zero-based word positions. Words are split on ASCII
    whitespace and compared with A-Z lowercased. To limit skew, the windows of an anchor with more than
    ``max_excerpts_per_anchor`` excerpts are distributed across tasks individually; this doesn't affect the result.
    """
    spark = texts.sparkSession
    with limit_arrow_batch_size(spark), Workspace(spark, "passages") as workspace:
        metadata = workspace.table(
            texts.mapInArrow(
                partial(_extract_excerpt_metadata, min_words=min_words),
                _EXCERPT_METADATA_SCHEMA,
            )
        )
        n_words = F.max(F.col("start") + F.col("n_windows") + min_words - 1).alias(
            "n_words"
        )
        text_counts = workspace.table(
            metadata.groupBy("text_key").agg(
                F.expr("count_if(start = 0) AS count"), n_words
            )
        )

        is_skewed = (F.col("count") > max_excerpts_per_anchor).alias("crowded")
        by_text = _filter_shared_keys(metadata, "anchor", workspace).groupBy("text_key")
        candidates = by_text.agg(
            F.collect_set(F.struct("start", "n_windows", "anchor", is_skewed)).alias(
                "wanted"
            )
        )
        candidates = workspace.table(candidates)
        candidate_texts = filter_possible_matches(
            texts, candidates, ["text_key"]
        ).dropDuplicates(["text_key"])
        candidate_texts = candidate_texts.join(candidates.hint("merge"), "text_key")
        excerpts = workspace.table(
            candidate_texts.mapInArrow(
                partial(_hash_excerpt_windows, min_words=min_words), _EXCERPT_SCHEMA
            )
        )

        by_anchor = excerpts.filter(~F.col("crowded")).groupBy("anchor")
        anchor_groups = by_anchor.agg(
            F.collect_list(F.struct("text_key", "start", "windows")).alias("excerpts")
        )
        skewed_windows = excerpts.filter("crowded").select(
            "text_key", "start", F.posexplode("windows")
        )
        skewed_windows = skewed_windows.selectExpr(
            "text_key", "start + pos AS start", "col AS hash"
        )
        skewed_windows = _filter_shared_keys(skewed_windows, "hash", workspace)
        spans = (
            anchor_groups.mapInArrow(
                partial(_find_shared_spans, min_words=min_words), _SPAN_SCHEMA
            )
            .union(
                skewed_windows.select("text_key", "start", F.col("start") + min_words)
            )
            .union(
                text_counts.filter(F.col("count") > 1).select(
                    "text_key", F.lit(0), "n_words"
                )
            )
        )
        shared_spans = merge_spans(F.collect_list(F.struct("start", "end"))).alias(
            "shared"
        )
        return materialise(spans.groupBy("text_key").agg(shared_spans))


def _filter_shared_keys(df: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple distinct texts, and add the ``count`` of rows with that key."""
    text_hash = F.xxhash64("text_key")
    counts = df.groupBy(key).agg(
        F.count("*").alias("count"),
        (F.min(text_hash) < F.max(text_hash)).alias("several"),
    )
    counts = workspace.table(counts.filter("several").drop("several"))
    return salted_join(
        filter_possible_matches(df, counts, [key]), counts, [key], counts=counts
    )


def _extract_excerpt_metadata(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each excerpt's start position, window count and anchor. Every window belongs to exactly one excerpt."""
    anchor_words = max(1, min_words // 3)
    for batch in batches:
        for chunk in slice_texts(batch["content"]):
            min_hashes, offsets = _compute_window_hashes(
                batch["content"][chunk], anchor_words
            )
            for step in _doubling_offsets(min_words - anchor_words + 1):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            counts = np.maximum(np.diff(offsets) - min_words + 1, 0)
            anchors = min_hashes[concat_ranges(offsets[:-1], counts)]
            positions = concat_ranges(np.zeros_like(counts), counts)
            run_starts = np.flatnonzero(
                run_start_mask(anchors) | (positions % _EXCERPT_WINDOWS == 0)
            )
            starts = positions[run_starts]
            lengths = np.diff(run_starts, append=len(positions))
            keys = batch["text_key"][chunk].take(
                np.searchsorted(np.cumsum(counts), run_starts, "right")
            )
            yield pa.record_batch(
                {
                    "text_key": keys,
                    "start": starts,
                    "n_windows": lengths,
                    "anchor": anchors[run_starts],
                }
            )


def _hash_excerpt_windows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate excerpt in the ``wanted`` column with the hashes of its windows."""
    for batch in batches:
        for chunk in slice_texts(batch["content"]):
            hashes, offsets = _compute_window_hashes(batch["content"][chunk], min_words)
            candidates = batch["wanted"][chunk]
            starts, lengths, anchors, is_skewed = candidates.flatten().flatten()
            text_indices = np.repeat(
                np.arange(len(candidates)), candidates.value_lengths()
            )
            lengths = lengths.to_numpy()
            windows = to_list_array(
                hashes[
                    concat_ranges(offsets[text_indices] + starts.to_numpy(), lengths)
                ],
                lengths_to_offsets(lengths),
            )
            key_columns = {
                "text_key": batch["text_key"][chunk].take(text_indices),
                "start": starts,
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    "anchor": anchors,
                    "crowded": is_skewed,
                    "windows": windows,
                }
            )


def _find_shared_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that occur in multiple texts. Each input row holds all ``excerpts`` of one anchor."""
    for batch in batches:
        keys, starts, windows = batch["excerpts"].flatten().flatten()
        hashes = windows.flatten().to_numpy()
        lengths = windows.value_lengths().to_numpy()
        excerpt_indices = np.repeat(np.arange(len(keys)), lengths)
        order = np.argsort(hashes)
        text_ids = keys.dictionary_encode().indices.to_numpy()[excerpt_indices[order]]
        run_starts = np.flatnonzero(run_start_mask(hashes[order]))
        is_shared = np.minimum.reduceat(text_ids, run_starts) < np.maximum.reduceat(
            text_ids, run_starts
        )
        shared_indices = np.sort(
            order[np.repeat(is_shared, np.diff(run_starts, append=len(order)))]
        )
        positions = concat_ranges(starts.to_numpy(), lengths)[shared_indices]
        excerpt_indices, starts, ends = merge_spans_by_owner(
            excerpt_indices[shared_indices], positions, positions + min_words
        )
        yield pa.record_batch(
            {"text_key": keys.take(excerpt_indices), "start": starts, "end": ends}
        )


def _compute_window_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word window of the concatenated ``texts``, and each text's word offsets."""
    terms, codes, offsets = split_words(
        texts.cast(pa.large_string(), safe=False), NOT_SPACE
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_pylist()), np.uint64, len(terms)
    )[codes]
    for step in _doubling_offsets(width):
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
    return hashes.view(np.int64), offsets


def _doubling_offsets(width: int) -> Iterator[int]:
    """Yield the offsets at which to combine windows pairwise to grow them from one element to ``width``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
