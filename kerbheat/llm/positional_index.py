"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document. A *segment* covers a few megabytes of complete texts and is stored as one
Parquet row containing its documents, terms and term positions. Posting lists are bounded by the segment size
regardless of term frequency, building the index requires no shuffle, and each segment is searched independently.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbheat.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_cost,
    slice_texts,
)
from kerbheat.llm.columns import fingerprint, text_column
from kerbheat.llm.spans import merge_spans_by_owner
from kerbheat.llm.words import NOT_SPACE_OR_PUNCTUATION, split_words
from kerbheat.plans.lineage import materialise, written
from kerbheat.sources.storage import literal_path

_SEGMENT_SCHEMA = """documents array<struct<doc_id: long, text_key: binary, n_words: long>>,
    terms binary, frequencies binary, positions binary"""
_TERM_SEPARATOR = b" "
_POSITION_BITS = 32
_MAX_CHUNK_CANDIDATES = 1 << 20
_NO_WORD = -1


class _PhraseTable(NamedTuple):
    """Distinct phrases, encoded in ``words`` as rows of indices into ``terms``.

    The items containing phrase ``i`` are ``items[bounds[i]:bounds[i + 1]]``.
    """

    terms: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Build a positional index of ``docs`` (doc_id, text), write it to the new ``folder`` and return it.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each row is a separate
    document regardless of its id; null or empty text yields a document with no words. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), fingerprint(text_column()), text_column()
    )
    return written(
        texts.toDF("doc_id", "text_key", "text").mapInArrow(
            _build_index_segments, _SEGMENT_SCHEMA
        ),
        folder,
        LARGE_ROW_PARQUET_OPTIONS,
    )


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an index written by :func:`build_index`."""
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(literal_path(folder))


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text_key`` (text fingerprint) and ``n_words`` without reading postings."""
    return index.select(F.inline("documents"))


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Search the index for ``items`` (item_id, text).

    Returns ``doc_id``, ``text_key``, ``item_id`` and the word offsets ``start`` (0-based) and ``end`` (exclusive).

    Every ``window`` consecutive words of an item form a phrase. A shorter item is a single phrase, and an item with
    no words has none. A phrase matches when a document contains its words in order with at most ``slop`` other
    words in between, so 0 requires an exact match. Overlapping or adjacent matches of an item are merged into one
    span. Rows of ``items`` with the same id, including null, are treated as one item.

    Items are sent to the executors in blocks of about ``block_bytes``, with one index scan per block.
    """
    if window < 1 or slop < 0:
        raise ValueError("a window needs a word, and slop can't be negative")
    items = items.select("item_id", text_column().alias("text"))
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    schema = StructType.fromDDL("doc_id long, text_key binary").add(
        "item_id", items.schema[0].dataType
    )
    schema = schema.add("start", "long").add("end", "long")

    def search_block(block_id: int) -> DataFrame:
        phrases = _build_phrase_table(
            items.filter(
                F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id
            ).toArrow(),
            window,
        )
        matches = index.mapInArrow(partial(_search, phrases=phrases, slop=slop), schema)
        return matches if num_blocks == 1 else materialise(matches)

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def _build_index_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment. Positions are word offsets within the segment and are stored grouped by term."""
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            terms, term_ids, doc_offsets = split_words(
                batch["text"][chunk], NOT_SPACE_OR_PUNCTUATION
            )
            postings = np.sort(
                term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
            )
            documents = (
                batch[chunk]
                .drop_columns("text")
                .append_column("n_words", pa.array(np.diff(doc_offsets)))
            )
            yield pa.record_batch(
                {
                    "documents": to_list_array(
                        documents.to_struct_array(), [0, len(documents)]
                    ),
                    "terms": pc.binary_join(
                        to_list_array(terms.cast(pa.binary()), [0, len(terms)]),
                        _TERM_SEPARATOR,
                    ),
                    "frequencies": [np.bincount(term_ids).astype("<u4").tobytes()],
                    "positions": [postings.astype("<u4").tobytes()],
                }
            )


def _build_phrase_table(items: pa.Table, window: int) -> _PhraseTable:
    terms, term_ids, item_offsets = split_words(
        items["text"].combine_chunks(), NOT_SPACE_OR_PUNCTUATION
    )
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    lengths = np.diff(item_offsets)
    phrase_counts = np.maximum(lengths - window + 1, lengths > 0)
    positions = concat_ranges(item_offsets[:-1], phrase_counts)[:, None] + np.arange(
        min(window, lengths.max(initial=1))
    )
    in_bounds = positions < np.repeat(item_offsets[1:], phrase_counts)[:, None]
    phrase_terms = np.where(
        in_bounds, term_ids[np.where(in_bounds, positions, 0)], _NO_WORD
    )
    phrase_item_pairs = np.unique(
        np.column_stack(
            [phrase_terms, np.repeat(encoded_ids.indices.to_numpy(), phrase_counts)]
        ),
        axis=0,
    )
    phrase_terms, item_counts = np.unique(
        phrase_item_pairs[:, :-1], axis=0, return_counts=True
    )
    return _PhraseTable(
        terms.cast(pa.binary()),
        phrase_terms,
        lengths_to_offsets(item_counts),
        phrase_item_pairs[:, -1],
        encoded_ids.dictionary,
    )


def _search(
    batches: Iterator[pa.RecordBatch], phrases: _PhraseTable, slop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            if len(matches := _search_segment(batch.slice(row, 1), phrases, slop)):
                yield matches


def _search_segment(
    segment: pa.RecordBatch, phrases: _PhraseTable, slop: int
) -> pa.RecordBatch:
    doc_ids, text_keys, doc_lengths = segment["documents"].flatten().flatten()
    doc_offsets = lengths_to_offsets(doc_lengths.to_numpy())
    num_items = len(phrases.item_ids)
    doc_item_keys = starts = ends = np.empty(0, np.int64)
    for phrase_ids, first_positions, last_positions in _find_phrase_occurrences(
        *_read_postings(segment, phrases.terms), phrases.words, slop
    ):
        doc_indices = np.searchsorted(doc_offsets, first_positions, "right") - 1
        counts = np.diff(phrases.bounds)[phrase_ids] * (
            last_positions < doc_offsets[doc_indices + 1]
        )
        item_indices = phrases.items[concat_ranges(phrases.bounds[phrase_ids], counts)]
        doc_item_keys = np.append(
            doc_item_keys, np.repeat(doc_indices, counts) * num_items + item_indices
        )
        starts = np.append(starts, np.repeat(first_positions, counts))
        ends = np.append(ends, np.repeat(last_positions + 1, counts))
        unique_keys, doc_item_keys = np.unique(doc_item_keys, return_inverse=True)
        doc_item_keys, starts, ends = merge_spans_by_owner(doc_item_keys, starts, ends)
        doc_item_keys = unique_keys[doc_item_keys]
    doc_indices, item_indices = np.divmod(doc_item_keys, max(num_items, 1))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "text_key": text_keys.take(doc_indices),
            "item_id": phrases.item_ids.take(item_indices),
            "start": starts - doc_offsets[doc_indices],
            "end": ends - doc_offsets[doc_indices],
        }
    )


def _read_postings(
    segment: pa.RecordBatch, query_terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings of ``query_terms`` as sorted ``term << 32 | position`` keys, and each term's frequency."""
    frequencies, positions = (
        np.frombuffer(segment[name][0].as_py(), "<u4")
        for name in ("frequencies", "positions")
    )
    terms = pc.split_pattern(
        segment["terms"].cast(pa.binary()), _TERM_SEPARATOR
    ).flatten()
    query_indices = pc.index_in(terms, query_terms).fill_null(_NO_WORD).to_numpy()
    matched = np.flatnonzero(query_indices != _NO_WORD)
    offsets, counts = np.zeros((2, len(query_terms)), np.int64)
    offsets[query_indices[matched]], counts[query_indices[matched]] = (
        lengths_to_offsets(frequencies)[matched],
        frequencies[matched],
    )
    return (
        np.repeat(np.arange(len(query_terms)) << _POSITION_BITS, counts)
        | positions[concat_ranges(offsets, counts)],
        counts,
    )


def _find_phrase_occurrences(
    postings: np.ndarray, term_counts: np.ndarray, phrase_terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the phrase index and first and last position of every match, checking candidates in bounded chunks.

    Candidate start positions come from the posting list of a phrase's rarest term, shifted back by that term's
    offset in the phrase. They are intersected with the other terms' shifted lists in order of increasing frequency.
    """
    frequencies = np.append(term_counts, np.iinfo(np.int64).max)[phrase_terms]
    candidate_phrases = np.flatnonzero(frequencies.min(axis=1) > 0)
    phrase_terms = phrase_terms[candidate_phrases]
    frequency_order = np.argsort(frequencies[candidate_phrases], axis=1)
    rarest_terms = phrase_terms[np.arange(len(phrase_terms)), frequency_order[:, 0]]
    posting_offsets, postings = lengths_to_offsets(term_counts), np.append(
        postings, np.iinfo(np.int64).max
    )

    def distance_to_next(terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = terms.astype(np.int64) << _POSITION_BITS | positions
        return np.where(
            terms == _NO_WORD, 0, postings[np.searchsorted(postings, keys)] - keys
        )

    for chunk in slice_by_cost(
        term_counts[rarest_terms] * (slop + 1), _MAX_CHUNK_CANDIDATES
    ):
        lengths = term_counts[rarest_terms[chunk]]
        phrase_ids = np.repeat(np.arange(chunk.start, chunk.stop), lengths)
        max_starts = (
            postings[concat_ranges(posting_offsets[rarest_terms[chunk]], lengths)]
            % (1 << _POSITION_BITS)
            - frequency_order[phrase_ids, 0]
        )
        phrase_ids = np.repeat(phrase_ids, slop + 1)
        starts = (max_starts[:, None] - np.arange(slop + 1)).ravel()
        is_candidate = starts >= 0
        for rank in range(1, phrase_terms.shape[1]):
            phrase_ids = phrase_ids[is_candidate]
            starts = starts[is_candidate]
            offsets = frequency_order[phrase_ids, rank]
            is_candidate = (
                distance_to_next(phrase_terms[phrase_ids, offsets], starts + offsets)
                <= slop
            )

        # With slop, each term is only known to be near its expected position. Scan left to right to verify the order.
        phrase_ids = phrase_ids[is_candidate]
        starts = starts[is_candidate]
        skipped = np.zeros_like(starts)
        for offset in range(phrase_terms.shape[1] if slop else 0):
            skipped = skipped + distance_to_next(
                phrase_terms[phrase_ids, offset], starts + offset + skipped
            ).clip(max=slop + 1)
            is_candidate = skipped <= (slop if offset else 0)
            phrase_ids = phrase_ids[is_candidate]
            starts = starts[is_candidate]
            skipped = skipped[is_candidate]
        yield candidate_phrases[phrase_ids], starts, starts + skipped + (
            phrase_terms != _NO_WORD
        ).sum(axis=1)[phrase_ids] - 1
