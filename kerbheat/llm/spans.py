"""Merge half-open spans ``[start, end)`` within documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbheat.llm.batches import to_list_array

SPANS_TYPE = "array<struct<start: long, end: long>>"

_POSITION_BITS = 32


def merge_spans_by_owner(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per owner. The result is sorted by owner and start."""
    order = np.lexsort((starts, owners))
    owners = owners[order]
    owner_offsets = owners.astype(np.int64) << _POSITION_BITS
    starts = starts[order] + owner_offsets
    max_ends = np.maximum.accumulate(ends[order] + owner_offsets)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return (
        owners[is_boundary[:-1]],
        (starts - owner_offsets)[is_boundary[:-1]],
        (max_ends - owner_offsets)[is_boundary[1:]],
    )


def merge_spans(spans: Column) -> Column:
    """Merge the overlapping or adjacent spans in an array into sorted, disjoint spans."""
    return F.arrow_udf(_merge_span_lists, SPANS_TYPE)(spans)


def covered_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _merge_span_lists(span_lists: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    owners, starts, ends = merge_spans_by_owner(
        span_lists.value_parent_indices().to_numpy(), starts, ends
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, np.searchsorted(owners, np.arange(len(span_lists) + 1)))
