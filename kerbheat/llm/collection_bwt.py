"""Column-by-column construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Strings are right-aligned. Each step prepends one more symbol of every string, inserts the new suffixes into the
sorted order and updates the adjacent longest common prefix (LCP) values, without comparing suffixes directly
(Bauer, Cox and Rosone, 2013; Cox, Garofalo, Rosone and Sciortino, 2016). Each step rewrites all previously inserted
data, so the cost is quadratic in the number of columns. Symbols are eight bytes wide to keep that number low.
LCP values are still measured in bytes, and repeats are detected at every byte offset.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from kerbheat.llm.batches import lengths_to_offsets, run_start_mask

SYMBOL_BYTES = 8
MAX_STRING_BYTES = 65_000

_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1
_BYTE_STEPS = 1 << (8 * np.arange(SYMBOL_BYTES, dtype=np.uint64))


class BwtState(NamedTuple):
    """State of an incremental BWT build. Symbols are indices into ``alphabet``; 0 is the start-of-string sentinel."""

    numbers: (
        np.ndarray
    )  # Input index of each string; strings are stored in descending order of width.
    widths: np.ndarray  # Length of each string in symbols.
    paddings: (
        np.ndarray
    )  # Number of leading padding bytes in each string's first symbol.
    lengths: np.ndarray  # Length of each string in bytes, excluding padding.
    alphabet: np.ndarray
    pending: np.ndarray  # Columns not yet inserted, concatenated.
    rows: np.ndarray  # Sorted position of each string's most recently inserted suffix.
    bwt: np.ndarray  # Symbol preceding each sorted suffix.
    lcp: np.ndarray  # LCP in bytes of each sorted suffix and its predecessor.


FIELD_TYPES = dict.fromkeys(BwtState._fields, "<i4") | {"alphabet": "<u8", "lcp": "<u2"}


def init_bwt(strings: Sequence[bytes], anchors: np.ndarray) -> BwtState:
    """Initialise the BWT with the empty suffixes of ``strings``, padding each so that a symbol starts at its anchor.

    Equal substrings are guaranteed to be found if they have the same offset from their strings' anchors.
    """
    lengths, paddings = (
        np.array([len(string) for string in strings]),
        -anchors % SYMBOL_BYTES,
    )
    widths = -(-(paddings + lengths) // SYMBOL_BYTES)
    string_ids = np.argsort(-widths, kind="stable")
    widths, paddings, lengths = (
        widths[string_ids],
        paddings[string_ids],
        lengths[string_ids],
    )
    padded = b"".join(
        (bytes(padding) + strings[string_id]).ljust(width * SYMBOL_BYTES, b"\0")
        for string_id, padding, width in zip(
            string_ids.tolist(), paddings.tolist(), widths.tolist()
        )
    )
    alphabet, symbols = np.unique(
        np.frombuffer(padded, ">u8").astype(np.uint64), return_inverse=True
    )
    with_sentinels = np.insert(
        symbols.astype(np.int32) + 1, lengths_to_offsets(widths)[:-1], 0
    )
    last_indices = lengths_to_offsets(widths + 1)[1:] - 1
    columns = [
        with_sentinels[last_indices[widths >= depth] - depth]
        for depth in range(widths[0] + 1)
    ]
    alphabet = np.insert(alphabet, 0, 0)
    rows = np.arange(len(strings))
    lcp = np.zeros(len(strings), np.uint16)
    return BwtState(
        string_ids,
        widths,
        paddings,
        lengths,
        alphabet,
        np.concatenate(columns[1:]),
        rows,
        columns[0],
        lcp,
    )


def extend_bwt(state: BwtState, columns: int) -> BwtState:
    """Insert up to ``columns`` more symbols of every string."""
    for _ in range(columns):
        if len(state.pending):
            state = _insert_column(state)
    return state


def find_repeated_windows(
    state: BwtState, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and byte offset of every repeated ``length``-byte substring in a completed BWT.

    A window that starts before a symbol boundary consists of the tail of a row's BWT symbol followed by a prefix
    of that row's suffix. Two windows are equal if their rows are in the same run of sufficiently large LCP values
    and their tails match.
    """
    lcp = state.lcp
    has_long_lcp = lcp > length - SYMBOL_BYTES
    rows = np.flatnonzero(has_long_lcp | np.append(has_long_lcp[1:], False))
    strings, depths = (column[rows] for column in build_suffix_array(state))
    starts = (state.widths[strings] - depths) * SYMBOL_BYTES - state.paddings[strings]
    prev_symbols = state.alphabet[state.bwt[rows]]
    max_offsets = state.lengths[strings] - length
    lcp = lcp[rows]
    string_ids, offsets = [], []
    for tail_len in range(SYMBOL_BYTES):
        in_bounds = np.flatnonzero(
            (starts >= tail_len) & (starts - tail_len <= max_offsets)
        )
        run_ids = np.cumsum(lcp < length - tail_len)[in_bounds]
        tails = prev_symbols[in_bounds] & (_BYTE_STEPS[tail_len] - 1)
        order = np.lexsort((tails, run_ids))
        is_duplicate = ~run_start_mask(run_ids[order], tails[order])
        repeated = in_bounds[order[is_duplicate | np.roll(is_duplicate, -1)]]
        string_ids.append(state.numbers[strings[repeated]])
        offsets.append(starts[repeated] - tail_len)
    return np.concatenate(string_ids), np.concatenate(offsets)


def build_suffix_array(state: BwtState) -> tuple[np.ndarray, np.ndarray]:
    """Return the string and length in symbols of each sorted suffix, using the LF mapping of a completed BWT."""
    lf_mapping = np.empty(len(state.bwt), np.int64)
    lf_mapping[_sort_by_symbol(state.bwt) & _ROW_MASK] = np.arange(len(lf_mapping))
    strings, depths = np.empty((2, len(lf_mapping)), np.int32)
    rows = np.arange(len(state.widths))
    for depth in range(state.widths[0] + 1):
        strings[rows], depths[rows] = np.arange(len(rows)), depth
        rows = lf_mapping[rows[state.bwt[rows] > 0]]
    return strings, depths


def _insert_column(state: BwtState) -> BwtState:
    """Insert the next column. Each extended suffix takes the rank of its new symbol in the BWT, ties broken by row."""
    bwt, rows = state.bwt, state.rows
    rows = rows[bwt[rows] > 0]
    sorted_keys = _sort_by_symbol(bwt)
    count = len(rows)
    ranks = np.searchsorted(sorted_keys, bwt[rows].astype(np.int64) << _ROW_BITS | rows)
    new_rows = ranks + count

    is_existing = np.ones(len(bwt) + count, bool)
    is_existing[new_rows] = False
    new_bwt = np.empty(len(is_existing), np.int32)
    new_lcp = np.empty(len(is_existing), np.uint16)
    new_bwt[is_existing], new_lcp[is_existing] = bwt, state.lcp
    new_bwt[new_rows] = state.pending[:count]
    changed_ranks = np.concatenate([ranks, ranks[ranks + 1 < len(sorted_keys)] + 1])
    changed_ranks = np.sort(changed_ranks)[::-1]
    new_lcp[changed_ranks + count] = _compute_lcp(state, sorted_keys, changed_ranks)
    return state._replace(
        pending=state.pending[count:], rows=new_rows, bwt=new_bwt, lcp=new_lcp
    )


def _compute_lcp(
    state: BwtState, sorted_keys: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the LCP in bytes of each extended suffix and its predecessor. ``ranks`` must be in descending order.

    If the first symbols are equal, the rest of the LCP is the range minimum between the two source rows.
    """
    current = sorted_keys[ranks]
    previous = np.where(ranks > 0, sorted_keys[ranks - 1], 0)
    diff_bits = (
        state.alphabet[current >> _ROW_BITS] ^ state.alphabet[previous >> _ROW_BITS]
    )
    lcp = np.where(
        previous >> _ROW_BITS,
        SYMBOL_BYTES - np.searchsorted(_BYTE_STEPS, diff_bits, "right"),
        0,
    )
    same_symbol = np.flatnonzero(lcp == SYMBOL_BYTES)
    if len(same_symbol):
        range_bounds = (
            np.column_stack([previous[same_symbol], current[same_symbol]]).ravel()
            & _ROW_MASK
        ) + 1
        lcp[same_symbol] += np.minimum.reduceat(
            np.append(state.lcp, np.uint16(0)), range_bounds
        )[::2]
    return lcp


def _sort_by_symbol(bwt: np.ndarray) -> np.ndarray:
    """Pack each row's symbol and index into one integer key and return the keys in ascending order."""
    return np.sort(bwt.astype(np.int64) << _ROW_BITS | np.arange(len(bwt)))
