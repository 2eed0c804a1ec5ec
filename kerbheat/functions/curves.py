"""Hilbert curve keys for ordering points while preserving spatial locality."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbheat.functions.geometry import MAX_LAT, MAX_LON

# The curve covers the globe with 4,096 by 4,096 squares of 0.1 degrees and has a resolution of about 2 cm.
_SQUARE_DEGREES = 0.1
_SQUARE_BITS = 12
_INNER_BITS = 19
_BITS = _SQUARE_BITS + _INNER_BITS


def hilbert_key(lon: Column, lat: Column) -> Column:
    """Return a point's Hilbert curve index. Each 0.1-degree square maps to a contiguous key range.

    Keys that share a bit prefix of any length cover a square or half a square.
    """
    return F.arrow_udf(_hilbert_keys, "long")(lon, lat)


def is_within_key_range(
    lon: np.ndarray, lat: np.ndarray, margin: np.ndarray, lower_key: int, upper_key: int
) -> np.ndarray:
    """Check whether all keys within ``margin`` of each point lie strictly between ``lower_key`` and ``upper_key``.

    At a level where the curve's squares are wider than the margin's bounding box, the box intersects at most four
    of them, one per corner, and all keys in a square share a bit prefix.
    """
    (west, east), (south, north) = (
        [
            _quantize_degrees(np.clip(degrees + offset, -limit, limit))
            for offset in (-margin, margin)
        ]
        for degrees, limit in ((lon, MAX_LON), (lat, MAX_LAT))
    )
    shift = 2 * _bit_length(np.maximum(east - west, north - south))
    corner_prefixes = np.array(
        [_encode_hilbert(x, y) >> shift for x in (west, east) for y in (south, north)]
    )
    return (
        (corner_prefixes > lower_key >> shift) & (corner_prefixes < upper_key >> shift)
    ).all(axis=0)


def key_range_block_ids(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted ``keys``, return the ID of its largest enclosing block that fits in their overall range.

    A block is identified by the most significant bits in which its keys differ from the first and last key.
    """
    return 64 * _bit_length(keys ^ keys[0]) + _bit_length(keys ^ keys[-1])


def _hilbert_keys(lon: pa.Array, lat: pa.Array) -> pa.Array:
    return pa.array(
        _encode_hilbert(
            *(
                _quantize_degrees(degrees.fill_null(0).to_numpy())
                for degrees in (lon, lat)
            )
        )
    )


def _quantize_degrees(degrees: np.ndarray) -> np.ndarray:
    return (
        np.floor(degrees / _SQUARE_DEGREES * (1 << _INNER_BITS)) + (1 << _BITS - 1)
    ).astype(np.uint32)


def _encode_hilbert(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(x), np.int64)
    for bit in reversed(range(_BITS)):
        east, north = (x >> bit) & 1, (y >> bit) & 1
        keys = (keys << 2) | ((3 * east) ^ north)
        # In the two southern quadrants, the curve is reflected across the diagonal or the anti-diagonal.
        x, y = np.where(north, x, y ^ -east), np.where(north, y, x ^ -east)
    return keys


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        1 << np.arange(2 * _BITS, dtype=np.int64), values, side="right"
    )
