"""Square tiles that turn spatial predicates into equi-joins. A tile at level ``n`` is ``2**n`` degrees wide.

Division by a power of two is exact, so a point inside a rectangle always falls in one of the rectangle's tiles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINEST_LEVEL = -18

_INDEX_BITS = 28


def tile_index(degrees: Column, level: Column) -> Column:
    """Return the index along one axis of the tile containing ``degrees``."""
    return F.floor(degrees / F.pow(2.0, level))


def tile_key(level: Column, column: Column, row: Column) -> Column:
    """Pack a tile's level, column and row into one join key. Spark's fastest hash table needs a single integer key."""
    offset = 1 << (_INDEX_BITS - 1)
    key = (level - FINEST_LEVEL).cast("long")
    for index in (column, row):
        key = F.shiftleft(key, _INDEX_BITS).bitwiseOR(index + offset)
    return key


def tile_key_for_point(lon: Column, lat: Column, level: Column) -> Column:
    """Return the key of the tile containing a point."""
    return tile_key(level, tile_index(lon, level), tile_index(lat, level))
