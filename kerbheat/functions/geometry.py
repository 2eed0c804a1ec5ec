"""Points and closed, axis-aligned rectangles in planar degrees.

A point is formatted as ``(lon,lat)`` and a rectangle as ``lon1,lat1,lon2,lat2``, using any two opposite corners.
Spaces around numbers and extra comma-separated fields are ignored.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LON = 180.0
MAX_LAT = 90.0
BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")

# A plain cast would also accept NaN, hexadecimal and `1d`. Possessive quantifiers keep matching linear on long
# malformed input.
_NUMBER_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"


def numbers_pattern(count: int) -> str:
    """Build a regex matching text whose first ``count`` comma-separated fields are decimal numbers."""
    return "^" + ",".join([_NUMBER_PATTERN] * count) + r"(?:,|\z)"


def parse_number_at(text: Column, position: int) -> Column:
    """Parse the field at zero-based ``position`` as a double. ``text`` must match :func:`numbers_pattern`."""
    prefix = F.substring_index(text, ",", position + 1)
    return (F.substring_index(prefix, ",", -1) if position else prefix).cast("double")


def strip_parentheses(text: Column) -> Column:
    """Remove the parentheses from a point string, leaving comma-separated numbers."""
    return F.replace(F.replace(text, F.lit("(")), F.lit(")"))


def is_valid_lon_lat(lon: Column, lat: Column) -> Column:
    """Check whether the longitude and latitude are within their valid ranges."""
    return (F.abs(lon) <= MAX_LON) & (F.abs(lat) <= MAX_LAT)


def squared_length(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def polygon_wkt(rings: Column) -> Column:
    """Format closed rings of ``[lon, lat]`` points as a well-known text (WKT) polygon."""

    def format_ring(ring: Column) -> Column:
        return F.array_join(
            F.transform(ring, lambda point: F.concat_ws(" ", point[0], point[1])), ", "
        )

    return F.format_string(
        "POLYGON ((%s))", F.array_join(F.transform(rings, format_ring), "), (")
    )


class Box(NamedTuple):
    """An axis-aligned bounding box. Bounds are ordered and inclusive, so a zero-area box is valid."""

    min_lon: Column
    min_lat: Column
    max_lon: Column
    max_lat: Column

    @classmethod
    def of(cls, struct: Column | str | None = None) -> Box:
        """Build a box from the bounds fields of ``struct``, or from top-level bounds columns if it is omitted."""
        if isinstance(struct, str):
            struct = F.col(struct)
        return cls(
            *(F.col(name) if struct is None else struct[name] for name in BOUNDS)
        )

    @classmethod
    def from_corners(
        cls, lon1: Column, lat1: Column, lon2: Column, lat2: Column
    ) -> Box:
        return cls(
            F.least(lon1, lon2),
            F.least(lat1, lat2),
            F.greatest(lon1, lon2),
            F.greatest(lat1, lat2),
        )

    @classmethod
    def from_text(cls, rectangle: str) -> Box:
        """Parse a rectangle string into a box of literals. Raises ``ValueError`` if it is malformed."""
        coords = [
            float(field)
            for field in rectangle.split(",")[:4]
            if re.fullmatch(_NUMBER_PATTERN, field, re.ASCII)
        ]
        limits = (MAX_LON, MAX_LAT, MAX_LON, MAX_LAT)
        if len(coords) < 4 or any(
            abs(coord) > limit for coord, limit in zip(coords, limits)
        ):
            raise ValueError(f"malformed rectangle: {rectangle!r}")
        return cls.from_corners(*map(F.lit, coords))

    @classmethod
    def around(cls, lon: Column, lat: Column, margin: float | Column) -> Box:
        return cls(lon - margin, lat - margin, lon + margin, lat + margin)

    @property
    def width(self) -> Column:
        return self.max_lon - self.min_lon

    @property
    def height(self) -> Column:
        return self.max_lat - self.min_lat

    @property
    def area(self) -> Column:
        return self.width * self.height

    def columns(self) -> dict[str, Column]:
        """Return the bounds keyed by column name, for ``DataFrame.withColumns``."""
        return dict(zip(BOUNDS, self))

    def envelope(self) -> list[Column]:
        """Return aggregate expressions for a group's minimum bounding box, aliased to the bounds column names."""
        agg_funcs = (F.min, F.min, F.max, F.max)
        return [
            agg_func(bound).alias(name)
            for agg_func, bound, name in zip(agg_funcs, self, BOUNDS)
        ]

    def holds(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.min_lon, self.max_lon) & lat.between(
            self.min_lat, self.max_lat
        )

    def covers(self, other: Box) -> Column:
        return self.holds(other.min_lon, other.min_lat) & self.holds(
            other.max_lon, other.max_lat
        )

    def touches(self, other: Box) -> Column:
        """Check whether the boxes intersect, including at an edge or corner."""
        overlap = self.intersection(other)
        return (overlap.min_lon <= overlap.max_lon) & (
            overlap.min_lat <= overlap.max_lat
        )

    def intersection(self, other: Box) -> Box:
        """Return the intersection of two boxes. The result is only a valid box if they intersect."""
        return Box(
            F.greatest(self.min_lon, other.min_lon),
            F.greatest(self.min_lat, other.min_lat),
            F.least(self.max_lon, other.max_lon),
            F.least(self.max_lat, other.max_lat),
        )
