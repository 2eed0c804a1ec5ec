"""Regular spatial grids with an optional time axis.

A *square* is a spatial bin, ``(x, y)``; a *cell* is a space-time bin, ``(x, y, z)``. Bounds are inclusive integer
indices, so a grid's size is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbheat.functions import times
from kerbheat.functions.logic import all_of


@dataclass(frozen=True)
class Axis:
    """The index range ``low..high`` of column ``name``. If ``wraps`` is set, ``high`` is adjacent to ``low``."""

    name: str
    low: int
    high: int
    wraps: bool = False

    def __post_init__(self) -> None:
        if self.high < self.low:
            raise ValueError(f"axis {self.name} is empty: {self.low}..{self.high}")

    @property
    def size(self) -> int:
        return self.high - self.low + 1

    @property
    def index(self) -> Column:
        return F.col(self.name)

    def holds(self) -> Column:
        """Check whether a row's index is within the axis bounds."""
        return self.index.between(self.low, self.high)

    def moved(self, offset: Column) -> Column:
        """Return a row's index shifted by ``offset``, wrapping around if the axis is cyclic."""
        index = self.index + offset
        return F.pmod(index - self.low, self.size) + self.low if self.wraps else index

    def reach(self, radius: int | Column) -> Column:
        """Count the axis indices within ``radius`` of a row's index, including the index itself."""
        if self.wraps:
            return F.lit(2 * radius + 1)
        upper_bound = F.least(self.index + radius, F.lit(self.high))
        return upper_bound - F.greatest(self.index - radius, F.lit(self.low)) + 1


@dataclass(frozen=True)
class TimeAxis(Axis):
    """An axis whose ``step_of`` maps wall-clock timestamps to indices. ``folds`` means every timestamp is in range."""

    step_of: Callable[[Column], Column] = field(kw_only=True)
    folds: bool = field(default=False, kw_only=True)


@dataclass(frozen=True)
class Grid:
    """A grid of ``step``-degree squares bounded by the ``x`` and ``y`` axes, with an optional ``time`` axis."""

    step: float
    x: Axis
    y: Axis
    time: TimeAxis | None = None

    def __post_init__(self) -> None:
        if not self.step > 0:
            raise ValueError(f"the grid step must be positive, not {self.step}")

    @property
    def axes(self) -> tuple[Axis, ...]:
        return (self.x, self.y, self.time) if self.time else (self.x, self.y)

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a square or cell."""
        return [axis.name for axis in self.axes]

    @property
    def size(self) -> int:
        return math.prod(axis.size for axis in self.axes)

    def over(self, time: TimeAxis) -> Grid:
        """Return a copy of this grid with the given time axis."""
        return replace(self, time=time)

    def holds(self) -> Column:
        """Check whether a row's indices are within the grid bounds."""
        return all_of(axis.holds() for axis in self.axes)

    def block_size(self, radius: int | Column = 1) -> Column:
        """Count the cells in a row's neighbourhood: those within ``radius`` of its cell on every axis."""
        return math.prod(axis.reach(radius).cast("long") for axis in self.axes)

    def block_sizes(self) -> set[int]:
        """Return the possible values of :meth:`block_size` at radius 1."""
        side_lengths = (
            {3} if axis.wraps else {min(2, axis.size), min(3, axis.size)}
            for axis in self.axes
        )
        return {math.prod(sides) for sides in product(*side_lengths)}

    def cell_number(self) -> Column:
        """Encode a row's cell as a linear index in ``0..size - 1``, ordered by ``x``, then ``y``, then ``z``."""
        linear_index = F.lit(0).cast("long")
        for axis in self.axes:
            linear_index = linear_index * axis.size + (axis.index - axis.low)
        return linear_index

    def cell_at(self, linear_index: Column, prefix: str = "") -> list[Column]:
        """Decode a :meth:`cell_number` into one index column per axis, adding ``prefix`` to each column name."""
        indices, stride = [], self.size
        for axis in self.axes:
            stride //= axis.size
            offset = F.call_function("div", linear_index, F.lit(stride)) % axis.size
            indices.append((offset + axis.low).alias(prefix + axis.name))
        return indices


@dataclass(frozen=True)
class Period:
    """A range of whole calendar years. Calendar-based analyses treat timestamps outside it as clock errors."""

    first_year: int
    last_year: int

    @property
    def start(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def end(self) -> date:
        """The exclusive end date of the period."""
        return date(self.last_year + 1, 1, 1)

    def holds(self, timestamp: Column) -> Column:
        start, end = (
            F.lit(day).cast("timestamp_ntz") for day in (self.start, self.end)
        )
        return (timestamp >= start) & (timestamp < end)

    def week_of(self, timestamp: Column) -> Column:
        """Return the zero-based week index, counted in seven-day intervals from the start of the period."""
        return F.floor(F.datediff(timestamp.cast("date"), F.lit(self.start)) / 7)

    def hour_of(self, timestamp: Column) -> Column:
        """Return the zero-based hour index from the start of the period, treating every day as 24 hours."""
        return F.datediff(timestamp.cast("date"), F.lit(self.start)) * 24 + F.hour(
            timestamp
        )

    def date_of_hour(self, hour: Column) -> Column:
        """Convert an hour index from :meth:`hour_of` to its date."""
        return F.date_add(F.lit(self.start), F.floor(hour / 24).cast("int"))

    def hours(self) -> TimeAxis:
        """Return an hourly time axis spanning the period."""
        return TimeAxis(
            "z", 0, 24 * (self.end - self.start).days - 1, step_of=self.hour_of
        )


DAY_OF_MONTH = TimeAxis("z", 1, 31, step_of=F.dayofmonth, folds=True)
DAY_OF_YEAR = TimeAxis("z", 1, 366, step_of=F.dayofyear, folds=True)
HOUR_OF_WEEK = TimeAxis("z", 0, 167, wraps=True, step_of=times.hour_of_week, folds=True)

# The study area, 74.50 W to 73.69 W and 40.50 N to 40.91 N, at resolutions of about 1 km, 100 m and 10 m.
CITY_GRID = Grid(0.01, Axis("x", -7450, -7370), Axis("y", 4050, 4090))
STREET_GRID = Grid(0.001, Axis("x", -74500, -73691), Axis("y", 40500, 40909))
KERB_GRID = Grid(0.0001, Axis("x", -745000, -736901), Axis("y", 405000, 409099))

MONTH_CUBE = CITY_GRID.over(DAY_OF_MONTH)
STUDY_PERIOD = Period(2009, 2012)
