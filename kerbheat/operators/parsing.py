"""Parse raw text from taxi meters and zone files into typed columns.

Every operator preserves the other columns and takes ``on_error`` for null or malformed text: ``drop`` filters the
row out, ``keep`` sets the parsed columns to null, and ``fail`` stops the job with an error that includes the value.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.functions.geometry import (
    Box,
    parse_number_at,
    numbers_pattern,
    is_valid_lon_lat,
    strip_parentheses,
)
from kerbheat.functions.logic import all_of
from kerbheat.functions.times import parse_time

OnError = Literal["drop", "keep", "fail"]


class _ParsedField(NamedTuple):
    """The values parsed from the column ``source``, and the condition under which they are valid."""

    source: str
    values: dict[str, Column]
    valid: Column


def parse_points(
    rows: DataFrame,
    source: str = "pickup_point",
    on_error: OnError = "drop",
    prefix: str = "",
) -> DataFrame:
    """Add ``lon`` and ``lat``, with ``prefix`` before their names, from text such as ``(-73.98,40.75)``."""
    staged, point = _stage_point(rows, source, prefix)
    return _apply_error_policy(staged, rows.columns, [point], on_error)


def parse_times(
    rows: DataFrame, source: str = "pickup_time", on_error: OnError = "drop"
) -> DataFrame:
    """Add the wall-clock time ``ts``, in whole seconds, from text such as ``2012-01-15 18:04:09``."""
    staged, time = _stage_time(rows, source)
    return _apply_error_policy(staged, rows.columns, [time], on_error)


def parse_events(
    rows: DataFrame,
    point_col: str = "pickup_point",
    time_col: str = "pickup_time",
    on_error: OnError = "drop",
) -> DataFrame:
    """Add ``lon``, ``lat`` and ``ts``: the location and time of a pickup or drop-off."""
    staged, parsed_point = _stage_point(rows, point_col, "")
    staged, parsed_time = _stage_time(staged, time_col)
    return _apply_error_policy(
        staged, rows.columns, [parsed_point, parsed_time], on_error
    )


def parse_rectangles(
    rows: DataFrame, source: str = "rectangle", on_error: OnError = "drop"
) -> DataFrame:
    """Add ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat`` from the text of any two opposite corners."""
    corner_cols = ["_lon1", "_lat1", "_lon2", "_lat2"]
    lon1, lat1, lon2, lat2 = map(F.col, corner_cols)
    bounds = Box.from_corners(lon1, lat1, lon2, lat2).columns()
    rectangle = _ParsedField(
        source, bounds, is_valid_lon_lat(lon1, lat1) & is_valid_lon_lat(lon2, lat2)
    )
    return _apply_error_policy(
        _stage_numbers(rows, F.col(source), corner_cols),
        rows.columns,
        [rectangle],
        on_error,
    )


def _stage_numbers(
    rows: DataFrame, text: Column, output_cols: Sequence[str]
) -> DataFrame:
    validated_text = F.when(
        F.col("_text").rlike(numbers_pattern(len(output_cols))), F.col("_text")
    )
    numbers = {
        name: parse_number_at(F.col("_text"), position)
        for position, name in enumerate(output_cols)
    }
    return (
        rows.withColumn("_text", text)
        .withColumn("_text", validated_text)
        .withColumns(numbers)
    )


def _stage_point(
    rows: DataFrame, source: str, prefix: str
) -> tuple[DataFrame, _ParsedField]:
    staged = _stage_numbers(rows, strip_parentheses(F.col(source)), ["_lon", "_lat"])
    lon, lat = F.col("_lon"), F.col("_lat")
    return staged, _ParsedField(
        source, {f"{prefix}lon": lon, f"{prefix}lat": lat}, is_valid_lon_lat(lon, lat)
    )


def _stage_time(rows: DataFrame, source: str) -> tuple[DataFrame, _ParsedField]:
    time = F.col("_ts")
    return rows.withColumn("_ts", parse_time(F.col(source))), _ParsedField(
        source, {"ts": time}, time.isNotNull()
    )


def _apply_error_policy(
    staged: DataFrame,
    input_cols: list[str],
    fields: list[_ParsedField],
    on_error: OnError,
) -> DataFrame:
    """Apply the error policy and emit the parsed values through a one-row generator.

    Predicate pushdown inlines a projected expression into every filter pushed past it, which would parse each
    row several times. Catalyst does not push a filter past the generator that produces the filtered column.
    """
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}"
        )
    values = {
        name: F.when(field.valid, value) if on_error == "keep" else value
        for field in fields
        for name, value in field.values.items()
    }
    parsed_row = F.array(
        F.struct(*(value.alias(name) for name, value in values.items()))
    )
    if on_error == "drop":
        parsed_row = F.when(all_of(field.valid for field in fields), parsed_row)
    elif on_error == "fail":
        for field in fields:
            message = F.format_string(f"malformed {field.source}: '%s'", field.source)
            parsed_row = F.when(field.valid, parsed_row).otherwise(
                F.raise_error(message)
            )
    return staged.select(
        *(name for name in input_cols if name not in values), F.inline(parsed_row)
    )
