"""Column expressions shared by the corpus operators, and helpers for passing input columns through unchanged."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BYTES = 16


def text_column(name: str = "text") -> Column:
    """Cast a column to string, since an all-null column may be read from a file with a different type."""
    return F.col(name).cast("string")


def fingerprint(value: Column) -> Column:
    """Return 128 bits of a text's SHA-256 as a compact shuffle key. Null maps to a fixed key, so joins are null-safe."""
    return F.coalesce(
        F.unhex(F.substring(F.sha2(value, 256), 1, 2 * KEY_BYTES)),
        F.lit(bytes(KEY_BYTES)),
    )


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def ascii_lower(value: Column) -> Column:
    """Lowercase A-Z in ``value``, leaving all other characters unchanged."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def stash_input_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add ``working_columns`` to ``df`` and rename its input columns to internal aliases to avoid name collisions."""
    aliases = [_stash_alias(index) for index in range(len(df.columns))]
    return df.select("*", *working_columns.values()).toDF(*aliases, *working_columns)


def stashed_column_name(df: DataFrame, name: str) -> str:
    """Return the alias that :func:`stash_input_columns` assigns to column ``name`` of ``df``."""
    return _stash_alias([column.lower() for column in df.columns].index(name))


def restore_input_columns(
    stashed_df: DataFrame, input_df: DataFrame, *result_columns: str
) -> DataFrame:
    """Restore the ``input_df`` columns still in ``stashed_df`` and append ``result_columns``.

    Result columns replace input columns of the same name.
    """
    available = set(stashed_df.columns)
    input_columns = [
        F.col(_stash_alias(index)).alias(name)
        for index, name in enumerate(input_df.columns)
        if _stash_alias(index) in available and name.lower() not in result_columns
    ]
    return stashed_df.select(*input_columns, *result_columns)


def _stash_alias(index: int) -> str:
    return f"_input_{index}"
