"""Join strategies for large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import get_shuffle_partitions

BROADCAST_SETTING = "spark.kerbheat.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_WORD_BYTES = 8
_SKEW_SAMPLE_FRACTION = 0.01
_STREAM_SALTS = 16
_MIN_BLOOM_FILTER_WORDS = 1024
_BLOOM_FILTER_BITS_PER_KEY = 3


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's ``spark.kerbheat.maxBroadcastBytes``."""
    return size_bytes <= _get_broadcast_limit(spark)


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the uncompressed size in bytes of each row of ``df``."""
    return sum(
        (_value_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(_WORD_BYTES),
    )


def measure_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of ``df`` in bytes. Triggers a Spark job."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Equi-join ``rows``, whose join keys may be heavily skewed, to ``lookup``.

    ``lookup`` is broadcast if it fits the broadcast limit; otherwise both sides are shuffled with skewed keys salted.
    ``lookup_bytes`` is a known upper bound on its size. If omitted, ``lookup`` is checkpointed and measured.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if lookup_bytes is None:
        lookup = materialise(lookup)
        lookup_bytes = measure_bytes(lookup)
    if fits_broadcast(rows.sparkSession, lookup_bytes):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def bounded_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`lookup_join` for a ``lookup`` with fixed-width columns and at most ``max_rows`` rows."""
    return lookup_join(
        rows, lookup, keys, how, max_rows * (len(lookup.columns) + 1) * _WORD_BYTES
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each skewed key of ``rows`` in proportion to its share of the rows.

    Only the ``lookup`` rows of skewed keys are replicated. Skew is detected from ``counts``, the row ``count`` per
    key, or by an extra pass over ``rows`` if that is omitted. A stream's key distribution isn't known in advance,
    so for streaming input every key gets the same number of salts.
    """
    keys = list(keys)
    if rows.isStreaming:
        num_salts = F.lit(_STREAM_SALTS)
    else:
        skewed_keys = F.broadcast(_find_skewed_keys(rows, keys, counts))
        rows, lookup = rows.join(skewed_keys, keys, "left"), lookup.join(
            skewed_keys, keys, "left"
        )
        num_salts = F.coalesce("_salts", F.lit(1))
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Hashing the partition ID spreads exact duplicates across salts and stays deterministic on task retries.
    salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), num_salts)
    rows = rows.withColumn("_salt", salt).drop("_salts")
    lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return rows.join(lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def mark_possible_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true for rows whose ``keys`` occur in ``lookup`` and for a few false positives.

    ``rows`` isn't shuffled. The keys go into a Bloom filter, stored as a table of 64-bit words capped at the
    broadcast limit, so more keys only raise the false positive rate. Key types must match on both sides.
    """
    num_words = max(
        _get_broadcast_limit(rows.sparkSession) // (3 * _WORD_BYTES),
        _MIN_BLOOM_FILTER_WORDS,
    )
    word_index = F.pmod(F.xxhash64(*keys), F.lit(num_words))
    mask = F.lit(0).cast("long")
    for i in range(_BLOOM_FILTER_BITS_PER_KEY):
        bit_index = F.pmod(F.shiftright(F.hash(*keys), 6 * i), F.lit(64))
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed.select(
        *rows.columns,
        F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(output_col)
    )


def filter_possible_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by :func:`mark_possible_matches`, so that a join with ``lookup`` shuffles only those."""
    return (
        mark_possible_matches(rows, lookup, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def with_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, an aggregate with one row per ``by`` group, to ``rows``.

    Without grouping columns the single row is added as a scalar subquery, so the plan stays lazy and needs no join.
    """
    if by:
        return rows.join(summary, list(by))
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _find_skewed_keys(
    rows: DataFrame, keys: list[str], counts: DataFrame | None
) -> DataFrame:
    """Return the keys that would fill more than half a shuffle partition, with the number of salts for each.

    The result always has fewer rows than twice the number of partitions. Sampling affects only how work is
    distributed, never which rows are joined.
    """
    num_buckets = 2 * get_shuffle_partitions(rows.sparkSession)
    if counts is None:
        counts = (
            rows.select(keys)
            .sample(_SKEW_SAMPLE_FRACTION, seed=0)
            .groupBy(keys)
            .count()
        )
    key_counts = counts.select(*keys, F.col("count").alias("_load"))
    counts_with_total = with_summary(
        key_counts, key_counts.agg(F.sum("_load").alias("_total"))
    )
    num_salts = F.ceil(F.col("_load") * num_buckets / F.col("_total")).cast("int")
    return materialise(
        counts_with_total.select(*keys, num_salts.alias("_salts")).filter(
            F.col("_salts") > 1
        )
    )


def _value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StringType | BinaryType):
        return (
            F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 2 * _WORD_BYTES
        )
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype),
            2 * _WORD_BYTES,
        )
    if isinstance(dtype, ArrayType):
        overhead_bytes = F.lit(2 * _WORD_BYTES).cast("long")
        total_bytes = F.aggregate(
            value,
            overhead_bytes,
            lambda acc, x: acc + _value_bytes(x, dtype.elementType),
        )
        return F.coalesce(total_bytes, overhead_bytes)
    return _WORD_BYTES
