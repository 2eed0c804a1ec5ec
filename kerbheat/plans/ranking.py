"""Distributed ranking that never shuffles a whole table into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.plans.joins import lookup_join
from kerbheat.plans.lineage import materialise


def rank_top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows of each ``by`` group, sorted by ``order_by``, with a 1-based ``rank``.

    If ``k`` is ``None``, all rows are ranked. Otherwise Spark limits each partition to ``k`` rows per group before
    the shuffle, so a very large group adds no cost.
    """
    if k is None:
        return _rank_all_rows(df, order_by, by)
    if not by:
        df = df.orderBy(*order_by).limit(k)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``, as ``output_col``.

    Rows are range-partitioned and numbered within each partition, then shifted by a per-partition offset.
    """
    id_cols = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed = materialise(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = indexed.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offset = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_last")
    with_offsets = indexed.join(
        F.broadcast(partition_stats.select("_part", offset.alias("_shift"))), "_part"
    )
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def assign_even_buckets(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    num_buckets_fn: Callable[[int], int],
) -> DataFrame:
    """Split ``df``, sorted by ``order_by``, into buckets whose sizes differ by at most one row.

    The 0-based bucket ID is added as ``output_col``. ``num_buckets_fn`` maps the row count to the number of buckets.
    """
    numbered = with_row_number(
        df.withColumn("_origin", F.spark_partition_id()),
        [*order_by, "_origin"],
        output_col,
    )
    total_rows = max(numbered.count(), 1)
    scaled_index = (F.col(output_col) - 1).cast("decimal(18,0)") * num_buckets_fn(
        total_rows
    )
    return numbered.withColumn(
        output_col, F.call_function("div", scaled_index, F.lit(total_rows))
    ).drop("_origin")


def _rank_all_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    numbered = with_row_number(df, [*by, *order_by], "rank")
    if not by:
        return numbered
    # Wrap the group key in a struct to make the join null-safe.
    numbered = numbered.withColumn("_group", F.struct(*by))
    group_offsets = numbered.groupBy("_group").agg(
        (F.min("rank") - 1).alias("_earlier")
    )
    ranked = lookup_join(numbered, group_offsets, ["_group"])
    return ranked.select(*df.columns, (F.col("rank") - F.col("_earlier")).alias("rank"))
