"""Fast approximate queries with known error, based on samples and sketches."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.functions.times import truncate_to_month
from kerbheat.grid import MONTH_CUBE, Grid
from kerbheat.operators.cells import count_by_cell
from kerbheat.operators.getis_ord import TOP_CELLS, score_sort_order
from kerbheat.operators.neighbourhoods import neighbourhood_sums
from kerbheat.operators.zones import count_by_zone, with_empty_zones
from kerbheat.plans.joins import lookup_join, with_summary
from kerbheat.plans.lineage import materialise
from kerbheat.plans.parallel import get_chunk_rows, iter_chunks
from kerbheat.plans.ranking import rank_top_k

_BUCKET_BITS = 16
_QUANTILE_ACCURACY = 10_000


def sample_lines(lines: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly ``1 / one_in`` of the rows per ``file_name``, rounded up, using a hash of ``line_id``.

    The rows with the lowest hashes are selected. To avoid sorting whole files, a histogram of the hashes locates
    the bucket containing the cutoff, and only that bucket is ranked.
    """
    line_hash = F.xxhash64(F.lit(seed), "line_id")
    hashed = lines.withColumns(
        {"_ticket": line_hash, "_bucket": F.shiftright(line_hash, 64 - _BUCKET_BITS)}
    )
    file_window = Window.partitionBy("file_name")
    bucket_size = F.col("count")
    sample_size = F.ceil(F.sum(bucket_size).over(file_window) / one_in)
    cutoff_buckets = (
        hashed.groupBy("file_name", "_bucket")
        .count()
        .withColumn(
            "_wanted",
            sample_size
            - F.sum(bucket_size).over(file_window.orderBy("_bucket"))
            + bucket_size,
        )
        .filter(F.col("_wanted").between(1, bucket_size))
    )
    sort_key = F.struct("_ticket", "line_id")
    cutoffs = (
        lookup_join(
            hashed.select("file_name", "_bucket", "_ticket", "line_id"),
            cutoff_buckets,
            ["file_name", "_bucket"],
        )
        .withColumn(
            "_place", F.row_number().over(file_window.orderBy("_ticket", "line_id"))
        )
        .filter(F.col("_place") == F.col("_wanted"))
        .select("file_name", sort_key.alias("_last"))
    )
    return (
        lookup_join(hashed, cutoffs, ["file_name"])
        .filter(sort_key <= F.col("_last"))
        .select(lines.columns)
    )


def sample_rows(df: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``1 / one_in``. Sample before parsing to reduce parsing cost."""
    return df.sample(1 / one_in, seed=seed)


def estimate_zone_counts(
    sample: DataFrame, zones: DataFrame, one_in: int = 10
) -> DataFrame:
    """Compute each zone's ``estimated_count`` and ``std_error`` from points sampled by :func:`sample_rows`."""
    estimate = F.col("point_count") * one_in
    return with_empty_zones(count_by_zone(sample, zones), zones).select(
        "rectangle",
        estimate.alias("estimated_count"),
        (math.sqrt(one_in - 1) * F.sqrt(estimate)).alias("std_error"),
    )


def estimate_busiest_blocks(
    sample: DataFrame, grid: Grid = MONTH_CUBE, one_in: int = 10, k: int = TOP_CELLS
) -> DataFrame:
    """Return the top ``k`` cells by neighbourhood ``estimated_sum``, from events sampled by :func:`sample_rows`."""
    sums = neighbourhood_sums(count_by_cell(sample, grid), grid)
    estimates = sums.select(
        *grid.keys, (F.col("neighbour_sum") * one_in).alias("estimated_sum")
    )
    return rank_top_k(estimates, score_sort_order(grid, "estimated_sum"), k).select(
        "rank", *estimates.columns
    )


def estimate_clip_envelope(events: DataFrame, tail: float = 0.005) -> DataFrame:
    """Estimate each month's median position and the bounds that exclude a ``tail`` fraction of points per side.

    The default GPS position (0,0) is ignored. Quantiles are computed with mergeable sketches and are always
    values observed in that month.
    """
    quantiles = {"low": tail, "median": 0.5, "high": 1 - tail}
    axes = ("lon", "lat")
    monthly_stats = (
        events.filter((F.col("lon") != 0) | (F.col("lat") != 0))
        .groupBy(truncate_to_month(F.col("ts")).alias("pickup_month"))
        .agg(
            F.count("*").alias("point_count"),
            *(
                F.percentile_approx(
                    axis, list(quantiles.values()), _QUANTILE_ACCURACY
                ).alias(axis)
                for axis in axes
            ),
        )
    )
    bounds = [
        F.col(axis)[i].alias(f"{name}_{axis}")
        for axis in axes
        for i, name in enumerate(quantiles)
    ]
    return monthly_stats.select("pickup_month", "point_count", *bounds)


def find_frequent_positions(
    points: DataFrame, one_in: int = 20_000, min_count: int = 3
) -> DataFrame:
    """Find frequently repeated exact positions (heavy hitters), each with an ``estimated_count``.

    Let E be the greater of ``min_count`` and ``1 / one_in`` of all points. Each chunk prunes the positions that
    account for less than ``1 / one_in`` of its rows, so the long tail of one-off positions is never shuffled and
    counts are underestimated by less than E. Every position with at least 2E points is reported, and none with
    fewer than E.
    """
    count_chunks = partial(
        _count_frequent_positions,
        size=get_chunk_rows(points.sparkSession),
        one_in=one_in,
    )
    partial_counts = points.select("lon", "lat").mapInArrow(
        count_chunks, "lon double, lat double, count_all bigint"
    )
    counts = materialise(
        partial_counts.groupBy("lon", "lat").agg(
            F.sum("count_all").alias("estimated_count")
        )
    )
    threshold = counts.agg(
        F.greatest(F.sum("estimated_count") / one_in, F.lit(min_count)).alias("floor")
    )
    return (
        with_summary(counts.dropna(), threshold)
        .filter(F.col("estimated_count") >= F.col("floor"))
        .drop("floor")
    )


def _count_frequent_positions(
    batches: Iterator[pa.RecordBatch], size: int, one_in: int
) -> Iterator[pa.RecordBatch]:
    """Count the frequent positions in each chunk, and total the remaining points under a null position."""
    for chunk in iter_chunks(batches, size):
        # Adding zero normalises -0.0 to 0.0; Arrow would otherwise treat them as different group keys.
        positions = pa.table(
            {name: pc.add(chunk[name], 0.0) for name in chunk.column_names}
        )
        counts = positions.group_by(chunk.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        frequent = counts.filter(pc.field("count_all") >= chunk.num_rows / one_in)
        remaining_count = (
            chunk.num_rows - pc.sum(frequent["count_all"], min_count=0).as_py()
        )
        yield from frequent.to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"count_all": remaining_count}], schema=frequent.schema
        )
