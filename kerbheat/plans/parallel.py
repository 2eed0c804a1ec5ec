"""Helpers for partitioning, chunking data within a task and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHUNK_SETTING = "spark.kerbheat.chunkRows"

_TASKS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULT_CHUNK_ROWS = 250_000
_MAX_CONCURRENT_JOBS = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_TASKS_SETTING))


@contextmanager
def using_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session setting. A streaming query started inside the block keeps the override."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily override the value returned by :func:`get_shuffle_partitions`."""
    return using_setting(spark, _TASKS_SETTING, num_partitions)


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a table of bounded size by ``keys`` across all cores, before a step that is expensive per row.

    Adaptive query execution coalesces partitions by byte size and would run such a step in very few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def get_chunk_rows(spark: SparkSession) -> int:
    """Return ``spark.kerbheat.chunkRows``, the approximate number of rows a Python worker holds in memory at once."""
    return int(spark.conf.get(CHUNK_SETTING, str(_DEFAULT_CHUNK_ROWS)))


def iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Combine a task's record batches into non-empty tables. All but the last have just over ``size`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows > size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that one job's last tasks overlap with the next job's first.

    The first failure is raised once the running actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
