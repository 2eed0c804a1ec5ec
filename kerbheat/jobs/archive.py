"""Ingestion and backfill jobs for an archive of trip files.

Output is partitioned by source file, so a file can be reloaded or rescored without affecting the others. Each
file is still read in parallel across the cluster, and several files are processed concurrently.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.functions.times import truncate_to_month
from kerbheat.operators.getis_ord import hot_cells
from kerbheat.operators.line_quality import classify_trips
from kerbheat.operators.parsing import parse_events
from kerbheat.plans.literals import create_literal_table
from kerbheat.plans.parallel import run_concurrently
from kerbheat.sources import storage
from kerbheat.sources.trip_files import list_archive, read_trips

_STATUS_OK = "ok"
_INGESTED_SCHEMA = """pickup_ts timestamp_ntz, lon double, lat double, rejected_text string,
    file_name string, status string, pickup_month date"""


def ingest_trip_files(
    spark: SparkSession,
    archive_path: str,
    table_path: str,
    only: Collection[str] | None = None,
) -> None:
    """Load all archive files, or those listed in ``only``, into a typed table partitioned by file, status and month.

    Valid pickups have status ``ok``; malformed lines are quarantined with the rejection reason as their status.
    Each file is read once and produces both in a single write. Reloading a file overwrites both.
    """
    files = list_archive(spark, archive_path)
    _check_files_exist(only or (), files)

    def ingest_file(name: str) -> None:
        is_valid = F.col("status") == _STATUS_OK
        ts = F.col("ts")
        typed_columns = {
            "pickup_month": truncate_to_month(ts),
            "pickup_ts": ts,
            "lon": F.col("lon"),
            "lat": F.col("lat"),
        }
        classified_df = classify_trips(read_trips(spark, files[name])).select(
            "status",
            *(
                F.when(is_valid, value).alias(column)
                for column, value in typed_columns.items()
            ),
            F.when(~is_valid, F.col("line_text")).alias("rejected_text"),
        )
        _replace(
            classified_df,
            _get_partition_path(table_path, name),
            partition_by=["status", "pickup_month"],
        )

    run_concurrently(
        spark, ingest_file, [name for name in files if only is None or name in only]
    )


def read_pickups(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the ingested pickups. Filters on ``pickup_month`` or ``file_name`` benefit from partition pruning."""
    pickups = _read(spark, table_path, _INGESTED_SCHEMA).filter(
        F.col("status") == _STATUS_OK
    )
    return pickups.select("pickup_ts", "lon", "lat", "file_name", "pickup_month")


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Read quarantined lines with their source file and rejection reason (``status``). Valid pickups are not scanned."""
    return (
        _read(spark, table_path, _INGESTED_SCHEMA)
        .filter(F.col("status") != _STATUS_OK)
        .select("status", "rejected_text", "file_name")
    )


def backfill_hot_cells(
    spark: SparkSession,
    archive_path: str,
    results_path: str,
    redo: Collection[str] = (),
) -> list[str]:
    """Write the 50 hottest cells for each file that has no complete result yet or is listed in ``redo``.

    Returns the names of the files that were scored.
    """
    files = list_archive(spark, archive_path)
    _check_files_exist(redo, files)

    def score_file(name: str) -> None:
        ranked_df = hot_cells(parse_events(read_trips(spark, files[name]))).select(
            "rank", "x", "y", "z", "gi_score"
        )
        _replace(ranked_df, _get_partition_path(results_path, name))

    pending = [
        name
        for name in files
        if name in redo
        or not storage.is_write_complete(spark, _get_partition_path(results_path, name))
    ]
    run_concurrently(spark, score_file, pending)
    return pending


def read_backfill(spark: SparkSession, results_path: str) -> DataFrame:
    """Read the backfilled hot cell rankings for all files."""
    return _read(
        spark,
        results_path,
        "rank bigint, x bigint, y bigint, z bigint, gi_score double, file_name string",
    )


def _check_files_exist(names: Collection[str], files: Collection[str]) -> None:
    if missing := sorted(set(names) - set(files)):
        raise FileNotFoundError(f"not in the archive: {missing}")


def _get_partition_path(table_path: str, file_name: str) -> str:
    return storage.build_partition_path(table_path, "file_name", file_name)


def _replace(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite one source file's partition, after checking that it contains no unrelated data."""
    storage.check_safe_to_overwrite(
        rows.sparkSession,
        folder,
        f"{partition_by[0]}=*" if partition_by else "part-*.parquet",
    )
    rows.write.parquet(folder, mode="overwrite", partitionBy=list(partition_by))


def _read(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    path = storage.literal_path(table_path)
    if not storage.glob_exists(spark, path):
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
