"""Versioned Parquet tables with atomic, idempotent batch commits.

Overwriting Parquet in place is not atomic. Instead, each batch writes the affected partitions to new directories
and then creates one small commit file listing the current directories and the applied batches. A failure before
that point leaves every table unchanged. A store supports one writer at a time. A writer deletes its own files once
none of the last ``spark.kerbheat.keptVersions`` commits references them, and never deletes pre-existing files.
"""

import json
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbheat.plans.literals import create_literal_table
from kerbheat.plans.parallel import run_concurrently
from kerbheat.sources import storage

RETAINED_VERSIONS_CONF_KEY = "spark.kerbheat.keptVersions"

_DEFAULT_RETAINED_VERSIONS = 16
_MOST_PIECES = 32


class BatchId(NamedTuple):
    """Identifies a batch of changes. Batch numbers increase monotonically within each ``source``."""

    source: str
    number: int


class TableSpec(NamedTuple):
    """A table definition. ``partition`` is a SQL expression giving an integer partition key of moderate cardinality."""

    name: str
    schema: str
    partition: str = "0"

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``. Triggers a Spark job."""
        return df.agg(F.collect_set(F.expr(self.partition))).first()[0]


class TableChange(NamedTuple):
    """A write that adds ``rows`` to a table and drops its ``replaced`` partitions and ``absorbed`` directories."""

    table: TableSpec
    rows: DataFrame
    replaced: Collection[int] = ()
    absorbed: Collection[str] = ()


def month_partition_expr(column: str) -> str:
    """Return a SQL expression that partitions by the calendar month of ``column``, e.g. 201201."""
    return f"year({column}) * 100 + month({column})"


class VersionedStore:
    """The tables in ``folder``, as of the latest commit at construction time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._state = {"version": 0, "applied": {}, "pieces": []}
        if latest := self._latest_commit():
            self._state = json.loads(
                storage.read_text(spark, f"{folder}/commits/{latest}")
            )
        self._own_paths: set[str] = set()
        self._needed_paths = deque(
            maxlen=max(
                int(
                    spark.conf.get(
                        RETAINED_VERSIONS_CONF_KEY, str(_DEFAULT_RETAINED_VERSIONS)
                    )
                ),
                1,
            )
        )

    def has_applied(self, batch: BatchId) -> bool:
        return self._state["applied"].get(batch.source, -1) >= batch.number

    def current_folders(
        self, table: TableSpec, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's current data directories. Any others are obsolete once no reader needs them."""
        return [
            self._path(name, partition, write_id)
            for name, partition, write_id in self._state["pieces"]
            if name == table.name and (partitions is None or partition in partitions)
        ]

    def read(
        self, table: TableSpec, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. The DataFrame is valid while its version is retained."""
        return self._read(table, self.current_folders(table, partitions))

    def appended(
        self,
        table: TableSpec,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> TableChange:
        """Build a change that appends ``df``, applying the optional ``transform`` to all rows being written.

        If repeated appends have fragmented a partition, its small directories are compacted in the same write. A
        directory is only merged into one at least twice its size, so most of the table is not rewritten.
        """
        folders_by_partition = defaultdict(list)
        folders_to_compact = []
        for name, partition, write_id in self._state["pieces"]:
            if name == table.name:
                folders_by_partition[partition].append(
                    self._path(name, partition, write_id)
                )
        for folders in folders_by_partition.values():
            if len(folders) >= _MOST_PIECES:
                sizes, folders = zip(
                    *sorted(
                        (storage.get_total_bytes(self._spark, folder), folder)
                        for folder in folders
                    )
                )
                eligible_counts = [
                    count
                    for count, total in enumerate(accumulate(sizes), 1)
                    if total >= 2 * sizes[count - 1]
                ]
                folders_to_compact += folders[: max(eligible_counts, default=0)]
        existing_df = self._read(table, folders_to_compact)
        combined_df = existing_df.unionByName(df.select(existing_df.columns))
        return TableChange(
            table,
            transform(combined_df) if transform else combined_df,
            absorbed=folders_to_compact,
        )

    def upserted(
        self, table: TableSpec, df: DataFrame, keys: Sequence[str]
    ) -> TableChange:
        """Build a change that upserts ``df`` on ``keys``. The keys must determine the partition."""
        affected_partitions = table.partitions_of(df)
        unchanged_df = self.read(table, affected_partitions).join(
            df, list(keys), "left_anti"
        )
        return TableChange(table, unchanged_df.unionByName(df), affected_partitions)

    def commit(self, batch: BatchId, *changes: TableChange) -> None:
        """Atomically commit the changes, one per table. Does nothing if the batch was already applied."""
        if self.has_applied(batch):
            return
        version = self._state["version"] + 1
        commit_file = f"{version:010d}.json"
        write_id = f"{version:010d}-{uuid.uuid4().hex}"
        written_partitions = run_concurrently(
            self._spark, lambda change: self._write(change, write_id), changes
        )
        replaced_partitions = {
            (change.table.name, partition)
            for change in changes
            for partition in change.replaced
        }
        compacted_folders = {folder for change in changes for folder in change.absorbed}
        manifest = [
            entry
            for entry in self._state["pieces"]
            if (entry[0], entry[1]) not in replaced_partitions
            and self._path(*entry) not in compacted_folders
        ]
        for change, partitions in zip(changes, written_partitions):
            manifest += [
                (change.table.name, partition, write_id) for partition in partitions
            ]
        applied_batches = {**self._state["applied"], batch.source: batch.number}
        state = {"version": version, "applied": applied_batches, "pieces": manifest}
        if self._latest_commit() > commit_file:
            raise FileExistsError(f"another writer has committed to {self._folder}")
        storage.create_text(
            self._spark, f"{self._folder}/commits", commit_file, json.dumps(state)
        )
        self._state = state

        current_paths = {f"{self._folder}/commits/{commit_file}"}
        self._own_paths |= current_paths | {
            f"{self._folder}/{change.table.name}/{write_id}" for change in changes
        }
        self._own_paths |= {
            self._path(*entry) for entry in manifest if entry[2] == write_id
        }
        current_paths |= {self._path(*entry) for entry in manifest}
        self._keep(current_paths | {path.rpartition("/")[0] for path in current_paths})

    def _keep(self, paths: set[str]) -> None:
        """Record a new version's ``paths``, then delete this writer's paths that no retained version references."""
        self._needed_paths.append(paths)
        for path in self._own_paths.difference(*self._needed_paths):
            storage.delete_owned_path(self._spark, path)
            self._own_paths.remove(path)

    def _latest_commit(self) -> str:
        names = storage.list_names(self._spark, f"{self._folder}/commits")
        return max((name for name in names if not storage.is_hidden(name)), default="")

    def _path(self, table_name: str, partition: int, write_id: str) -> str:
        return f"{self._folder}/{table_name}/{write_id}/part={partition}"

    def _read(self, table: TableSpec, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_literal_table(self._spark, [], table.schema)
        return self._spark.read.schema(table.schema).parquet(
            *map(storage.literal_path, folders)
        )

    def _write(self, change: TableChange, write_id: str) -> list[int]:
        """Write a change's rows to a new directory and return the partitions written."""
        table = change.table
        output_path = f"{self._folder}/{table.name}/{write_id}"
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        ]
        change.rows.select(
            *columns, F.expr(table.partition).alias("part")
        ).write.partitionBy("part").parquet(output_path)
        values = (
            storage.parse_partition_value(name, "part")
            for name in storage.list_names(self._spark, output_path)
        )
        return [int(value) for value in values if value]
