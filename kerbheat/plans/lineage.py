"""Reliable checkpoints and temporary tables for intermediate results that must survive executor loss."""

import os
import uuid
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kerbheat.sources.storage import literal_path, delete_owned_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_ENV_VAR = "KERBHEAT_SCRATCH_DIR"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that all executors can access.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session falls back to the ``KERBHEAT_SCRATCH_DIR``
    environment variable, then to a folder inside its warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = (
            os.environ.get(SCRATCH_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, for results that are reused or iterated on."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(
    df: DataFrame, folder: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new ``folder`` and read it back. Unlike a checkpoint, this allows column pruning."""
    df.write.options(**(options or {})).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(folder))


class Workspace:
    """A temporary directory in the shared folder, whose tables are deleted when the ``with`` block exits.

    Call :func:`materialise` on any result that outlives the block, so its lineage no longer depends on those tables.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        delete_owned_path(self._spark, self._folder)

    def new_path(self) -> str:
        """Return a unique path in the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(
        self, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Write ``df`` to a compressed Parquet table in the workspace and read it back."""
        return written(df, self.new_path(), {"compression": "zstd", **(options or {})})
