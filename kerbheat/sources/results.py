"""Read and write result folders of headerless CSV files in which line order is significant."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbheat.sources import storage

CSV_PART_GLOB = "part-*.csv*"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df``, overwriting any previous result. Sort order is preserved across part files in name order."""
    storage.check_safe_to_overwrite(df.sparkSession, folder, CSV_PART_GLOB)
    df.write.csv(folder, mode="overwrite", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a result folder. Row order is not guaranteed."""
    return spark.read.csv(storage.literal_path(folder), schema=schema, **_CSV_OPTIONS)


def read_csv_with_line_numbers(
    spark: SparkSession, folder: str, schema: str
) -> DataFrame:
    """Read a result folder and add a 1-based ``line_no`` that runs across all of its files.

    Lines are numbered within each file split, so only the per-split row counts are shuffled to a single partition.
    """
    df = read_csv(spark, folder, schema)
    split_key = F.struct("_metadata.file_name", "_metadata.file_block_start").alias(
        "_split"
    )
    keyed_df = df.select(
        "*", split_key, F.monotonically_increasing_id().alias("_serial")
    )
    split_offset = F.sum("count").over(Window.orderBy("_split")) - F.col("count")
    offsets_df = (
        keyed_df.groupBy("_split")
        .count()
        .select("_split", split_offset.alias("_earlier"))
    )
    numbered_df = keyed_df.withColumn(
        "_place", F.row_number().over(Window.partitionBy("_split").orderBy("_serial"))
    )
    line_no = (F.col("_earlier") + F.col("_place")).alias("line_no")
    return numbered_df.join(F.broadcast(offsets_df), "_split").select(
        line_no, *df.columns
    )
