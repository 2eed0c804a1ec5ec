"""Read and write trip files: ``;``-delimited text with no header or quoting.

An *archive* is a directory of trip files. A file too large for a single writer is stored as a subdirectory of
part files, named either ``<name>`` or ``file_name=<name>``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kerbheat.sources import storage

# Positional fields, up to the last one that any job reads. A line may have extra fields or be truncated.
TRIP_FILE_SCHEMA = StructType(
    [
        StructField("vendor_code", StringType()),
        StructField("pickup_time", StringType()),
        StructField("dropoff_time", StringType()),
        StructField("passenger_count", StringType()),
        StructField("trip_miles", StringType()),
        StructField("pickup_point", StringType()),
    ]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path``, which may be a glob pattern, into a ``line_text`` column."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line_text")


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into the columns of :data:`TRIP_FILE_SCHEMA`. Missing fields are null.

    Spark's CSV reader is not used because it fails on very wide lines and discards the raw line text.
    """
    fields = {
        field.name: F.get("_fields", index).cast(field.dataType)
        for index, field in enumerate(TRIP_FILE_SCHEMA)
    }
    raw_fields = F.split("line_text", ";", len(TRIP_FILE_SCHEMA) + 1)
    return lines.withColumn("_fields", raw_fields).withColumns(fields).drop("_fields")


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and split the rest into fields."""
    return split_fields(lines.filter(F.col("line_text") != ""))


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the trip files under ``path``, leaving all fields as strings."""
    return parse_trip_lines(read_lines(spark, path))


def stream_trips(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the trip files that land in ``folder``, parsed as in :func:`read_trips`."""
    reader = spark.readStream.schema("line_text string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return parse_trip_lines(reader.text(folder, recursiveFileLookup=True))


def list_archive(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each trip file name to its glob-escaped path. Raises ``FileNotFoundError`` if ``folder`` is missing."""
    if not storage.glob_exists(spark, storage.literal_path(folder)):
        raise FileNotFoundError(f"there is no archive {folder!r}")
    paths_by_name = {}
    for entry in storage.list_names(spark, folder):
        if not storage.is_hidden(entry):
            name = storage.parse_partition_value(entry, "file_name")
            paths_by_name[entry if name is None else name] = storage.literal_path(
                f"{folder}/{entry}"
            )
    return paths_by_name


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of an archive as ``file_name`` and ``line_text`` in a single scan."""
    depth = storage.depth(spark, folder)
    entry = F.split(
        F.regexp_replace("_metadata.file_path", "^[^:]*:(//[^/]*)?/", ""), "/"
    )[depth]
    name = F.col("file_name")
    partition_value = F.when(
        name.startswith("file_name="),
        _percent_decode(F.regexp_replace(name, "^file_name=", "")),
    )
    lines = spark.read.text(storage.literal_path(folder), recursiveFileLookup=True)
    named_lines = lines.select(
        _percent_decode(entry).alias("file_name"), F.col("value").alias("line_text")
    )
    return named_lines.withColumn("file_name", partition_value.otherwise(name))


def write_archive(lines: DataFrame, folder: str) -> None:
    """Write ``line_text`` to a new archive partitioned by ``file_name``. Nulls are written as empty lines.

    Each task writes its own part files, which avoids a shuffle and a single-writer bottleneck.
    """
    lines.select("file_name", "line_text").write.partitionBy("file_name").text(folder)


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
