"""Write-once point storage with balanced, spatially clustered partitions that range queries can prune.

The folder contains ``parts``, a Parquet table partitioned by ``part_id``, and ``index``, which is written last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.functions.curves import hilbert_key
from kerbheat.functions.geometry import Box
from kerbheat.operators.zones import points_in_rectangle
from kerbheat.plans.ranking import assign_even_buckets
from kerbheat.sources.storage import literal_path

_POINT_SCHEMA = "trip_id bigint, lon double, lat double, part_id bigint"


def write_spatial_store(
    points: DataFrame, folder: str, num_partitions: int = 64
) -> None:
    """Write the ``trip_id``, ``lon`` and ``lat`` columns of ``points`` to a new ``folder``.

    Partitions are contiguous ranges in Hilbert curve order. Their row counts differ by at most one, so a heavily
    repeated position can span several partitions.
    """
    keyed_df = points.select(
        "trip_id", "lon", "lat", hilbert_key(F.col("lon"), F.col("lat")).alias("key")
    )
    partitioned_df = assign_even_buckets(
        keyed_df, ["key", "trip_id"], "part_id", lambda _: num_partitions
    )
    partitioned_df.drop("key").write.partitionBy("part_id").parquet(f"{folder}/parts")
    extent = Box.around(F.col("lon"), F.col("lat"), 0).envelope()
    stored_df = read_spatial_store(points.sparkSession, folder)
    stored_df.groupBy("part_id").agg(
        F.count("*").alias("point_count"), *extent
    ).write.parquet(f"{folder}/index")


def read_spatial_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored points. Filtering on ``part_id`` enables partition pruning."""
    return spark.read.schema(_POINT_SCHEMA).parquet(literal_path(f"{folder}/parts"))


def read_partition_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``point_count`` and bounding box of each non-empty partition."""
    return spark.read.parquet(literal_path(f"{folder}/index"))


def read_points_in_rectangle(
    spark: SparkSession, folder: str, rectangle: str
) -> DataFrame:
    """Read the points inside ``rectangle``, boundary included, scanning only partitions that intersect it."""
    matching_partitions = read_partition_index(spark, folder).filter(
        Box.of().touches(Box.from_text(rectangle))
    )
    partition_filter = F.col("part_id").isin(
        [row.part_id for row in matching_partitions.select("part_id").collect()]
    )
    return points_in_rectangle(
        read_spatial_store(spark, folder).filter(partition_filter), rectangle
    )
