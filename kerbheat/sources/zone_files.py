"""Read zone files: headerless, tab-delimited text with a rectangle string in the first field."""

from pyspark.sql import DataFrame, SparkSession


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw ``rectangle`` string from each non-blank line."""
    return spark.read.csv(path, schema="rectangle string", sep="\t", quote="")
