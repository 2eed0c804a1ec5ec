"""Small DataFrames built from driver-side values, such as a fitted model's parameters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` as a local relation embedded in the query plan.

    From a plain list Spark would build an RDD of unknown size that needs Python workers every time it is read.
    """
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
