"""Export polygons as newline-delimited GeoJSON for mapping tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_geojson(polygons_df: DataFrame, folder: str) -> None:
    """Write one feature per row to a new folder, with ``rings`` as its geometry and other columns as properties."""
    polygons_df.select(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Polygon").alias("type"), F.col("rings").alias("coordinates")
        ).alias("geometry"),
        F.struct(*(name for name in polygons_df.columns if name != "rings")).alias(
            "properties"
        ),
    ).write.json(folder)
