"""Read the corpus tables in a data directory, each stored as ``NAME.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic). Additional columns are allowed.
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
