"""SparkSession factory with the default configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "kerbheat", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
