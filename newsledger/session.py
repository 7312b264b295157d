"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Speculative execution would duplicate calls to the paid search service.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and batch loops reuse the same plans, whose generated code exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partitions are configured by spark-submit or ``settings``."""
    return (
        SparkSession.builder.appName("newsledger")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
