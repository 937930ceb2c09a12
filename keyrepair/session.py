"""SparkSession factory with defaults tuned for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# These settings don't affect results, so the jobs also work with any other session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs run many similar stages; the default of 100 entries would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions come from ``spark-submit``."""
    conf = DEFAULT_SETTINGS | (overrides or {})
    return SparkSession.builder.appName("keyrepair").config(map=conf).getOrCreate()
