"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates hundreds of classes, and any evicted from the cache must be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Text is expensive to process relative to its size, so even small shuffle partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from spark-submit or ``overrides``."""
    return (
        SparkSession.builder.appName("postlens")
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )
