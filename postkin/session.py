"""SparkSession builder with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even when that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints that no DataFrame references any more. Long-running streams need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics arrive as listener events, which must not be dropped when task events flood the queue.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # A micro-batch has more stages than the default codegen cache holds, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "postkin", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session; master, memory and `spark.checkpoint.dir` come from the cluster unless given."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
