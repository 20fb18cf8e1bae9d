"""SparkSession factory with the recommended settings for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a cached result keeps all shuffle partitions and is written as tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cap listing parallelism; by default a batch of incoming files uses one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # The default, INT96, lacks the statistics that incremental jobs need to skip files by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Incremental jobs run the same plans for every batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark renders the whole plan as text on every AQE update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Capturing a call site for every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on the recommended settings."""
    builder = SparkSession.builder.appName("lurewatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
