"""Session settings for running the analytics on large panels."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on at scale:
# - adaptive execution re-plans joins (broadcast only when a side is measured small),
#   coalesces small shuffle partitions and splits skewed ones;
# - UTC keeps wall-clock arrival times and session dates aligned;
# - checkpoint files made by streaming micro-batches are removed once unreferenced.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def session(app_name: str = "eodlake", master: str | None = None, **extra: str) -> SparkSession:
    """A session with the settings above; ``extra`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
