"""A SparkSession with the settings these jobs are designed for.

Adaptive execution re-plans joins and shuffles from measured sizes (broadcasts
only what turns out small, splits skewed partitions, coalesces tiny ones);
timestamps are read and rendered in UTC; the checkpoint folder must be shared
by all executors; large streaming state goes to RocksDB.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove reliable checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "workforce", checkpoint_dir: str | None = None, **extra: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED` settings plus ``extra`` overrides.

    ``checkpoint_dir`` is applied only when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
