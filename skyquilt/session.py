"""Spark session setup tuned for these jobs. Results do not depend on any of the settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SCAN_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many steps, whose generated code would soon be evicted from the default 100-class codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
}

# These apply unless overridden by the cluster configuration or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default 4,096-row scan batch takes gigabytes per task for 120x120 cubes, and no reader option overrides it.
    SCAN_BATCH_SETTING: "256",
    # Lets a task write accepted and rejected rows, or a few shards, without sorting pixels first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The streaming queries keep state for every file seen, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    session_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("skyquilt").config(map=session_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if name not in session_settings and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
