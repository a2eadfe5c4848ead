"""Spark session setup and the default settings the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Split skewed join partitions across tasks, even at the cost of an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows that share a class or another hot key compress very well. At the default 256 MB, a
    # partition could need gigabytes to sort and still be below the threshold for splitting.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # A shuffled row often expands to dozens of triples, so use smaller partitions than the default.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Reading and aggregating the dictionary-encoded log takes over 10x its on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    # The JVM and each Python worker hold multiple copies of Arrow batches of long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Adjacent triples repeat long IRIs, which zstd compresses several times better than Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # The log is partitioned by graph and version; listing one partition does not justify a task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streaming state retains every change id, so it must not be limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    # Plans contain expressions for every source column; capturing each call site is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session, preserving explicitly set values."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("graphlift")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
