"""SparkSession builders for the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "plaudit", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that uses the master configured by spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int = 8, driver_memory: str = "6g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for many short stages."""
    local_options = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": driver_memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    return build_session(options={**local_options, **(options or {})})
