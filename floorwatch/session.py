"""SparkSession builder with default settings tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on any of these; they only affect speed, memory and display.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this supports Parquet predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Store streaming state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A micro-batch can overflow the default codegen cache, evicting classes the next one needs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allow small inputs to be read in parallel.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit `master` when launching with spark-submit."""
    builder = SparkSession.builder.appName("floorwatch").config(
        map=SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
