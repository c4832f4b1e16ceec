"""SparkSession setup for running the jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative jobs reuse the same generated code many times and plan small queries in quick succession.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_DEFAULTS = {
    # Start with many shuffle partitions and let adaptive query execution coalesce them to fit the data size.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming queries keep state per product, device or line, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode."""
    return master == "local" or master.startswith("local[")


def create_session(
    app_name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` and ``spark-submit`` options overriding the defaults."""
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    defaults = (
        DEFAULTS
        if is_local(conf.get("spark.master", "local"))
        else DEFAULTS | CLUSTER_DEFAULTS
    )
    for key, value in defaults.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
