"""SparkSession factory and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Without spark-submit, Spark would treat the process as an interactive shell.
_LOCAL_DEFAULTS = {"spark.app.name": "arqueo", "spark.ui.showConsoleProgress": "false"}
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Subscribers keep every event id in state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A ledger micro-batch generates more classes than the default codegen cache holds, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get the active session or create one, with ``overrides`` applied.

    The defaults above apply only to a new session, and only to keys not set by spark-submit or the site configuration.
    """
    settings = dict(overrides or {})
    if SparkSession.getActiveSession() is None:
        # SparkConf does not expose the spark-submit settings until the JVM has started.
        SparkContext._ensure_initialized(
            conf=SparkConf().setAll(list((_LOCAL_DEFAULTS | settings).items()))
        )
        settings = _DEFAULTS | dict(SparkConf().getAll()) | settings
    return SparkSession.builder.config(map=settings).getOrCreate()
