"""A Spark session for the command line. Library functions use whichever session they are given."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every id seen so far, which is too much to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs run many short plans. Cache their generated code, and don't record a call site for every column.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "marketlens") -> SparkSession:
    """Get or create the session. The master, memory and shared folder are left to ``spark-submit``."""
    return SparkSession.builder.config(map=SETTINGS).appName(app_name).getOrCreate()
