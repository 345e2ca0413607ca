"""SparkSession builder with the recommended settings. The jobs also run in sessions without them."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Adaptive query execution splits skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, parallel file listing uses one task per path, which is nearly all overhead for hourly files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A run exceeds the default codegen cache size of 100 classes, and streams reuse them across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "dewline", master: str | None = None, **overrides: str
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SPARK_CONF | overrides
    )
    return (builder.master(master) if master else builder).getOrCreate()
