"""Default Spark configuration and session builder."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Python call-site capture, per-session class loader isolation and full plan formatting
    # add fixed overhead to every step, and the iterative jobs run hundreds of steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Iterations, grid search points and batches repeat the same plans; cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming deduplication state outgrows the heap; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "earshot", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using ``DEFAULT_SPARK_CONF``, overridden by ``settings``.

    Resource sizing is left to ``spark-submit``.
    """
    conf = DEFAULT_SPARK_CONF | dict(settings or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
