"""SparkSession builder for standalone runs, and configuration the jobs apply to any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Spark sends Python Arrow batches of up to 64 MB, and both sides hold several buffers of that size.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset when using `spark-submit`.

    The jobs work with any session. This one stores streaming state in RocksDB, because the streams
    never evict reports from state and would outgrow the heap.
    """
    builder = SparkSession.builder.appName("platewatch")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it has been set explicitly."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_ARROW_BATCH_BYTES))
