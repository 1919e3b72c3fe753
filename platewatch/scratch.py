"""Materialize intermediate results in the shared directory set by `spark.checkpoint.dir`.

Data stored there survives executor loss, so completed work is never recomputed.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from platewatch.sources.folders import TempDirManager

_PARTITIONS_PER_NARROW_FILE = 32

# Tracks the temp directories of the innermost active `drops_intermediates` call.
_intermediate_dirs: ContextVar[TempDirManager] = ContextVar("intermediates")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return TempDirManager().new_path(spark, _get_checkpoint_dir(spark), purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet gives Spark accurate size statistics for join planning and
    supports column pruning in downstream reads.
    """
    spark = df.sparkSession
    path = _intermediate_dirs.get(TempDirManager()).new_path(
        spark, _get_checkpoint_dir(spark), "rows"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize narrow rows, repartitioning to avoid one small file per shuffle partition."""
    return materialize(df.repartition(get_narrow_file_count(df.sparkSession)))


def get_narrow_file_count(spark: SparkSession) -> int:
    """Return the file count: one per core, or more if shuffle partitions suggest a large input."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions // _PARTITIONS_PER_NARROW_FILE,
    )


def drops_intermediates[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its narrow result, then delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        temp_dirs = TempDirManager()

        def run() -> DataFrame:
            _intermediate_dirs.set(temp_dirs)
            return job(*args, **kwargs)

        try:
            return materialize_narrow(copy_context().run(run))
        finally:
            temp_dirs.remove_all()

    return wrapper


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="platewatch-"))
    return sc.getCheckpointDir()
