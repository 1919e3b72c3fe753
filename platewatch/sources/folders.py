"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to, for use by other libraries."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted in descending order."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM to avoid several Py4J calls per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(joined_paths.split("\0"), reverse=True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising `FileExistsError` if the target already exists."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


class TempDirManager:
    """Generates unique temp directory paths and deletes only those directories on cleanup."""

    def __init__(self):
        self._made: list[tuple[SparkSession, str]] = []

    def new_path(self, spark: SparkSession, parent: str, purpose: str) -> str:
        self._made.append((spark, f"{parent}/{purpose}-{uuid.uuid4().hex}"))
        return self._made[-1][1]

    def remove_all(self) -> None:
        while self._made:
            fs, hadoop_path = _resolve(*self._made.pop())
            fs.delete(hadoop_path, True)
