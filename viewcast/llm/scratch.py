"""Scratch storage for multi-step jobs, and Spark settings that limit their disk and memory usage."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewcast.sources.workspace import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_LIMIT = "4m"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files as each write in this context finishes, instead of waiting for garbage collection."""
    return _temporary_conf_default(spark, SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to 4 MB in this context. A task buffers several batches per Python operator in its plan."""
    return _temporary_conf_default(spark, ARROW_BATCH_BYTES_CONF, ARROW_BATCH_LIMIT)


def set_session_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already set.

    Intended for jobs that own the session but leave writing their DataFrames to the caller.
    """
    spark.conf.set(
        ARROW_BATCH_BYTES_CONF,
        spark.conf.get(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_LIMIT),
    )


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame as a table in the shared directory and clean up its shuffle files."""
    with eager_shuffle_cleanup(frame.sparkSession):
        return materialize(frame, purpose)


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified path, with the scheme Spark would use, such as ``file:`` or ``hdfs:``."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.makeQualified(path).toString()


def as_uri(spark: SparkSession, directory: str) -> str:
    """Return the directory as a URI, escaping special characters such as ``#``."""
    return _get_filesystem_and_path(spark, directory)[1].toUri().toString()


def list_output_files(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the name and size of each non-empty Spark part file in the directory."""
    fs, path = _get_filesystem_and_path(spark, directory)
    sizes = (
        (status.getPath().getName(), status.getLen()) for status in fs.listStatus(path)
    )
    return {name: size for name, size in sizes if name.startswith("part-") and size}


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    """Set a Spark config for the duration of the context, unless the session has already set it."""
    is_unset = spark.conf.get(setting, None) is None
    if is_unset:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(setting)


def _get_filesystem_and_path(spark: SparkSession, directory: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
