"""Write intermediate results and reports to shared storage. Existing data is never overwritten or deleted."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from viewcast.session import is_local

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 6

T = TypeVar("T")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared directory, which all executors can access."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewcast-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/viewcast/{prefix}-{uuid.uuid4().hex}"


def save(frame: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write a Parquet table, optionally partitioned on column ``by``, and read it back. ``path`` must not exist."""
    frame.write.parquet(path, partitionBy=by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, prefix: str, by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse. Unlike a cache, the result survives executor loss."""
    return save(frame, new_temp_path(frame.sparkSession, prefix), by)


def publish_reports(folder: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Save each report as ``folder/<name>`` and return the saved tables by name."""
    spark = next(iter(reports.values())).sparkSession
    saved_dfs = run_concurrently(
        spark, *(partial(save, df, f"{folder}/{name}") for name, df in reports.items())
    )
    return dict(zip(reports, saved_dfs))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
