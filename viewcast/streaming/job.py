"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewcast.session import get_partition_count

# Cap the files per micro-batch so that little work is lost if the job stops while processing a backlog.
MAX_FILES_PER_BATCH = 10_000
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that write micro-batches to tables under ``folder``, which also holds the checkpoint.

    On restart, Spark replays the uncommitted batch with the same ID and rows. Table writes are idempotent per
    batch ID, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to call while the stream is running."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the given trigger. State is off-heap in RocksDB unless the session overrides it."""
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        defaults = STATE_STORE_CONFIG | {
            "spark.sql.shuffle.partitions": str(get_partition_count(self.spark))
        }
        unset_keys = [key for key in defaults if self.spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, defaults[key])
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .foreachBatch(self.process)
                .start()
            )
        finally:
            # The query has its own copy of the configuration by now, so the session's can be restored.
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()
