"""Base class for checkpointed streaming jobs that run in the background or until caught up."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.session import batched_listing, default_settings
from skyledger.storage import scratch_scope

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk instead of the
# heap, and changelog checkpointing uploads only the changes from each micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder on shared storage.

    A new job on the same folder resumes from the checkpoint. Spark retries an interrupted
    micro-batch, so :meth:`store` must be idempotent.
    """

    output_mode = "append"
    state_settings = STATE_SETTINGS

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start a background query with a trigger such as ``processingTime="1 minute"``."""
        with default_settings(self.spark, self.state_settings):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .foreachBatch(self._store_and_tidy)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        with batched_listing(self.spark):
            self.start(availableNow=True).awaitTermination()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch_df, batch_id)
