"""Base class for streaming jobs, providing query startup and a folder for output tables and the checkpoint."""

import json
from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelindex.folders import Folder
from reelindex.runtime import cached, default_settings, create_local_df

TRIGGER_INTERVAL = timedelta(seconds=30)

# Late rows are never dropped, so most state is never evicted and must be stored on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains tables under ``path``. Subclasses must make ``apply`` idempotent."""

    # Names of the tables passed to ``prepare`` as streams.
    inputs = ("change_feed",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``prepare``'s output to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current stored result."""

    def batch_label(self, batch_id: int) -> str:
        """Return a batch identifier that is stable across replays and unique across streams."""
        stream_id = json.loads(
            Folder(self.spark, self.path).read_text("checkpoint/metadata")
        )["id"]
        return f"{stream_id}/{batch_id}"

    def start(
        self, *streams: DataFrame, every: timedelta | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. With ``every=None``, process the available input and stop."""
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._apply_cached)
            .trigger(**trigger)
        )
        # Adaptive query execution (AQE) doesn't coalesce state partitions, so default to one per core.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with default_settings(self.spark, _STATE_STORE_SETTINGS | shuffle_settings):
            return writer.start()

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's session; the union rebinds the batch to the job's session.
        rebound_df = create_local_df(self.spark, [], batch_df.schema).unionByName(
            batch_df
        )
        # Stateful operators commit during evaluation, so the batch must be fully computed exactly once.
        with cached(rebound_df):
            self.apply(rebound_df, batch_id)
