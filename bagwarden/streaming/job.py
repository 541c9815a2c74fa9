"""Base class for streaming jobs: checkpointing, triggers and micro-batch IDs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bagwarden.session import materialize, create_empty_df
from bagwarden.sources.paths import SharedPath

# Late rows are always accepted, so there is no watermark to evict state. Keep it on disk instead of the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under ``base_dir``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. The tables use that ID to
    detect writes they have already applied, so no row is lost or duplicated.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.progress = SharedPath(spark, f"{base_dir}/progress/{self.name}")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process the available rows and stop."""
        trigger = (
            {"processingTime": f"{every.total_seconds():f} seconds"}
            if every
            else {"availableNow": True}
        )
        # Batch numbers reset if the checkpoint is deleted, so batch IDs also include a per-checkpoint stream ID.
        stream_id = self.progress.remember("stream-id", uuid.uuid4().hex[:12])

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The union rebinds the batch to the job's session; the stream's session may have AQE disabled.
            self.apply(
                create_empty_df(self.spark, batch_df.schema).union(
                    materialize(batch_df)
                ),
                f"{stream_id}-{batch_number}",
            )

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _use_default_settings(self.spark, _STATE_STORE_SETTINGS):
            return (
                writer.option("checkpointLocation", self.progress.uri)
                .foreachBatch(process_batch)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all rows that have arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
