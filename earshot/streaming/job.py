"""Base class for streaming jobs that write to published tables with exactly-once semantics."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from earshot.plans.scratch import new_scratch_folder, working_data
from earshot.sources.published import PublishedTable


class StreamingJob(ABC):
    """Calls ``process`` on each micro-batch of a stream.

    Batch n reads the job's tables as they were before version n + 1 and writes that version. On
    restart Spark replays the batch, which sees the same state and skips writes that were already
    committed, so nothing is lost or double-counted even when a batch writes several tables.

    No job sets a watermark: duplicates and late events can be delayed arbitrarily, and dropping
    late data would make the result depend on arrival order.
    """

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self.folder = folder
        self._stream = stream

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch and write ``version`` of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest snapshot of the job's main output table."""

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.folder}/{name}")

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, or if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._stream.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Stage the batch so its stateful plan runs only once. Reading it back through the job's
        # own session restores adaptive query execution, which Spark disables for stateful streams.
        with working_data(self.spark):
            staging_path = new_scratch_folder(self.spark)
            batch.write.parquet(staging_path)
            self.process(
                self.spark.read.schema(batch.schema).parquet(staging_path), batch_id + 1
            )
