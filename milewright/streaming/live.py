"""Base class for persisted tables that are updated incrementally from a stream.

These tables use no watermark, so late rows are never dropped and incomplete windows are visible immediately.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from milewright.sources.scratch import scratch_scope
from milewright.streaming.runner import QueryGroup


class StreamingTable(ABC):
    """A table with its data and checkpoints under ``folder``. Reusing the folder resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. For aggregations, each batch contains only the updated groups."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. It may be retried after a failure, so it must rely only on earlier batches' state."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(self, stream: DataFrame, group: QueryGroup) -> None:
        """Start the table's streaming queries in ``group``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_and_tidy)
        )
        group.start(type(self).__name__, writer, f"{self.folder}/checkpoints/table")

    def follow(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Process the available data and return the table. If ``every`` is set, run at that interval until stopped."""
        with QueryGroup(self.spark, every) as group:
            self.start(stream, group)
            group.wait()
        return self.read()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
