"""Read committed batch metadata from the checkpoint and sink logs of a file-to-Parquet stream.

Progress events are lost in a crash and do not count empty files. Spark's recovery logs have neither limitation. Each
log starts with its format version, and unsupported versions are rejected.
"""

import json
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milewright.sources import filesystem

_SUPPORTED_VERSION = "v1"
_COMPACT_SUFFIX = ".compact"


class Source(NamedTuple):
    """A file source's index among a query plan's sources, and the index of its first scan among all scans."""

    number: int
    scan: int


class Batch(NamedTuple):
    """A batch's start and end times in epoch milliseconds, and its end offset for each scan."""

    started_ms: int
    ended_ms: int
    offsets: list[int]


class CommitLog:
    """Reader for the logs in a stream's ``checkpoint`` and ``output`` folders, which retain about 100 batches."""

    def __init__(self, spark: SparkSession, checkpoint: str, output: str):
        self.spark = spark
        self._checkpoint = checkpoint
        self._sink_log = f"{output}/_spark_metadata"

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in order, excluding the oldest if its start offsets have been purged."""
        committed_ids = sorted(self._logs(f"{self._checkpoint}/commits"))
        return committed_ids if 0 in committed_ids else committed_ids[1:]

    def batch(self, batch_id: int) -> Batch:
        """Return a committed batch's metadata. A source that has not read any files yet has offset -1."""
        version, metadata, *offsets = filesystem.read_lines(
            self.spark, f"{self._checkpoint}/offsets/{batch_id}"
        )
        if version != _SUPPORTED_VERSION:
            raise ValueError(
                f"The progress in {self._checkpoint} has the unknown format {version}."
            )
        return Batch(
            json.loads(metadata)["batchTimestampMs"],
            filesystem.modified_ms(
                self.spark, f"{self._checkpoint}/commits/{batch_id}"
            ),
            [
                -1 if offset == "-" else json.loads(offset)["logOffset"]
                for offset in offsets
            ],
        )

    def files_taken(
        self, source: Source, start_offset: int, end_offset: int
    ) -> DataFrame:
        """Return the ``path`` URI of each file that a source read in the range ``(start_offset, end_offset]``."""
        logs = self._logs(f"{self._checkpoint}/sources/{source.number}")
        entries = self.spark.read.json(
            [logs[n] for n in range(start_offset + 1, end_offset + 1)],
            "path string, batchId bigint",
        )
        return entries.where(
            col("batchId").between(start_offset + 1, end_offset)
        ).select("path")

    def files_written(self, batch_id: int) -> list[str]:
        """Return the Parquet files written by a batch, one per task.

        About every tenth log is compacted and repeats all earlier entries, which must be subtracted.
        """
        logs = self._logs(self._sink_log)

        def read_paths(log_ids: range) -> DataFrame:
            # Use textFile because the DataFrame readers skip the sink's _spark_metadata folder.
            lines = self.spark.sparkContext.textFile(
                ",".join(logs[log_id] for log_id in log_ids)
            )
            return self.spark.read.schema("path string").json(lines).dropna()

        paths = read_paths(range(batch_id, batch_id + 1))
        if logs[batch_id].endswith(_COMPACT_SUFFIX):
            prev_compact_id = max(
                (
                    n
                    for n, log in logs.items()
                    if n < batch_id and log.endswith(_COMPACT_SUFFIX)
                ),
                default=0,
            )
            paths = paths.subtract(read_paths(range(prev_compact_id, batch_id)))
        return [unquote(row.path) for row in paths.collect()]

    def _logs(self, folder: str) -> dict[int, str]:
        names = filesystem.names_in(self.spark, folder)
        return {
            int(name.removesuffix(_COMPACT_SUFFIX)): f"{folder}/{name}"
            for name in names
        }
