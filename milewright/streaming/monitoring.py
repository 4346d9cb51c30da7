"""Monitoring for the ingest job: a per-batch metrics table and a console preview sink."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_millis,
    when,
)

from milewright.functions.values import to_utc_ntz, is_unreadable
from milewright.plans.parsing.feeds import union_by_name
from milewright.schema import CANONICAL_SCHEMA
from milewright.sources.arrivals import FileArrivalLog
from milewright.sources.outputs import AppendTable
from milewright.streaming.commit_log import CommitLog, Source

_METRICS_SCHEMA = """
    batch_no int, source_type string, started_at timestamp_ntz, start_offset bigint, end_offset bigint,
    file_count bigint, row_count bigint, unreadable_rows bigint, duration_ms bigint
"""
_IDS_PER_TASK = 2**33


class BatchMetrics:
    """A metrics table with one row per batch and feed: source offsets, files, rows, unreadable rows and duration.

    Metrics are derived from committed batches, so any missed because of a crash are backfilled after the restart.
    ``sources`` maps each feed to its streaming source, and ``arrival_logs`` to the log that source reads, if any.
    """

    def __init__(
        self,
        commit_log: CommitLog,
        path: str,
        sources: Mapping[str, Source],
        arrival_logs: Mapping[str, FileArrivalLog] | None = None,
    ):
        self.table = AppendTable(commit_log.spark, path, _METRICS_SCHEMA)
        self._log = commit_log
        self._sources = sources
        self._arrivals = arrival_logs or {}
        self._next_batch_id = self.table.next_batch_id()

    def record(self) -> None:
        """Append metrics for all committed batches that have not been recorded yet."""
        for batch_id in self._log.batch_ids():
            if batch_id >= self._next_batch_id:
                self.table.append(self._figures(batch_id), batch_id)
                self._next_batch_id = batch_id + 1

    def read(self) -> DataFrame:
        """Return the stored metrics with ``files_so_far``, the cumulative file count per feed."""
        cumulative_files = F.sum("file_count").over(
            Window.partitionBy("source_type").orderBy("batch_no")
        )
        return self.table.read().withColumn("files_so_far", cumulative_files)

    def _figures(self, batch_id: int) -> DataFrame:
        commit_log = self._log
        batch = commit_log.batch(batch_id)
        start_offsets = (
            commit_log.batch(batch_id - 1).offsets
            if batch_id
            else [-1] * len(batch.offsets)
        )
        output_df = commit_log.spark.read.schema(CANONICAL_SCHEMA).parquet(
            *commit_log.files_written(batch_id)
        )
        count_inputs = [
            output_df.select("source_type", is_unreadable().alias("unreadable"))
        ]
        metric_structs = []
        for feed, source in self._sources.items():
            start = start_offsets[source.scan]
            end = batch.offsets[source.scan]
            files = commit_log.files_taken(source, start, end)
            if feed in self._arrivals:
                files = self._arrivals[feed].files_in(
                    [unquote(row.path) for row in files.collect()]
                )
            count_inputs.append(files.select(lit(feed).alias("file_of")))
            metrics = {
                "batch_no": batch_id,
                "source_type": feed,
                "started_at": to_utc_ntz(timestamp_millis(lit(batch.started_ms))),
                "start_offset": start,
                "end_offset": end,
                "file_count": count_if(col("file_of") == feed),
                "row_count": count_if(col("source_type") == feed),
                "unreadable_rows": count_if(
                    (col("source_type") == feed) & col("unreadable")
                ),
                "duration_ms": max(0, batch.ended_ms - batch.started_ms),
            }
            metric_structs.append(
                struct(*[lit(value).alias(name) for name, value in metrics.items()])
            )
        return (
            union_by_name(count_inputs)
            .agg(array(*metric_structs).alias("rows"))
            .select(inline("rows"))
        )


@dataclass
class ConsolePreview:
    """A sink that prints the first rows of each batch without truncation and counts the rows received and shown.

    Spark's console sink collects the whole batch to the driver to print a few rows. This sink collects only the rows
    it prints, in the same pass that counts the batch.
    """

    max_rows: int = 5
    rows_received: int = 0
    rows_shown: int = 0

    def show(self, batch_df: DataFrame, batch_id: int) -> None:
        """Print up to ``max_rows`` rows of a batch."""
        index_in_partition = monotonically_increasing_id() % _IDS_PER_TASK
        preview_df = batch_df.select(
            when(index_in_partition < self.max_rows, struct("*")).alias("row")
        )
        row_count, rows = preview_df.agg(
            count("*"), F.slice(collect_list("row"), 1, self.max_rows)
        ).first()
        lines = [
            " | ".join("NULL" if value is None else str(value) for value in row)
            for row in (batch_df.columns, *rows)
        ]
        print(
            f"Batch {batch_id}: {len(rows)} of {row_count} rows",
            *lines,
            sep="\n",
            flush=True,
        )
        self.rows_received += row_count
        self.rows_shown += len(rows)
