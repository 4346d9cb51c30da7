"""The ingest job: watch the raw folders under one root and append their transactions to one Parquet table.

Records are parsed with built-in expressions and written to Parquet without a shuffle.
"""

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    nullif,
    regexp_extract,
    shiftright,
    split,
    xxhash64,
)

from milewright.functions.grammar import STANDARD_GRAMMAR, LogGrammar
from milewright.functions.text import has_records
from milewright.functions.unpacking import REPLACEMENT_CHAR
from milewright.plans.parsing.feeds import parse_feeds, union_by_name
from milewright.schema import (
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    FEEDS,
    JSON_FEED,
    TEXT_FEED,
)
from milewright.sources import filesystem
from milewright.sources.arrivals import FileArrivalLog
from milewright.sources.landing import FileSource, LandingRoot
from milewright.sources.tables import get_table_path
from milewright.streaming.commit_log import CommitLog, Source
from milewright.streaming.monitoring import BatchMetrics, ConsolePreview
from milewright.streaming.runner import QueryGroup

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL = "1 minute"
PARQUET_SINK = "parquet"
PREVIEW_SINK = "preview"


class NoFeedError(FileNotFoundError):
    """Raised when none of the raw folders exists, which usually means the root path is wrong."""


@dataclass
class IngestJob:
    """Ingest the files in ``raw/text/`` and ``raw/json/`` under ``root`` as canonical rows in ``processed/``.

    Each file is processed exactly once, across restarts and crashes, and malformed content cannot fail a batch.
    Filtering and deduplication are left to downstream jobs.

    Attributes:
        feeds: The feeds to watch. They are part of the checkpoint, so they must not change for a given root.
        source: How files are discovered and read.
        grammar: The parsing rules for text logs. Large logs are split across tasks on the first marker's usual spelling.
        json_lines: Whether JSON files contain one document per line. This also must not change for a given root.
        preview: An optional debug sink that prints a few rows of each batch. It reads the files a second time.
        keep_metrics: Whether to write per-batch metrics to ``metrics/``.
    """

    spark: SparkSession
    root: str
    feeds: Sequence[str] = FEEDS
    source: FileSource = FileSource()
    grammar: LogGrammar = STANDARD_GRAMMAR
    json_lines: bool = False
    preview: ConsolePreview | None = None
    keep_metrics: bool = False

    @cached_property
    def folders(self) -> LandingRoot:
        """The folder layout under the root."""
        return LandingRoot(str(self.root))

    @cached_property
    def metrics(self) -> BatchMetrics:
        """The per-batch metrics, populated when ``keep_metrics`` is set."""
        # The text feed comes first in the plan, with two sources and five scans that read disjoint sets of files.
        sources = {
            TEXT_FEED: Source(0, 0),
            JSON_FEED: Source(2, 5) if TEXT_FEED in self.feeds else Source(0, 0),
        }
        commit_log = CommitLog(
            self.spark, self.folders.checkpoint(PARQUET_SINK), self.folders.processed
        )
        arrival_logs = self._arrivals(self._stream_source)
        return BatchMetrics(
            commit_log,
            self.folders.metrics,
            {feed: sources[feed] for feed in self.feeds},
            arrival_logs,
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """The stream of canonical rows, for queries started inside the ``watching`` context."""
        return self._parse(self._stream_source, self.feeds, stream=True)

    def watching(self, every: str | None = DEFAULT_INTERVAL) -> QueryGroup:
        """Return a context manager that shares file discovery across all queries on ``transactions``."""
        return self._group(self._stream_source, every)

    def check_feeds(self) -> dict[str, str]:
        """Return each feed's status: ``read``, or ``skipped`` while its folder is missing."""
        missing = [
            feed
            for feed in self.feeds
            if not filesystem.exists(self.spark, self.folders.raw(feed))
        ]
        if len(missing) == len(self.feeds):
            raise NoFeedError(
                f"No feed to read: found none of {', '.join(map(self.folders.raw, missing))}"
            )
        for feed in missing:
            logger.warning(
                "Skipping the %s feed until %s exists", feed, self.folders.raw(feed)
            )
        return {feed: "skipped" if feed in missing else "read" for feed in self.feeds}

    def run(self, every: str | None = DEFAULT_INTERVAL) -> dict[str, str]:
        """Ingest all new files at each trigger interval until stopped, or once if ``every`` is None.

        Returns the statuses from ``check_feeds``. If a sink fails, the others stop and the error is logged and raised.
        """
        with self.watching(every) as group:
            statuses = self.check_feeds()
            writer = self.transactions.writeStream.format("parquet").option(
                "path", self.folders.processed
            )
            group.start(PARQUET_SINK, writer, self.folders.checkpoint(PARQUET_SINK))
            if self.preview:
                preview_writer = self.transactions.writeStream.foreachBatch(
                    self.preview.show
                )
                group.start(
                    PREVIEW_SINK, preview_writer, self.folders.checkpoint(PREVIEW_SINK)
                )
            group.wait(on_poll=self.metrics.record if self.keep_metrics else None)
        return statuses

    def publish(
        self,
        tables_dir: str,
        every: str | None = DEFAULT_INTERVAL,
        history_until: datetime | None = None,
        sender_pattern: str | None = None,
    ) -> None:
        """Stream the raw folders into the input tables of the analysis jobs, independently of ``run``.

        Each file is either historical or unprocessed, never both. Rows from files that arrived at or before
        ``history_until`` (UTC) go to ``processed_txns``. Every other file becomes a row of ``text_files`` or
        ``json_files``, with ``sender`` extracted from the file name by group 1 of ``sender_pattern``, or null if there
        is no match. A plain log too large to hold in memory is split on record boundaries into several rows, whose
        ``file_id`` increases in log order.
        """
        cutoff = lit(history_until and history_until.isoformat()).cast("timestamp_ntz")
        is_history = coalesce(col("arrived_at") <= cutoff, lit(False))
        sender = nullif(
            regexp_extract("file_name", sender_pattern or "()", 1), lit("")
        ).alias("sender")
        file_columns = ["file_id", "file_name", sender, "arrived_at", "content"]
        checkpoint_root = LandingRoot(str(tables_dir))
        source = self._source_for(
            checkpoint_root,
            "table_arrivals",
            ["processed_txns", *(f"{feed}_files" for feed in FEEDS)],
        )
        unprocessed = {
            feed: self._numbered(source, feed).where(~is_history) for feed in self.feeds
        }
        tables = {
            f"{feed}_files": files.select(*file_columns)
            for feed, files in unprocessed.items()
        }
        history = {
            feed: self._documents(source, feed, True).where(is_history)
            for feed in self.feeds
        }
        df = parse_feeds(history, self.grammar)
        tables["processed_txns"] = df.select(
            *CANONICAL_COLUMNS, col("arrived_at").alias("loaded_at")
        )
        with self._group(source, every) as group:
            self.check_feeds()
            for name, df in tables.items():
                writer = df.writeStream.format("parquet").option(
                    "path", get_table_path(tables_dir, name)
                )
                group.start(name, writer, checkpoint_root.checkpoint(name))
            group.wait()

    def read(self) -> DataFrame:
        """Read the current output. Spark reads only committed batches, so partial output from a crash is ignored."""
        return self.spark.read.schema(CANONICAL_SCHEMA).parquet(self.folders.processed)

    def dry_run(self) -> DataFrame:
        """Parse all current raw files into canonical rows without writing output or marking files as processed."""
        available_feeds = [
            feed for feed, status in self.check_feeds().items() if status == "read"
        ]
        return self._parse(self.source, available_feeds, stream=False)

    @cached_property
    def _stream_source(self) -> FileSource:
        return self._source_for(self.folders, "arrivals", [PARQUET_SINK, PREVIEW_SINK])

    def _source_for(
        self, checkpoint_root: LandingRoot, name: str, sinks: Sequence[str]
    ) -> FileSource:
        checkpoints = map(checkpoint_root.checkpoint, sinks)
        return self.source.for_streams(
            self.spark, self.folders.path, checkpoint_root.checkpoint(name), checkpoints
        )

    def _arrivals(self, source: FileSource) -> dict[str, FileArrivalLog]:
        return {
            feed: arrival_log
            for feed in self.feeds
            if (arrival_log := source.arrivals(self.spark, self.folders.raw(feed)))
        }

    def _group(self, source: FileSource, every: str | None) -> QueryGroup:
        arrival_logs = self._arrivals(source).values()

        def discover_files() -> None:
            with_job_context = inheritable_thread_target(self.spark)
            with ThreadPoolExecutor() as pool:
                for future in [
                    pool.submit(with_job_context(arrival_log.search))
                    for arrival_log in arrival_logs
                ]:
                    future.result()

        return QueryGroup(
            self.spark,
            every,
            source.settings(self.spark),
            discover_files if arrival_logs else None,
        )

    def _parse(
        self, source: FileSource, feeds: Sequence[str], stream: bool
    ) -> DataFrame:
        documents = {
            feed: self._documents(source, feed, stream)
            for feed in FEEDS
            if feed in feeds
        }
        return parse_feeds(documents, self.grammar).select(*CANONICAL_COLUMNS)

    def _documents(self, source: FileSource, feed: str, stream: bool) -> DataFrame:
        """Read a feed's files, splitting large ones into chunks that parse to the same rows."""
        folder = self.folders.raw(feed)
        if feed == TEXT_FEED:
            marker = self.grammar.markers[0].usual_spelling
            chunks = _filter_chunks_with_records(
                source.shared_pieces(self.spark, folder, marker, stream=stream),
                self.grammar,
            )
            return self._files(source, feed, stream, but_shared=True).union(chunks)
        if not self.json_lines:
            return self._files(source, feed, stream)
        small_files = self._files(source, feed, stream, but_shared=True)
        lines = small_files.withColumn("content", explode(split("content", "\n")))
        return lines.union(
            source.shared_pieces(self.spark, folder, "\n", stream=stream)
        )

    def _numbered(self, source: FileSource, feed: str) -> DataFrame:
        """Stream a feed's files with a ``file_id`` column, splitting logs too large to hold in memory into parts."""
        file_id = xxhash64("file_name")
        if feed != TEXT_FEED:
            return self._files(source, feed, True).withColumn("file_id", file_id)
        folder = self.folders.raw(feed)
        marker = self.grammar.markers[0].usual_spelling
        source = replace(source, shared_bytes=source.held_bytes)
        whole_files = source.whole_files(
            self.spark, folder, stream=True, is_json=False, but_shared=True
        )
        part_bytes = min(self.source.shared_bytes, self.source.held_bytes)
        parts = _filter_chunks_with_records(
            source.shared_parts(self.spark, folder, marker, part_bytes, stream=True),
            self.grammar,
        )
        # Halve the hash so that adding the position cannot overflow.
        part_id = shiftright(file_id, 1) + col("position")
        return union_by_name([whole_files, parts]).withColumn(
            "file_id", coalesce(part_id, file_id)
        )

    def _files(
        self, source: FileSource, feed: str, stream: bool, but_shared: bool = False
    ) -> DataFrame:
        options = {
            "stream": stream,
            "is_json": feed == JSON_FEED,
            "but_shared": but_shared,
        }
        return source.whole_files(self.spark, self.folders.raw(feed), **options)


def _filter_chunks_with_records(chunks: DataFrame, grammar: LogGrammar) -> DataFrame:
    """Keep chunks that contain a record, and emit one unreadable placeholder for each log with no records.

    This matches the result of reading each log whole. All chunks of a log arrive in the same batch, so each task's few
    distinct ``has_record`` flags can be grouped without streaming state.
    """
    has_record = has_records(col("content"), grammar)

    def deduplicate_flags(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    def take_first_if_no_records(file_flags: pa.Table) -> pa.Table:
        return file_flags.slice(
            0, 0 if any(file_flags["has_record"].to_pylist()) else 1
        )

    flags = chunks.select("file_name", "arrived_at", has_record.alias("has_record"))
    flags_by_file = (
        flags.mapInArrow(deduplicate_flags, flags.schema)
        .repartition(1)
        .groupBy("file_name")
    )
    unreadable_files = flags_by_file.applyInArrow(
        take_first_if_no_records, flags.schema
    )
    return union_by_name(
        [
            chunks.where(has_record),
            unreadable_files.select(
                "file_name", "arrived_at", lit(REPLACEMENT_CHAR).alias("content")
            ),
        ]
    )
