"""Directory layout of the landing zone and readers for its raw files."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    substring_index,
    timestamp_millis,
    url_decode,
)

from milewright.functions.unpacking import (
    LENIENT_DECODING_CONF,
    REPLACEMENT_CHAR,
    decode_file_text,
    is_compressed,
    unpacked,
)
from milewright.functions.values import to_utc_ntz
from milewright.session import default_settings
from milewright.sources.arrivals import (
    UNLIMITED_FILE_AGE,
    ONE_LISTING_PER_TASK_SETTINGS,
    FileArrivalLog,
    supports_arrival_log,
    with_content,
)
from milewright.sources.filesystem import to_literal_glob, exists

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LandingRoot:
    """A root location, such as ``s3a://bucket``, that holds a job's raw files, output and checkpoints."""

    path: str

    def raw(self, feed: str) -> str:
        """Return the directory where senders deliver a feed's files."""
        return self._below(f"raw/{feed}")

    def checkpoint(self, sink: str) -> str:
        """Return the checkpoint location that tracks a sink's processed files."""
        return self._below(f"checkpoints/{sink}")

    @property
    def processed(self) -> str:
        """Path to the Parquet table of canonical rows."""
        return self._below("processed")

    @property
    def metrics(self) -> str:
        """Path to the Parquet table of per-batch metrics."""
        return self._below("metrics")

    def _below(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"


@dataclass(frozen=True)
class FileSource:
    """Reads a directory's files into rows of ``file_name``, ``arrived_at`` (UTC) and text ``content``.

    Files are tracked by name regardless of age, so each must be delivered atomically. Compressed files are decompressed
    based on their extension, and empty files are skipped. A streaming read picks up all existing and future files, even
    if the directory does not exist yet; a batch read sees only the current files.

    Attributes:
        max_files_per_batch: Maximum files per micro-batch, used to split a backlog into several batches.
        shared_bytes: Size above which an uncompressed file is split across tasks, if its format is splittable.
        held_bytes: Maximum decompressed size of an unsplittable file that one task loads into memory. Larger files are
            reported as unreadable instead of failing the job.
        arrivals_dir: Directory that stores each feed's ``FileArrivalLog``. If unset, streams use Spark's file source.
    """

    max_files_per_batch: int | None = None
    shared_bytes: int = 2**23
    held_bytes: int = 2**29
    arrivals_dir: str | None = None

    def __post_init__(self) -> None:
        if self.max_files_per_batch is not None and self.max_files_per_batch < 1:
            raise ValueError("A batch must be allowed at least one file.")

    def for_streams(
        self,
        spark: SparkSession,
        root: str,
        arrivals_dir: str,
        checkpoints: Iterable[str],
    ) -> "FileSource":
        """Return a copy for streaming ``root``, with an arrival log in ``arrivals_dir`` if both file systems allow it.

        Streams with existing ``checkpoints`` keep their file discovery mode, since switching would reprocess all files.
        """
        use_arrival_log = exists(spark, arrivals_dir)
        if not use_arrival_log and not any(
            exists(spark, checkpoint) for checkpoint in checkpoints
        ):
            use_arrival_log = supports_arrival_log(
                spark, root
            ) and supports_arrival_log(spark, arrivals_dir)
        return replace(self, arrivals_dir=arrivals_dir if use_arrival_log else None)

    def arrivals(self, spark: SparkSession, folder: str) -> FileArrivalLog | None:
        """Return the arrival log for a feed's directory, or ``None`` if streams use Spark's file source."""
        if not self.arrivals_dir:
            return None
        return FileArrivalLog(
            spark,
            folder,
            f"{self.arrivals_dir}/{folder.rpartition('/')[2]}",
            self.max_files_per_batch,
        )

    def settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the Spark settings for streams that read this source."""
        return small_file_settings(spark) | (
            ONE_LISTING_PER_TASK_SETTINGS if self.arrivals_dir else {}
        )

    def whole_files(
        self,
        spark: SparkSession,
        folder: str,
        *,
        stream: bool,
        is_json: bool,
        but_shared: bool = False,
    ) -> DataFrame:
        """Read one row per file. ``but_shared`` excludes the files that ``shared_pieces`` reads."""
        files = self._load(
            spark,
            folder,
            stream,
            "content",
            format="binaryFile",
            schema=_BINARY_FILE_SCHEMA,
        )
        files = files.where(~self._is_shared()) if but_shared else files
        name = col("name")
        content = col("content")
        within_limit = col("size") <= self.held_bytes
        uncompressed = files.where(within_limit & ~is_compressed(name))
        compressed = files.where(within_limit & is_compressed(name))
        if stream and self.arrivals_dir:
            uncompressed = with_content(uncompressed, folder)
            compressed = with_content(compressed, folder)
        compressed = compressed.withColumn(
            "content", unpacked(name, content, self.held_bytes)
        )
        oversized = files.where(~within_limit).withColumn(
            "content", lit(REPLACEMENT_CHAR.encode())
        )
        with default_settings(spark, LENIENT_DECODING_CONF):
            return _select_file_columns(
                uncompressed.union(compressed).union(oversized),
                decode_file_text(content, is_json),
            )

    def shared_pieces(
        self, spark: SparkSession, folder: str, delimiter: str, *, stream: bool
    ) -> DataFrame:
        """Read large uncompressed files as one row per delimited record, with no file size limit."""
        return _select_file_columns(
            self._pieces(spark, folder, delimiter, stream), make_valid_utf8("value")
        )

    def shared_parts(
        self,
        spark: SparkSession,
        folder: str,
        delimiter: str,
        chunk_bytes: int,
        *,
        stream: bool,
    ) -> DataFrame:
        """Like ``shared_pieces``, but concatenate consecutive records into chunks of about ``chunk_bytes``.

        An additional ``position`` column orders the chunks within each file.
        """

        def concat_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                (batch.schema, *row)
                for batch in batches
                for row in zip(*batch.to_pydict().values())
            )
            for (schema, name, arrived_at, block_start), block_rows in groupby(
                rows, lambda row: row[:-1]
            ):
                records = (row[-1].encode() for row in block_rows)
                # A block has fewer chunks than bytes, so chunk positions never overlap those of the next block.
                for position, first_record in enumerate(records, block_start):
                    chunk = bytearray(first_record)
                    while (
                        len(chunk) < chunk_bytes
                        and (record := next(records, None)) is not None
                    ):
                        chunk += delimiter.encode() + record
                    yield pa.record_batch(
                        [[name], [arrived_at], [position], [chunk.decode()]],
                        schema=schema,
                    )

        records_df = _select_file_columns(
            self._pieces(spark, folder, delimiter, stream),
            make_valid_utf8("value"),
            "position",
        )
        return records_df.mapInArrow(concat_records, records_df.schema)

    def _pieces(
        self, spark: SparkSession, folder: str, delimiter: str, stream: bool
    ) -> DataFrame:
        splittable_df = self._load(
            spark, folder, stream, "value", format="text", lineSep=delimiter
        ).where(self._is_shared())
        if stream and self.arrivals_dir:
            return with_content(splittable_df, folder, delimiter).withColumn(
                "value", col("content").cast("string")
            )
        return splittable_df

    def _is_shared(self) -> Column:
        return (col("size") > min(self.shared_bytes, self.held_bytes)) & ~is_compressed(
            col("name")
        )

    def _load(
        self,
        spark: SparkSession,
        folder: str,
        stream: bool,
        column: str,
        **options: str,
    ) -> DataFrame:
        """Load ``column`` with its file's ``name``, ``size`` and ``modified``. Filters on these prune files unopened.

        ``position`` is the byte offset of the block that the row was read from. ``FileArrivalLog`` streams omit
        ``column`` until ``with_content`` reads the files that remain after filtering.
        """
        if stream and (arrival_log := self.arrivals(spark, folder)):
            name = F.replace(substring_index("path", "/", -1), lit("%"), lit("%25"))
            return arrival_log.stream().withColumns(
                {"name": name, "modified": timestamp_millis("modified_ms")}
            )
        if self.max_files_per_batch is not None:
            options["maxFilesPerTrigger"] = str(self.max_files_per_batch)
        reader, path = (
            (spark.readStream, to_literal_glob(folder))
            if stream
            else (spark.read, folder)
        )
        files = reader.load(path, maxFileAge=UNLIMITED_FILE_AGE, **options)
        metadata_cols = [
            f"_metadata.file_{field}"
            for field in ("name", "size", "modification_time", "block_start")
        ]
        return files.select(column, *metadata_cols).toDF(
            column, "name", "size", "modified", "position"
        )


def _select_file_columns(
    files: DataFrame, content: Column, *extra_cols: str
) -> DataFrame:
    # Spark returns the name URI-encoded, where a plus sign is literal and must not be decoded as a space.
    name = url_decode(F.replace("name", lit("+"), lit("%2B")))
    selected_df = files.select(name, to_utc_ntz(col("modified")), *extra_cols, content)
    return selected_df.toDF("file_name", "arrived_at", *extra_cols, "content")


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for reading many small files.

    By default Spark fetches each file's block locations, runs a task per new file to get its size, and uses one task
    and output file per 32 files. Adaptive query execution also plans every batch twice, for a nearly empty shuffle.
    """
    return {
        "spark.sql.adaptive.streaming.stateless.enabled": "false",
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
