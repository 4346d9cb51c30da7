"""Incrementally ingest a directory of millions of files without loading the file listing into driver memory.

Spark's file source keeps every file's name and status on the driver, once per stream that reads the directory. Here the
listing is a DataFrame: an anti join finds new files, a stream reads manifests of them, and its tasks open the files.
"""

import logging
import math
import os
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from milewright.session import get_partition_bytes
from milewright.sources import filesystem
from milewright.sources.outputs import AppendTable
from milewright.sources.tables import write_table

logger = logging.getLogger(__name__)

UNLIMITED_FILE_AGE = "3650000d"

# A manifest is small but represents a full task's work, so Spark must not pack two into one partition.
ONE_LISTING_PER_TASK_SETTINGS = {
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.files.minPartitionNum": str(2**30),
}

_FILE_SCHEMA = "path string, size bigint, modified_ms bigint"
_BLOCK_SCHEMA = f"{_FILE_SCHEMA}, position bigint, until bigint"
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^=/]*(/|\z))|\._COPYING_\z"
_NAMES_PER_BATCH = 10_000
_OPEN_COST_BYTES = 2**12
_CHUNK_BYTES = 2**20


class FileArrivalLog:
    """A log of the files discovered in ``folder``, stored under ``path``. Any number of streams can consume it.

    ``max_files`` is the maximum number of files per micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, path: str, max_files: int | None = None
    ):
        self.spark = spark
        self._folder = folder
        self._lists = f"{path}/lists"
        self._max_files = max_files
        self._seen = AppendTable(spark, f"{path}/seen", _FILE_SCHEMA)

    def search(self) -> None:
        """Discover files with previously unseen paths and publish them to the streams.

        Manifests are committed by an atomic rename to their batch ID, so an interruption never drops or duplicates files.
        """
        fs, manifests_path = filesystem.resolve_path(self.spark, self._lists)
        fs.mkdirs(manifests_path)
        if not filesystem.exists(self.spark, self._folder):
            return
        batch_id = self._seen.next_batch_id()
        while filesystem.exists(self.spark, batch_dir := f"{self._lists}/{batch_id}"):
            self._seen.append(self.files_in([batch_dir]), batch_id)
            batch_id += 1
        staging_dir = f"{self._lists}/_{uuid.uuid4().hex}"
        try:
            new_files = write_table(
                list_files(self.spark, self._folder, but=self._seen.read()),
                f"{staging_dir}/files",
            )
            if cost_bytes := new_files.agg(
                F.sum(col("size") + _OPEN_COST_BYTES)
            ).first()[0]:
                self._write_lists(new_files, cost_bytes, f"{staging_dir}/lists")
                filesystem.rename(self.spark, f"{staging_dir}/lists", batch_dir)
        finally:
            fs.delete(filesystem.resolve_path(self.spark, staging_dir)[1], True)

    def stream(self) -> DataFrame:
        """Stream one row per file block, from byte ``position`` to ``until``. A file's blocks share one micro-batch."""
        reader = self.spark.readStream.schema(_BLOCK_SCHEMA).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self._max_files is None:
            return reader.parquet(f"{self._lists}/[0-9]*")
        files = reader.option("maxFilesPerTrigger", 1).parquet(f"{self._lists}/[0-9]*")
        return _split_into_blocks(files).repartition(
            self.spark.sparkContext.defaultParallelism
        )

    def files_in(self, manifest_paths: Sequence[str]) -> DataFrame:
        """Return one row per file in the given manifests, including empty files."""
        return (
            self.spark.read.schema(_BLOCK_SCHEMA)
            .parquet(*manifest_paths)
            .where(col("position") == 0)
        )

    def _write_lists(self, files: DataFrame, cost_bytes: int, path: str) -> None:
        """Write one manifest per task or, if ``max_files`` is set, one per micro-batch with the oldest files first."""
        file_ranges = files.withColumns(
            {"position": lit(0).cast("long"), "until": col("size")}
        )
        if self._max_files is None:
            parallelism = min(
                self.spark.sparkContext.defaultParallelism, cost_bytes / _CHUNK_BYTES
            )
            num_partitions = math.ceil(
                max(parallelism, cost_bytes / get_partition_bytes(self.spark))
            )
            _split_into_blocks(file_ranges).repartition(num_partitions).write.parquet(
                path
            )
        else:
            sorted_ranges = file_ranges.repartition(1).sortWithinPartitions(
                "modified_ms", "path"
            )
            sorted_ranges.write.option("maxRecordsPerFile", self._max_files).parquet(
                path
            )


def supports_arrival_log(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory's file system has atomic directory renames and executors can access it via PyArrow."""

    def is_accessible(uri: str) -> bool:
        try:
            fs, path = FileSystem.from_uri(uri)
            fs.get_file_info(path)
        except (OSError, pa.ArrowException):
            return False
        return True

    uri = filesystem.get_qualified_uri(spark, folder)
    if uri.startswith("hdfs:"):
        return spark.sparkContext.parallelize([uri], 1).map(is_accessible).first()
    return uri.startswith("file:")


def list_files(
    spark: SparkSession, folder: str, but: DataFrame | None = None
) -> DataFrame:
    """List each file's relative ``path``, ``size`` and ``modified_ms``, excluding any paths in ``but``.

    Like Spark's readers, this skips hidden files and only recurses into partition directories such as ``day=1``. A
    listing cannot be split, so a single task reads the names; the anti join and metadata lookups run in parallel.
    """
    uri = filesystem.get_qualified_uri(spark, folder)

    def list_entries(fs: FileSystem, path: str) -> Iterator[tuple[str, bool]]:
        if isinstance(fs, LocalFileSystem):
            # PyArrow would load all entries into memory and stat each one.
            return (
                (os.fsencode(entry.name).decode(errors="replace"), entry.is_dir())
                for entry in os.scandir(path)
            )
        return (
            (info.base_name, not info.is_file)
            for info in fs.get_file_info(FileSelector(path))
        )

    def walk(fs: FileSystem, root: str, prefix: str = "") -> Iterator[str]:
        for name, is_dir in list_entries(fs, f"{root}/{prefix}"):
            if not is_dir:
                yield prefix + name
            elif "=" in name:
                yield from walk(fs, root, f"{prefix}{name}/")

    def list_paths(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = walk(*FileSystem.from_uri(uri))
        while batch_paths := list(islice(paths, _NAMES_PER_BATCH)):
            yield pa.record_batch({"path": batch_paths})

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = batch["path"].to_pylist()
            infos = zip(paths, fs.get_file_info([f"{root}/{path}" for path in paths]))
            if files := [
                (path, info.size, info.mtime_ns // 10**6)
                for path, info in infos
                if info.is_file
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*files))), ["path", "size", "modified_ms"]
                )

    paths_df = spark.range(1, numPartitions=1).mapInArrow(list_paths, "path string")
    paths_df = paths_df.where(~col("path").rlike(_HIDDEN_PATH_PATTERN)).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    if but is not None:
        paths_df = paths_df.join(but.select("path").hint("merge"), "path", "left_anti")
    return paths_df.mapInArrow(fetch_metadata, _FILE_SCHEMA)


def with_content(
    blocks: DataFrame, folder: str, delimiter: str | None = None
) -> DataFrame:
    """Add the file bytes to rows from ``FileArrivalLog.stream`` as a ``content`` column, skipping empty files.

    Returns one row per file or, with ``delimiter``, one row per delimited record. A record belongs to the block in
    which its preceding delimiter starts.
    """
    uri = filesystem.get_qualified_uri(blocks.sparkSession, folder)
    separator = (delimiter or "").encode()

    def find_delimiter(file: pa.NativeFile, start: int, limit: int) -> int:
        for position in range(start, min(limit, file.size()), _CHUNK_BYTES):
            if (
                offset := file.read_at(_CHUNK_BYTES + len(separator), position).find(
                    separator
                )
            ) >= 0:
                return min(position + offset, limit)
        return limit

    def read_records(file: pa.NativeFile, start: int, until: int) -> Iterator[bytes]:
        stop = find_delimiter(file, start, until) if start else -len(separator)
        while stop < min(until, file.size()):
            position = stop + len(separator)
            stop = find_delimiter(
                file, min(position + _CHUNK_BYTES, until), file.size()
            )
            data = file.read_at(max(0, stop - position), position)
            yield from (data if position else data.removeprefix(BOM_UTF8)).split(
                separator
            )

    def read_block(
        fs: FileSystem, root: str, path: str, position: int, until: int
    ) -> Iterator[bytes]:
        try:
            file = fs.open_input_file(f"{root}/{path}")
        except FileNotFoundError:
            if fs.get_file_info(root).type != FileType.Directory:
                raise
            logger.warning(
                "Skipping %s, which was removed from %s before it was read", path, root
            )
            return
        with file:
            yield from (
                read_records(file, position, until) if separator else [file.read()]
            )

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], contents: list[bytes]
    ) -> pa.RecordBatch:
        return batch.take(row_indices).append_column(
            "content", pa.array(contents, pa.binary())
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            row_indices, contents, buffered_bytes = [], [], 0
            for row_index, block in enumerate(
                batch.select(["path", "position", "until"]).to_pylist()
            ):
                for content in read_block(fs, root, **block):
                    row_indices.append(row_index)
                    contents.append(content)
                    buffered_bytes += len(content) + len(block["path"])
                    if buffered_bytes >= _CHUNK_BYTES:
                        yield build_batch(batch, row_indices, contents)
                        row_indices, contents, buffered_bytes = [], [], 0
            if row_indices:
                yield build_batch(batch, row_indices, contents)

    blocks_to_read = blocks.where(col("size") > 0)
    blocks_to_read = (
        blocks_to_read if separator else blocks_to_read.where(col("position") == 0)
    )
    return blocks_to_read.mapInArrow(
        read_partition,
        blocks_to_read.withColumn("content", lit(None).cast("binary")).schema,
    )


def _split_into_blocks(ranges: DataFrame) -> DataFrame:
    block_size = get_partition_bytes(ranges.sparkSession)
    position = col("position")
    until = col("until")
    offsets = sequence(position, greatest(position, until - 1), lit(block_size))
    return ranges.withColumn("position", explode(offsets)).withColumn(
        "until", least(position + block_size, until)
    )
