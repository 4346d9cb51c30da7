"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they outlive any executor. Every folder gets a fresh random
name, and those are the only folders that this module ever removes.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from milewright.session import default_settings
from milewright.sources import filesystem
from milewright.sources.tables import write_table

logger = logging.getLogger(__name__)

# Shuffle files are no longer needed once a result is materialized. Arrow batches are kept small because several copies
# of each are held off-heap.
_LOW_DISK_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def resolve_output_folder(
    spark: SparkSession, folder: str | None, job_name: str
) -> str:
    """Return a job's output directory: ``folder`` if given, otherwise a unique path that is retained after the run."""
    output_dir = (
        str(folder).rstrip("/")
        if folder
        else _make_unique_path(_get_shared_root(spark), job_name)
    )
    logger.info("%s keeps its tables under %s", job_name, output_dir)
    return output_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage and avoiding recomputation.

    The data is deleted when the enclosing ``scratch_scope`` exits or, without one, when the application exits.
    """
    return materialize_with_size(df)[0]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the size on disk in bytes."""
    spark = df.sparkSession
    scope_dir = _scope.get()
    path = _make_unique_path(scope_dir or _get_shared_root(spark), "scratch")
    with low_disk_usage(spark):
        materialized_df = write_table(df, path)
    if scope_dir is None:
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return materialized_df, filesystem.get_storage_usage(spark, path).bytes


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables small Arrow batches, zstd compression and shuffle file cleanup."""
    return default_settings(spark, _LOW_DISK_SETTINGS)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running streams do not accumulate scratch files."""
    path = _make_unique_path(_get_shared_root(spark), "scratch")
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def _make_unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="milewright-"))
    return sc.getCheckpointDir()
