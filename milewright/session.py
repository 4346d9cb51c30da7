"""Spark session setup, and the two settings that control the library's task size and broadcast threshold."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS = "spark.milewright.taskRows"
BROADCAST_BYTES = "spark.milewright.broadcastBytes"

# Jobs run unattended, so the Spark UI is disabled, as is capturing the Python call site of every column. Artifact
# isolation is off so that streaming queries share generated code instead of each recompiling it.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "milewright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and storage credentials via ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_task_rows(spark: SparkSession) -> int:
    """Return the number of rows per key that a single task can safely process; skewed keys above it may be split."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the library's broadcast threshold: the maximum measured table size, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of a ``with`` block, without overriding any that are already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
