"""Read and write Parquet tables. A tables directory stores each one as a file or directory named ``NAME.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milewright.schema import TABLE_SCHEMAS
from milewright.sources import filesystem

# The typical size of a Parquet row group, which is the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(
    spark: SparkSession, tables_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read one of the input tables with its declared schema.

    ``spread`` is for parsing-heavy jobs: a table with fewer row groups than the cluster has cores is repartitioned
    across all cores. A table large enough to saturate the cluster is never shuffled.
    """
    path = get_table_path(tables_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_across_cores(df, path) if spread else df


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table as a stream, starting with its existing files and then picking up new ones."""
    path = get_table_path(tables_dir, name)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    # Spark only honours the commit log of another stream's output directory when given a plain path, not a glob.
    source_path = (
        path if filesystem.is_folder(spark, path) else filesystem.to_literal_glob(path)
    )
    stream_df = spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(source_path)
    return repartition_across_cores(stream_df, path) if spread else stream_df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_table_path(tables_dir: str, name: str) -> str:
    """Return the path of the named table under ``tables_dir``."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def repartition_across_cores(df: DataFrame, path: str) -> DataFrame:
    """Repartition to one partition per core, unless the source ``path`` already has a file or row group per core."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    usage = filesystem.get_storage_usage(spark, path)
    return (
        df.repartition(num_cores)
        if max(usage.files, usage.bytes // _ROW_GROUP_BYTES) < num_cores
        else df
    )
