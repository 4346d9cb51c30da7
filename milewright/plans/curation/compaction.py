"""Compact the ingest job's small files into a table that supports partition pruning by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit

from milewright.plans.curation.current import read_stored_transactions
from milewright.session import default_settings
from milewright.sources.outputs import OverwriteTable
from milewright.sources.scratch import resolve_output_folder

# Target shuffle bytes per output file. The resulting Parquet files are about half this size.
_LARGE_FILES_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512m"}


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table's row count differs from that of its source."""


def compact_by_month(transactions: DataFrame, target: OverwriteTable) -> DataFrame:
    """Overwrite ``target`` with the transactions, partitioned by ``txn_month``, provided the row counts match.

    The rebalance hint produces a single file for a small month and splits a large month across as many tasks and
    files as its size requires.
    """

    def validate_row_count(compacted: DataFrame) -> None:
        expected = transactions.count()
        written = compacted.count()
        if written != expected:
            raise RowCountMismatchError(
                f"{written} rows were written for {target.path}, but its source has {expected}"
            )

    month = coalesce(date_format("transaction_date", "yyyy-MM"), lit("unknown"))
    by_month = transactions.withColumn("txn_month", month).hint(
        "rebalance", "txn_month"
    )
    with default_settings(transactions.sparkSession, _LARGE_FILES_CONF):
        return target.replace(
            by_month, partition_by=["txn_month"], check=validate_row_count
        )


def compact_output_by_month(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the stored transactions into a few large files, partitioned by flight month.

    Writes the table ``by_month`` under ``folder``; a rerun overwrites it.
    """
    target = OverwriteTable(
        spark,
        f"{resolve_output_folder(spark, folder, 'compact_output_by_month')}/by_month",
    )
    return compact_by_month(read_stored_transactions(spark, tables_dir), target)
