"""Deduplicate the append-only table to the latest version of each transaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring_index, when

from milewright.functions.values import total
from milewright.operators.aggregates import get_last_row_per_key
from milewright.schema import CANONICAL_COLUMNS
from milewright.sources import filesystem
from milewright.sources.outputs import OverwriteTable
from milewright.sources.scratch import resolve_output_folder
from milewright.sources.tables import read_table, get_table_path

STORED_COLUMNS = (*CANONICAL_COLUMNS, "loaded_at")

# The latest load takes precedence. Ties go to the greatest column values, so the result is independent of input order.
_VERSION_ORDER = (
    "loaded_at",
    *[name for name in CANONICAL_COLUMNS if name != "transaction_ref"],
)


def read_stored_transactions(
    spark: SparkSession, tables_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read ``processed_txns``, which holds every canonical row ever loaded, with its ``loaded_at``."""
    return read_table(spark, tables_dir, "processed_txns", spread=spread)


def read_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the cheapest input for ``get_latest_versions`` and ``get_current_transactions``.

    Prefers the optional table ``current_txns``, a saved result of ``dedup_transactions``, as long as its version
    counts sum to the row count of ``processed_txns``. This lets reports avoid a shuffle on ``transaction_ref``.
    """
    transactions = read_stored_transactions(spark, tables_dir)
    if not filesystem.exists(spark, get_table_path(tables_dir, "current_txns")):
        return transactions
    current = read_table(spark, tables_dir, "current_txns")
    return (
        current
        if current.agg(total("versions")).first()[0] == transactions.count()
        else transactions
    )


def get_version_order(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the sort columns that determine the current values of ``columns``; the last version is current.

    Tie-breakers after the last requested column cannot change the requested values. Pruning them lets most reports
    skip reading ``additional_data``, by far the widest column.
    """
    last_index = max(
        (_VERSION_ORDER.index(name) for name in columns if name != "transaction_ref"),
        default=0,
    )
    return _VERSION_ORDER[: last_index + 1]


def get_latest_versions(
    df: DataFrame, columns: Sequence[str] = STORED_COLUMNS, *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` of the latest row per transaction reference, plus any extra aggregates over its versions."""
    if "versions" in df.columns and not extra_aggs:
        return df.where(col("transaction_ref").isNotNull()).select(*columns)
    order = get_version_order(columns)
    # Spark sorts fastest when keys differ in their first eight bytes, but all references share a prefix.
    # The hash is shuffled too and does not compress, so use a short one; the reference resolves hash collisions.
    sort_key = F.hash("transaction_ref").alias("sort_key")
    versions = df.where(col("transaction_ref").isNotNull()).select(
        sort_key, "transaction_ref", *order
    )
    cols_to_drop = [name for name in versions.columns if name not in columns]
    return get_last_row_per_key(
        versions, ["sort_key", "transaction_ref"], order, *extra_aggs
    ).drop(*cols_to_drop)


def get_current_transactions(
    df: DataFrame, columns: Sequence[str] = STORED_COLUMNS
) -> DataFrame:
    """Return the latest row per reference and all rows with a null reference, each with its ``versions`` count."""
    if "versions" in df.columns:
        return df.select(*columns, "versions")
    if "source_type" in columns and "additional_data" not in columns:
        df = _truncate_attributes(df)
    null_ref_rows = df.where(col("transaction_ref").isNull()).select(
        *columns, lit(1).alias("versions")
    )
    return null_ref_rows.unionByName(
        get_latest_versions(df, columns, count("*").alias("versions"))
    )


def dedup_transactions(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate transactions by reference, so that replays and corrections are counted once.

    Writes the table ``current`` under ``folder``; a rerun overwrites it.
    """
    current = get_current_transactions(read_stored_transactions(spark, tables_dir))
    return OverwriteTable(
        spark, f"{resolve_output_folder(spark, folder, 'dedup_transactions')}/current"
    ).replace(current)


def _truncate_attributes(df: DataFrame) -> DataFrame:
    """Truncate ``additional_data`` to the prefix needed to break version ties between feeds.

    JSON strings with different first keys sort by those keys, and each feed writes its own keys. Every value is
    therefore truncated after its first colon, unless the same first key appears in more than one feed.
    """
    attributes = col("additional_data")
    has_key = attributes.contains(":")
    first_key = concat(substring_index(attributes, ":", 1), lit(":"))
    feed_keys = (
        df.where(has_key).select(first_key.alias("first_key"), "source_type").distinct()
    )
    if not feed_keys.groupBy("first_key").count().where(col("count") > 1).isEmpty():
        return df
    return df.withColumn(
        "additional_data", when(has_key, first_key).otherwise(attributes)
    )
