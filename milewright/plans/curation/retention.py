"""Anonymize members whose retention period has ended, preserving their flights and points for aggregation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from milewright.functions.values import has_customer_id
from milewright.operators.joins import lookup_join
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.parsing.feeds import parse_feeds, read_feeds, union_by_name
from milewright.sources.outputs import OverwriteTable
from milewright.sources.scratch import materialize, resolve_output_folder, scratch_scope
from milewright.sources.tables import read_table

RETENTION_START = datetime(2024, 1, 1)


def anonymize_inactive_members(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Set ``customer_id`` to null for members not in ``active_ids``, and flag those rows as ``erased``."""
    joined = lookup_join(
        df, active_ids.select("customer_id", lit(True).alias("active")), ["customer_id"]
    )
    should_erase = coalesce(has_customer_id(), lit(False)) & col("active").isNull()
    flagged = joined.select(*df.columns, should_erase.alias("erased"))
    return flagged.withColumn("customer_id", when(~col("erased"), col("customer_id")))


def erase_dormant_members(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    cutoff: datetime = RETENTION_START,
) -> DataFrame:
    """Copy the transactions and redemptions, removing the IDs and attributes of members inactive since ``cutoff``.

    A member is active if they have any stored row, redemption or landed record at or after the cutoff (UTC). Writes
    ``processed_txns`` and ``redemptions`` under ``folder``; a rerun overwrites both. The inputs and superseded table
    versions are left untouched, so erasure is complete only after you delete those.
    """
    folder = resolve_output_folder(spark, folder, "erase_dormant_members")
    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    transactions = read_stored_transactions(spark, tables_dir)
    redemptions = read_table(spark, tables_dir, "redemptions")
    landed = parse_feeds(read_feeds(spark, tables_dir))
    activity = {
        "loaded_at": transactions,
        "redeemed_at": redemptions,
        "arrived_at": landed,
    }
    with scratch_scope(spark):
        recent = union_by_name(
            df.where(col(time_col) >= cutoff_ts).select("customer_id")
            for time_col, df in activity.items()
        )
        active_ids = materialize(recent.distinct())
        OverwriteTable(spark, f"{folder}/redemptions").replace(
            anonymize_inactive_members(redemptions, active_ids).drop("erased")
        )
        attributes = when(col("erased"), "{}").otherwise(col("additional_data"))
        anonymized = anonymize_inactive_members(transactions, active_ids).withColumn(
            "additional_data", attributes
        )
        return OverwriteTable(spark, f"{folder}/processed_txns").replace(anonymized)
