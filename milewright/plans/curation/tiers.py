"""Build member tier history (SCD Type 2) from the transactions that include a tier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number

from milewright.functions import extras
from milewright.functions.values import has_customer_id, all_not_null
from milewright.operators.aggregates import get_last_row_per_key
from milewright.operators.ordered import as_of_join
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.curation.enrichment import with_extras


def build_tier_periods(transactions: DataFrame) -> DataFrame:
    """Return one row per run of observed days on which a member had the same tier; ``valid_to`` is exclusive.

    Only the latest record per member and day is used, so each window partition is bounded by the number of days.
    """
    valid = transactions.where(has_customer_id() & all_not_null("transaction_date"))
    tiers = with_extras(
        valid.select("customer_id", "transaction_date", "loaded_at", "additional_data"),
        extras.tier,
    )
    daily_tiers = get_last_row_per_key(
        tiers.where(all_not_null("tier")),
        ["customer_id", "transaction_date"],
        ["loaded_at", "tier"],
    )

    member_window = Window.partitionBy("customer_id")
    date_window = member_window.orderBy("transaction_date")
    period_starts = daily_tiers.withColumns(
        {
            "day_no": row_number().over(date_window),
            "end_no": count("*").over(member_window) + 1,
            "continues": col("tier").eqNullSafe(lag("tier").over(date_window)),
        }
    ).where(~col("continues"))
    return period_starts.select(
        "customer_id",
        col("transaction_date").alias("valid_from"),
        lead("transaction_date").over(date_window).alias("valid_to"),
        "tier",
        (coalesce(lead("day_no").over(date_window), "end_no") - col("day_no")).alias(
            "observed_days"
        ),
    )


def with_tier(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the member's ``tier`` and ``tier_since`` as of each transaction's date."""
    start = col("valid_from")
    changes = periods.select(
        "customer_id",
        start.alias("transaction_date"),
        "tier",
        start.alias("tier_since"),
    )
    return as_of_join(transactions, changes, ["customer_id"], "transaction_date")


def member_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each member's tier history as contiguous, non-overlapping periods."""
    return build_tier_periods(read_stored_transactions(spark, tables_dir, spread=True))


def tier_at_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every transaction, including those without a tier, with the member's tier as of the flight date."""
    stored_df = read_stored_transactions(spark, tables_dir)
    transactions = stored_df.select(
        "transaction_ref",
        "customer_id",
        "transaction_date",
        "earned_points",
        "source_type",
    )
    return with_tier(transactions, member_tier_history(spark, tables_dir))
