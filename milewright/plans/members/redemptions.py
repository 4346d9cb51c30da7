"""Allocate redemptions to credits in first-in, first-out (FIFO) order.

Running sums in date order assign each credit and each redemption a range within the member's cumulative points.
A redemption consumes points from a credit wherever their ranges overlap.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from milewright.functions.values import has_customer_id, is_spendable, all_not_null
from milewright.operators.ordered import OrderedScan
from milewright.plans.curation.current import read_current
from milewright.plans.members.balances import get_statement_lines
from milewright.plans.parsing.feeds import union_by_name
from milewright.sources.scratch import materialize
from milewright.sources.tables import read_table

_MEMBER_KEY = ["customer_id"]
_REQUEST_ORDER = ["redeemed_at", "redemption_id"]


def is_valid_request() -> Column:
    """Return whether a redemption has a customer ID and positive points; never null."""
    return coalesce(has_customer_id() & (col("points") > 0), lit(False))


def allocate_redemptions_fifo(
    statement_lines_df: DataFrame, redemptions_df: DataFrame, expiry_days: int = 365
) -> DataFrame:
    """Return the ``points`` each redemption consumes from each credit, plus a row with no credit for any shortfall.

    Only credits dated on or before the redemption are eligible. All unspent points expire after ``expiry_days`` without a credit.
    """
    ledger_df = materialize(
        _add_cumulative_credits(
            statement_lines_df.where(is_spendable()),
            redemptions_df.where(is_valid_request()),
            expiry_days,
        )
    )
    redemption_ranges_df = materialize(
        _compute_redemption_ranges(ledger_df.where(all_not_null("redemption_id")))
    )
    shortfall = col("points") - (col("end") - col("start"))
    shortfalls_df = redemption_ranges_df.where(shortfall > 0).select(
        "redemption_id", *_MEMBER_KEY, shortfall.alias("points")
    )
    return union_by_name(
        [
            _match_overlapping_ranges(
                ledger_df.where(all_not_null("transaction_ref")), redemption_ranges_df
            ),
            shortfalls_df,
        ]
    )


def redeem_oldest_points_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate each redemption to credits, oldest first, and report any shortfall."""
    return allocate_redemptions_fifo(
        get_statement_lines(read_current(spark, tables_dir)),
        read_table(spark, tables_dir, "redemptions"),
    )


def _add_cumulative_credits(
    credits_df: DataFrame, requests_df: DataFrame, expiry_days: int
) -> DataFrame:
    """Union credits and requests, adding cumulative ``credited`` points and, for requests, how many have ``lapsed``."""
    credits_df = credits_df.select(
        *_MEMBER_KEY,
        col("transaction_date").alias("day"),
        "transaction_ref",
        "earned_points",
    )
    requests_df = requests_df.select(
        *_MEMBER_KEY,
        col("redeemed_at").cast("date").alias("day"),
        *_REQUEST_ORDER,
        "points",
    )
    is_credit = all_not_null("transaction_ref")
    is_after_expiry = datediff("day", "last_credit") > expiry_days
    prior_points = col("credited") - zeroifnull("earned_points")
    scan = (
        OrderedScan.over(
            union_by_name([credits_df, requests_df]),
            _MEMBER_KEY,
            ["day", *_REQUEST_ORDER, "transaction_ref"],
        )
        .with_running_sums(credited=col("earned_points"))
        .with_previous("last_credit", when(is_credit, col("day")))
        .with_previous("lapsed", when(is_after_expiry, prior_points))
    )
    return scan.rows.withColumn(
        "lapsed", when(is_after_expiry, prior_points).otherwise(zeroifnull("lapsed"))
    )


def _compute_redemption_ranges(requests_df: DataFrame) -> DataFrame:
    """Compute the range of cumulative points, from ``start`` to ``end``, that each request consumes.

    The total redeemed since the last expiry equals the total requested minus the largest shortfall so far.
    """
    requested_end = col("lapsed") + col("asked")
    end = requested_end + least(col("shortfall"), lit(0))
    scan = (
        OrderedScan.over(requests_df, [*_MEMBER_KEY, "lapsed"], _REQUEST_ORDER)
        .with_running_sums(asked=col("points"))
        .with_running_minima(shortfall=col("credited") - requested_end)
        .with_previous("start", end)
    )
    return scan.rows.select(
        "redemption_id",
        *_MEMBER_KEY,
        "points",
        coalesce("start", "lapsed").alias("start"),
        end.alias("end"),
    )


def _match_overlapping_ranges(
    credits_df: DataFrame, redemption_ranges_df: DataFrame
) -> DataFrame:
    """Forward-fill the latest credit and redemption at each range start and return their overlap in points."""
    credit = struct("transaction_ref", "day", col("credited").alias("end")).alias(
        "credit"
    )
    credits_df = credits_df.select(
        *_MEMBER_KEY, (col("credited") - col("earned_points")).alias("start"), credit
    )
    redemption_ranges_df = redemption_ranges_df.where(col("start") < col("end"))
    range_starts_df = union_by_name(
        [
            credits_df,
            redemption_ranges_df.select(
                *_MEMBER_KEY, "start", struct("redemption_id", "end").alias("draw")
            ),
        ]
    )
    scan = OrderedScan.over(range_starts_df, _MEMBER_KEY, ["start", "draw"])
    with_previous_df = (
        scan.with_previous("open_credit", col("credit"))
        .with_previous("open_draw", col("draw"))
        .rows
    )
    filled_df = with_previous_df.withColumns(
        {name: coalesce(name, f"open_{name}") for name in ("credit", "draw")}
    )
    return filled_df.where(col("draw.end") > col("start")).select(
        "draw.redemption_id",
        *_MEMBER_KEY,
        "credit.transaction_ref",
        col("credit.day").alias("transaction_date"),
        (least("credit.end", "draw.end") - col("start")).alias("points"),
    )
