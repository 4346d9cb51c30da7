"""Programme accounting: points liability and restatements of closed months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    lead,
    lit,
    make_ym_interval,
    posexplode,
    sequence,
    trunc,
    when,
)

from milewright.functions.values import truncate_to_month, all_not_null, total
from milewright.operators.aggregates import get_last_row_per_key
from milewright.plans.curation.current import (
    read_current,
    read_stored_transactions,
    get_version_order,
)
from milewright.plans.members.balances import aggregate_daily_earnings
from milewright.plans.members.profiles import SCORING_DAY
from milewright.plans.quality.timeliness import LATE_AFTER_DAYS


def compute_restatements(
    transactions: DataFrame, grace_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compare each flight month's transactions and points at close (``grace_days`` after month end) with current totals.

    Both totals count only the version of each reference that was current at the time. References are first
    deduplicated to their latest version before each close, so the window has at most one row per month despite replays.
    """
    order_cols = get_version_order(["transaction_date", "earned_points"])
    booking_month = trunc(date_sub(col("loaded_at").cast("date"), grace_days), "month")
    booked = transactions.select(
        "transaction_ref", booking_month.alias("booked_in"), *order_cols
    )
    versions = get_last_row_per_key(
        booked.where(all_not_null("transaction_ref")),
        ["transaction_ref", "booked_in"],
        order_cols,
    ).withColumn(
        "replaced_in",
        lead("booked_in").over(
            Window.partitionBy("transaction_ref").orderBy("booked_in")
        ),
    )
    month = truncate_to_month("transaction_date")
    is_current = col("replaced_in").isNull()
    was_current_at_close = (col("booked_in") <= month) & (
        is_current | (col("replaced_in") > month)
    )
    return (
        versions.unionByName(
            booked.where(~all_not_null("transaction_ref")), allowMissingColumns=True
        )
        .where(all_not_null("transaction_date") & (was_current_at_close | is_current))
        .groupBy(month.alias("txn_month"))
        .agg(
            count_if(was_current_at_close).alias("closing_transactions"),
            total(when(was_current_at_close, col("earned_points"))).alias(
                "closing_points"
            ),
            count_if(is_current).alias("current_transactions"),
            total(when(is_current, col("earned_points"))).alias("current_points"),
        )
        .withColumn("restated_points", col("current_points") - col("closing_points"))
    )


def roll_forward_liability(daily_earnings: DataFrame, as_of: date) -> DataFrame:
    """Roll the points liability forward monthly, from the first month of ``aggregate_daily_earnings`` to ``as_of``.

    Points expire in the month of their last valid day. The running sum covers only one row per month.
    """
    movement_dates = array("transaction_date", date_sub("lapsed_on", 1))
    movements = (
        daily_earnings.select(
            "points",
            "overflowed_points",
            posexplode(movement_dates).alias("step", "day"),
        )
        .where(all_not_null("day"))
        .groupBy(truncate_to_month("day").alias("month"))
        .agg(
            total(when(col("step") == 0, col("points"))).alias("earned_points"),
            total(when(col("step") == 1, col("points"))).alias("expired_points"),
            total(when(col("step") == 0, col("overflowed_points"))).alias(
                "overflowed_points"
            ),
        )
    )
    span_end = date_sub(
        coalesce(lead("month").over(Window.orderBy("month")), lit(as_of)), 1
    )
    spans = movements.withColumn(
        "month", sequence("month", span_end, make_ym_interval(months=lit(1)))
    )
    months = spans.select(
        posexplode("month").alias("idle", "month"), *movements.columns[1:]
    )
    movements = months.withColumns(
        {
            name: col(name) * (col("idle") == 0).cast("int")
            for name in movements.columns[1:]
        }
    )
    net_change = col("earned_points") - col("expired_points")
    balances = movements.withColumn(
        "closing_points", F.sum(net_change).over(Window.orderBy("month"))
    )
    opening = (col("closing_points") - net_change).alias("opening_points")
    return balances.select(
        "month",
        opening,
        "earned_points",
        "expired_points",
        "closing_points",
        "overflowed_points",
    )


def points_liability(
    spark: SparkSession, tables_dir: str, as_of: date = SCORING_DAY
) -> DataFrame:
    """Report the monthly points liability: opening balance, points earned, points expired and closing balance."""
    return roll_forward_liability(
        aggregate_daily_earnings(read_current(spark, tables_dir), as_of), as_of
    )


def monthly_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how late-arriving and corrected transactions have changed each month's points since its close."""
    return compute_restatements(read_stored_transactions(spark, tables_dir))
