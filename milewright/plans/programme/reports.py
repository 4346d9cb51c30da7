"""Reports on points and perks by channel, promotion, fare and tier. Each transaction is counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    grouping_id,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

from milewright.functions import extras
from milewright.functions.values import (
    normalize_channel,
    has_customer_id,
    truncate_to_month,
    null_if_empty,
    all_not_null,
    total,
)
from milewright.plans.curation.current import (
    get_current_transactions,
    read_current,
    read_stored_transactions,
)
from milewright.plans.curation.enrichment import with_extras
from milewright.plans.curation.tiers import (
    member_tier_history,
    build_tier_periods,
    with_tier,
)
from milewright.sources.scratch import materialize


def build_points_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up transactions, members and points by month, channel and feed; ``depth`` is the number of grouping columns.

    Pre-aggregating by member reduces even a pooled account to one row per month, channel and feed. Each member is
    then counted on their first row in each group, so the rollup is purely additive and shuffles no customer IDs.
    """
    columns = [
        "customer_id",
        "transaction_date",
        "earned_points",
        "channel",
        "source_type",
    ]
    levels = ("txn_month", "channel", "source_type")
    per_member = (
        get_current_transactions(transactions, columns)
        .groupBy(
            truncate_to_month("transaction_date").alias("txn_month"),
            normalize_channel(),
            "source_type",
            "customer_id",
        )
        .agg(count("*").alias("transactions"), total("earned_points").alias("points"))
    )
    first_row_flags = {
        f"first_at_{n}": _is_first_member_row(levels[:n], levels[n:])
        for n in range(len(levels) + 1)
    }
    flagged = per_member.withColumns(first_row_flags)
    members_by_depth = [
        count(when(col(name), null_if_empty(col("customer_id"))))
        for name in first_row_flags
    ]
    depth = len(levels) - bit_count(grouping_id())
    rolled_up = flagged.rollup(*levels).agg(
        depth.alias("depth"),
        F.sum("transactions").alias("transactions"),
        array(*members_by_depth)[depth].alias("members"),
        F.sum("points").alias("points"),
    )
    return rolled_up.select("depth", *levels, "transactions", "members", "points")


def compute_promo_performance(
    transactions: DataFrame, return_days: tuple[int, int] = (30, 120)
) -> DataFrame:
    """Compute each promo code's usage and cost, and count users who fly within ``return_days`` of their first use.

    Transactions are pre-aggregated by member, day and code, so a pooled account contributes at most one row per day
    to the join that finds returning members.
    """
    current = get_current_transactions(
        transactions,
        ["customer_id", "transaction_date", "earned_points", "additional_data"],
    )
    valid = current.where(has_customer_id() & all_not_null("transaction_date"))
    sum_exprs = [
        total(name).alias(name) for name in ("uses", "bonus_points", "earned_points")
    ]
    daily_totals = materialize(
        with_extras(valid, extras.promo_code, extras.bonus_points)
        .withColumn("uses", lit(1))
        .groupBy("customer_id", "transaction_date", "promo_code")
        .agg(*sum_exprs)
    )
    promo_users = (
        daily_totals.where(all_not_null("promo_code"))
        .groupBy("promo_code", "customer_id")
        .agg(F.min("transaction_date").alias("first_use"), *sum_exprs)
    )
    flight_dates = (
        daily_totals.select("customer_id", "transaction_date")
        .distinct()
        .toDF("flyer", "flown_on")
    )
    is_return = (col("flyer") == col("customer_id")) & date_diff(
        "flown_on", "first_use"
    ).between(*return_days)
    returning_counts = (
        promo_users.join(flight_dates, is_return, "left_semi")
        .groupBy("promo_code")
        .count()
    )
    promo_totals = promo_users.groupBy("promo_code").agg(
        *sum_exprs, count("*").alias("members")
    )
    return promo_totals.join(returning_counts, "promo_code", "left").select(
        "promo_code",
        "uses",
        "members",
        "bonus_points",
        "earned_points",
        zeroifnull("count").alias("returning_members"),
    )


def compute_fare_yield(transactions: DataFrame) -> DataFrame:
    """Compute points per fare unit by currency and cabin, for transactions with a positive fare and non-null points."""
    current = get_current_transactions(
        transactions, ["earned_points", "additional_data"]
    )
    return (
        with_extras(
            current.where(all_not_null("earned_points")),
            extras.fare_currency,
            extras.fare_amount,
            extras.cabin,
        )
        .where(col("fare_amount") > 0)
        .groupBy("fare_currency", "cabin")
        .agg(
            count("*").alias("transactions"),
            F.sum("fare_amount").alias("fare_total"),
            F.sum("earned_points").alias("points"),
        )
        .withColumn("points_per_unit", col("points") / col("fare_total").cast("double"))
    )


def compute_perk_uptake(transactions: DataFrame) -> DataFrame:
    """Aggregate lounge usage, promotion usage and extra points by feed and by tier as of the flight date."""
    current = get_current_transactions(
        transactions,
        ["customer_id", "transaction_date", "additional_data", "source_type"],
    )
    perks = with_extras(
        current.drop("versions"),
        extras.lounge_access,
        extras.promo_code,
        extras.extra_points,
    )
    return (
        with_tier(perks, build_tier_periods(transactions))
        .groupBy("tier", "source_type")
        .agg(
            count("*").alias("transactions"),
            count_distinct(null_if_empty(col("customer_id"))).alias("members"),
            count_if("lounge_access").alias("lounge_rows"),
            count("promo_code").alias("promo_rows"),
            total("extra_points").alias("extra_points"),
        )
    )


def summarize_tier_transitions(tier_periods: DataFrame) -> DataFrame:
    """Count transitions between each pair of tiers, with the average number of days spent in the previous tier."""
    next_tier = lead("tier").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    return (
        tier_periods.withColumns({"from_tier": col("tier"), "to_tier": next_tier})
        .where(all_not_null("to_tier"))
        .groupBy("from_tier", "to_tier")
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("members"),
            avg(date_diff("valid_to", "valid_from")).alias("mean_days_held"),
        )
    )


def channel_points_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report transactions, members and points by month, channel and feed, with subtotals and a grand total."""
    return build_points_rollup(read_current(spark, tables_dir))


def promo_code_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each promo code's usage, cost in bonus points and number of returning members."""
    return compute_promo_performance(read_current(spark, tables_dir))


def fare_points_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare points awarded with fares paid, by currency and booking class."""
    return compute_fare_yield(read_current(spark, tables_dir))


def perk_uptake_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the use of lounges, promotions and extra points between tiers, across both feeds."""
    return compute_perk_uptake(read_stored_transactions(spark, tables_dir))


def tier_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report tier transitions and time spent in the previous tier, to help tune the qualification rules."""
    return summarize_tier_transitions(member_tier_history(spark, tables_dir))


def _is_first_member_row(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Flag each member's first row per group. Rows must be unique on ``order_cols`` within a member and group.

    Ordering by the finer rollup levels in ``order_cols`` lets the windows at all depths share one shuffle and sort.
    """
    if not order_cols:
        return lit(True)
    return (
        row_number().over(
            Window.partitionBy("customer_id", *group_cols).orderBy(*order_cols)
        )
        == 1
    )
