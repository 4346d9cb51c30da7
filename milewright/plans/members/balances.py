"""Compute each member's earned points and balance from deduplicated transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    inline,
    lag,
    lit,
    struct,
    when,
)

from milewright.functions import extras
from milewright.functions.values import (
    OVERFLOWED_POINTS,
    has_customer_id,
    all_not_null,
    total,
)
from milewright.operators.ordered import OrderedScan
from milewright.plans.curation.current import (
    get_current_transactions,
    get_latest_versions,
    read_current,
)
from milewright.plans.curation.enrichment import with_extras
from milewright.plans.members.profiles import SCORING_DAY

_LINE_COLUMNS = ("transaction_ref", "customer_id", "transaction_date", "earned_points")


def summarize_member_points(transactions_df: DataFrame) -> DataFrame:
    """Return each member's transaction count, earned and extra points, first and last dates, and route count."""
    columns = [
        "customer_id",
        "departure",
        "arrival",
        "transaction_date",
        "earned_points",
        "additional_data",
    ]
    current_df = with_extras(
        get_current_transactions(transactions_df, columns).where(has_customer_id()),
        extras.extra_points,
    )
    return current_df.groupBy("customer_id").agg(
        count("*").alias("transactions"),
        total("earned_points").alias("earned_points"),
        total("extra_points").alias("extra_points"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        count_distinct("departure", "arrival").alias("routes"),
    )


def get_statement_lines(transactions_df: DataFrame) -> DataFrame:
    """Select the statement columns of current transactions that have a reference, customer ID and date."""
    return get_latest_versions(transactions_df, _LINE_COLUMNS).where(
        has_customer_id() & all_not_null("transaction_date")
    )


def build_member_statements(
    transactions_df: DataFrame, trailing_days: int = 365
) -> DataFrame:
    """Return each member's dated transactions with ``line_no``, running ``balance`` and ``trailing_year_points``.

    Each line emits two extra events: one adds its points before any line on that date, and one subtracts them
    ``trailing_days`` later. This turns the rolling sum into a running sum, so one ordered scan computes all three columns.
    """
    transaction_date = col("transaction_date")
    points = col("earned_points").cast("bigint")
    event_specs = [
        (transaction_date, False, points),
        (transaction_date, True, lit(0)),
        (date_add(transaction_date, trailing_days), False, -points),
    ]
    events = [
        struct(
            event_date.alias("day"),
            lit(is_line).alias("is_line"),
            delta.alias("change"),
        )
        for event_date, is_line, delta in event_specs
    ]
    events_df = get_statement_lines(transactions_df).select("*", inline(array(*events)))
    scan = OrderedScan.over(
        events_df, ["customer_id"], ["day", "is_line", "transaction_ref"]
    ).with_running_sums(
        line_no=col("is_line").cast("int"),
        balance=when(col("is_line"), points),
        trailing_year_points=col("change"),
    )
    return scan.rows.where("is_line").select(
        *_LINE_COLUMNS, "line_no", "balance", "trailing_year_points"
    )


def aggregate_daily_earnings(
    transactions_df: DataFrame, as_of: date, inactivity_months: int = 12
) -> DataFrame:
    """Sum ``points`` per member and flight date before ``as_of``, setting ``lapsed_on`` if they have expired by then.

    A balance expires after ``inactivity_months`` without a flight; any flight before ``expires_on`` extends the whole
    balance. Windows run over daily totals, so partition size is bounded by the number of dates. Overflowed credits are
    not owed to members and are summed separately as ``overflowed_points``.
    """
    current_df = get_current_transactions(
        transactions_df, ["customer_id", "transaction_date", "earned_points"]
    )
    overflowed_points = (
        count_if(col("earned_points") == OVERFLOWED_POINTS) * OVERFLOWED_POINTS
    )
    daily_earnings_df = (
        current_df.where(has_customer_id() & (col("transaction_date") < as_of))
        .groupBy("customer_id", "transaction_date")
        .agg(
            (total("earned_points") - overflowed_points).alias("points"),
            overflowed_points.alias("overflowed_points"),
        )
        .withColumn("expires_on", add_months("transaction_date", inactivity_months))
    )
    date_desc_window = Window.partitionBy("customer_id").orderBy(
        desc("transaction_date")
    )
    expires_on = col("expires_on")
    lapsed_on = when(
        expires_on
        <= coalesce(lag("transaction_date").over(date_desc_window), lit(as_of)),
        expires_on,
    )
    return daily_earnings_df.withColumn("lapsed_on", lapsed_on).withColumn(
        "lapsed_on", F.min("lapsed_on").over(date_desc_window)
    )


def compute_points_expiry(daily_earnings_df: DataFrame) -> DataFrame:
    """Compute each member's ``live_points`` and ``expired_points`` from the output of ``aggregate_daily_earnings``."""
    is_expired = all_not_null("lapsed_on")
    return daily_earnings_df.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_flight"),
        F.max("expires_on").alias("expires_on"),
        total(when(~is_expired, col("points"))).alias("live_points"),
        total(when(is_expired, col("points"))).alias("expired_points"),
        total("overflowed_points").alias("overflowed_points"),
    )


def member_points_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each member's earned points, extra points and activity."""
    return summarize_member_points(read_current(spark, tables_dir))


def member_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each member's transactions with the running balance and trailing-year points."""
    return build_member_statements(read_current(spark, tables_dir))


def points_expiry(
    spark: SparkSession, tables_dir: str, as_of: date = SCORING_DAY
) -> DataFrame:
    """Compute each member's points that expired after a year without a flight, and when the remainder will expire."""
    return compute_points_expiry(
        aggregate_daily_earnings(read_current(spark, tables_dir), as_of)
    )
