"""Build member journeys from flight legs and identify travel companions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    lit,
    max_by,
    min_by,
    struct,
    upper,
    when,
)

from milewright.functions.values import (
    normalize_route,
    has_customer_id,
    all_not_null,
    total,
)
from milewright.operators.meetings import find_repeated_meetings
from milewright.operators.ordered import OrderedScan
from milewright.plans.curation.current import (
    get_latest_versions,
    read_current,
    read_stored_transactions,
)
from milewright.plans.members.profiles import TRAVEL_ORDER


def build_journeys(transactions_df: DataFrame, max_layover_days: int = 1) -> DataFrame:
    """Group each member's legs into journeys, linking legs that depart from the previous arrival within ``max_layover_days``."""
    current_df = get_latest_versions(
        transactions_df,
        ["customer_id", "departure", "arrival", "earned_points", *TRAVEL_ORDER],
    )
    legs_df = current_df.where(
        has_customer_id() & all_not_null("transaction_date", "departure", "arrival")
    ).select("customer_id", *TRAVEL_ORDER, *normalize_route(), "earned_points")
    layover_days = date_diff("transaction_date", "before.transaction_date")
    is_connection = (col("departure") == col("before.arrival")) & (
        layover_days <= max_layover_days
    )
    scan = (
        OrderedScan.over(legs_df, ["customer_id"], TRAVEL_ORDER)
        .with_previous("before", struct("arrival", "transaction_date"))
        .with_running_sums(
            leg_no=lit(1), journey_no=when(is_connection, 0).otherwise(1)
        )
    )
    return scan.rows.groupBy("customer_id", "journey_no").agg(
        min_by("departure", "leg_no").alias("origin"),
        max_by("arrival", "leg_no").alias("destination"),
        F.min("transaction_date").alias("start_date"),
        F.max("transaction_date").alias("end_date"),
        count("*").alias("legs"),
        total("earned_points").alias("points"),
    )


def find_travel_companions(transactions_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Return pairs of members who shared a flight on at least ``min_days`` distinct days."""
    member_flights_df = transactions_df.where(
        has_customer_id()
        & all_not_null("flight_no", "transaction_date", "departure", "arrival")
    ).select(
        col("customer_id").alias("person"),
        col("transaction_date").alias("day"),
        struct(upper("flight_no").alias("flight_no"), *normalize_route()).alias(
            "place"
        ),
    )
    pairs_df = find_repeated_meetings(member_flights_df, min_days)
    return pairs_df.toDF(
        "customer_a",
        "customer_b",
        "shared_flights",
        "shared_days",
        "first_date",
        "last_date",
    )


def member_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each member's connecting legs into journeys with their true origin and destination."""
    return build_journeys(read_current(spark, tables_dir))


def travel_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of members who repeatedly take the same flights, for household and companion offers."""
    return find_travel_companions(read_stored_transactions(spark, tables_dir))
