"""Profile members for marketing: preferences, RFM scores, retention and channel switching."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_diff,
    explode,
    lit,
    map_from_arrays,
    month,
    year,
)

from milewright.functions import extras
from milewright.functions.values import (
    normalize_channel,
    normalize_route,
    has_customer_id,
    truncate_to_month,
    all_not_null,
    total,
)
from milewright.operators.aggregates import compute_exact_percentiles, get_most_frequent
from milewright.operators.joins import has_skewed_key
from milewright.operators.ordered import OrderedScan
from milewright.plans.curation.current import (
    get_current_transactions,
    get_latest_versions,
    read_current,
    read_stored_transactions,
)
from milewright.plans.curation.enrichment import with_extras
from milewright.session import get_shuffle_partitions
from milewright.sources.scratch import materialize

SCORING_DAY = date(2025, 1, 1)

# Sort key for a member's transactions.
TRAVEL_ORDER = ("transaction_date", "loaded_at", "transaction_ref")

_PREFERENCE_DIMENSIONS = ["channel", "departure", "arrival", "cabin"]
_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def compute_preferences(transactions_df: DataFrame) -> DataFrame:
    """Return each member's most frequent channel, departure, arrival and cabin.

    Most members have few rows per partition, so map-side aggregation saves little. Their transactions are
    repartitioned by member before exploding. Only skewed members, too large for one task, are aggregated map-side.
    """
    columns = ["customer_id", "channel", "departure", "arrival", "additional_data"]
    current_df = with_extras(
        get_current_transactions(transactions_df, columns).where(has_customer_id()),
        extras.cabin,
    )
    dimensions_df = materialize(
        current_df.select(
            "customer_id", normalize_channel(), *normalize_route(), "cabin"
        )
    )
    # After the shuffle, each row explodes into one row per dimension.
    num_partitions = len(_PREFERENCE_DIMENSIONS) * get_shuffle_partitions(
        transactions_df.sparkSession
    )
    is_skewed = has_skewed_key(dimensions_df, ["customer_id"], num_partitions)
    repartitioned_df = dimensions_df.where(~is_skewed).repartition(
        num_partitions, "customer_id"
    )
    return _get_most_frequent_values(repartitioned_df).unionByName(
        _get_most_frequent_values(dimensions_df.where(is_skewed))
    )


def compute_rfm_scores(transactions_df: DataFrame, as_of: date) -> DataFrame:
    """Score each member's recency, frequency and points before ``as_of`` as 1 + floor(5 * fraction ranked lower).

    A member outranks k fifths of all members exactly when their metric exceeds the k-th quintile, so twelve exact
    quintile thresholds replace three global sorts.
    """
    current_df = get_current_transactions(
        transactions_df, ["customer_id", "transaction_date", "earned_points"]
    )
    members_df = materialize(
        current_df.where(has_customer_id() & (col("transaction_date") < as_of))
        .groupBy("customer_id")
        .agg(
            date_diff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
            count("*").alias("transactions"),
            total("earned_points").alias("points"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("transactions"),
        "points_score": col("points"),
    }
    counts_df = (
        members_df.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    quintiles = {
        row.score: row
        for row in compute_exact_percentiles(
            counts_df, ["score"], "merit", _QUINTILES
        ).collect()
    }
    for score_col, metric in metrics.items():
        thresholds = (
            [quintiles[score_col][name] for name in _QUINTILES] if quintiles else []
        )
        members_df = members_df.withColumn(
            score_col,
            sum(((metric > threshold).cast("int") for threshold in thresholds), lit(1)),
        )
    return members_df


def compute_cohort_retention(transactions_df: DataFrame) -> DataFrame:
    """Compute monthly active members and retention for cohorts defined by month of first flight.

    Flights dated after their load date are invalid and are excluded.
    """
    valid_flights_df = transactions_df.where(
        has_customer_id() & (col("transaction_date") <= col("loaded_at").cast("date"))
    )
    active_months_df = valid_flights_df.select(
        "customer_id", truncate_to_month("transaction_date").alias("month")
    ).distinct()
    cohorts_df = active_months_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    active_counts_df = cohorts_df.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_members"))
    # Every member is active in their first month, so that month's count is the cohort size.
    cohort_stats_df = active_counts_df.withColumn(
        "cohort_size", F.max("active_members").over(Window.partitionBy("cohort_month"))
    )
    return cohort_stats_df.withColumn(
        "retention", col("active_members") / col("cohort_size")
    )


def count_channel_transitions(transactions_df: DataFrame) -> DataFrame:
    """Count channel transitions between each member's consecutive transactions, including self-transitions."""
    current_df = get_latest_versions(
        transactions_df, ["customer_id", "channel", *TRAVEL_ORDER]
    )
    valid_df = current_df.where(
        has_customer_id() & all_not_null("transaction_date", "channel")
    ).withColumn("channel", normalize_channel())
    scan = OrderedScan.over(valid_df, ["customer_id"], TRAVEL_ORDER).with_previous(
        "from_channel", col("channel")
    )
    transitions_df = (
        scan.rows.where(all_not_null("from_channel"))
        .groupBy("from_channel", col("channel").alias("to_channel"))
        .agg(count("*").alias("moves"), count_distinct("customer_id").alias("members"))
    )
    return transitions_df.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_channel"))
    )


def member_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each member's most frequent channel, airports and cabin, for personalised offers."""
    return compute_preferences(read_current(spark, tables_dir))


def member_rfm_scores(
    spark: SparkSession, tables_dir: str, as_of: date = SCORING_DAY
) -> DataFrame:
    """Score every member from 1 to 5 on recency, frequency and points, for targeted marketing."""
    return compute_rfm_scores(read_current(spark, tables_dir), as_of)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group members into cohorts by month of first flight and count how many fly in each later month."""
    return compute_cohort_retention(read_stored_transactions(spark, tables_dir))


def channel_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how often members keep or switch channels between consecutive transactions."""
    return count_channel_transitions(read_current(spark, tables_dir))


def _get_most_frequent_values(dimensions_df: DataFrame) -> DataFrame:
    dimension_map = map_from_arrays(
        lit(_PREFERENCE_DIMENSIONS), array(*_PREFERENCE_DIMENSIONS)
    )
    non_null_df = dimensions_df.select(
        "customer_id", explode(dimension_map).alias("aspect", "value")
    ).where(all_not_null("value"))
    return get_most_frequent(
        non_null_df.groupBy(*non_null_df.columns).count(),
        ["customer_id", "aspect"],
        "value",
    ).select(
        "customer_id",
        "aspect",
        col("top_value").alias("favourite"),
        col("top_count").alias("favourite_count"),
        col("row_count").alias("known_count"),
        "distinct_values",
    )
