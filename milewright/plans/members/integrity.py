"""Detect potential misuse: duplicate flight claims, accounts linked by shared references, and account sharing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lag,
    lead,
    lit,
    to_json,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from milewright.functions.values import (
    normalize_route,
    has_customer_id,
    all_not_null,
    total,
)
from milewright.operators.aggregates import get_first_row_per_key
from milewright.operators.graphs import connected_components
from milewright.operators.joins import has_skewed_key, lookup_join
from milewright.plans.curation.current import (
    get_current_transactions,
    get_latest_versions,
    read_current,
    read_stored_transactions,
)
from milewright.session import get_shuffle_partitions
from milewright.sources.scratch import materialize


def find_duplicate_claims(transactions_df: DataFrame) -> DataFrame:
    """Return one row per member, flight and date with multiple references; all but the first loaded count as excess."""
    leg_key = ["customer_id", "flight_no", "transaction_date"]
    claim_order = ["loaded_at", "transaction_ref"]
    candidates_df = _find_duplicate_candidates(
        transactions_df, [*leg_key, *claim_order, "earned_points"]
    )
    claims_df = candidates_df.where(
        has_customer_id() & all_not_null(*leg_key)
    ).withColumn("flight_no", upper("flight_no"))
    legs_df = get_first_row_per_key(
        claims_df,
        leg_key,
        claim_order,
        count("*").alias("claims"),
        total("earned_points").alias("total_points"),
    )
    return legs_df.where(col("claims") > 1).select(
        *leg_key,
        "claims",
        col("transaction_ref").alias("first_ref"),
        "total_points",
        (col("total_points") - zeroifnull("earned_points")).alias("excess_points"),
    )


def group_linked_accounts(transactions_df: DataFrame) -> DataFrame:
    """Group members by shared references, labelling each with the group's size and minimum customer ID.

    Members sharing a reference are linked only to its minimum customer ID, which connects them with one edge each.
    """
    credits_df = transactions_df.where(has_customer_id()).select(
        "transaction_ref", "customer_id"
    )
    referenced_df = credits_df.where(all_not_null("transaction_ref"))
    shared_refs_df = (
        referenced_df.groupBy("transaction_ref")
        .agg(F.min("customer_id").alias("src"), F.max("customer_id").alias("greatest"))
        .where(col("src") != col("greatest"))
        .drop("greatest")
    )
    links_df = lookup_join(referenced_df, shared_refs_df, ["transaction_ref"], "inner")
    edges_df = (
        links_df.select("src", col("customer_id").alias("dst"))
        .where(col("src") != col("dst"))
        .distinct()
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "customer_id"
    )
    members_df = credits_df.select("customer_id").distinct()
    return members_df.join(components_df, "customer_id", "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def detect_account_sharing(transactions_df: DataFrame) -> DataFrame:
    """Return members with same-day legs that cannot form a single itinerary in any order.

    Each departure without a matching arrival at that airport implies one traveller, as does each disconnected round
    trip. Ground transfers produce the same pattern, so the meaningful signal is the proportion of flagged days.
    """
    member_day_key = ["customer_id", "transaction_date"]

    def build_node_id(airport_col: str, output_col: str) -> Column:
        return to_json(
            array(
                *[
                    col(col_name).cast("string")
                    for col_name in (*member_day_key, airport_col)
                ]
            )
        ).alias(output_col)

    legs_df = materialize(
        get_current_transactions(
            transactions_df, [*member_day_key, "flight_no", "departure", "arrival"]
        )
        .select(
            *member_day_key, upper("flight_no").alias("flight_no"), *normalize_route()
        )
        .where(
            has_customer_id()
            & all_not_null("transaction_date", "flight_no")
            & (col("departure") != col("arrival"))
        )
        .distinct()
    )
    endpoints_df = legs_df.select(
        *member_day_key,
        explode(create_map("departure", lit(1), "arrival", lit(-1))).alias(
            "airport", "n"
        ),
    )
    net_departures_df = endpoints_df.groupBy(
        *member_day_key, build_node_id("airport", "node")
    ).agg(greatest(F.sum("n"), lit(0)).alias("starters"))
    components_df = connected_components(
        legs_df.select(
            build_node_id("departure", "src"), build_node_id("arrival", "dst")
        )
    )
    component_totals_df = (
        net_departures_df.join(components_df, "node")
        .groupBy(*member_day_key, "component")
        .agg(F.sum("starters").alias("starters"))
    )
    daily_travellers_df = component_totals_df.groupBy(*member_day_key).agg(
        F.sum(greatest("starters", lit(1))).alias("travellers")
    )
    is_shared = col("travellers") > 1
    members_df = daily_travellers_df.groupBy("customer_id").agg(
        count("*").alias("flight_days"),
        count_if(is_shared).alias("shared_days"),
        F.max("travellers").alias("most_travellers"),
        F.max(when(is_shared, col("transaction_date"))).alias("last_shared_date"),
    )
    return members_df.where(col("shared_days") > 0)


def double_credit_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find flights that were credited to the same member more than once under different references."""
    return find_duplicate_claims(read_current(spark, tables_dir))


def linked_member_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by credits for the same reference."""
    return group_linked_accounts(read_stored_transactions(spark, tables_dir))


def shared_account_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accounts that appear to be shared because one person could not have flown all of a day's legs."""
    return detect_account_sharing(read_current(spark, tables_dir))


def _find_duplicate_candidates(
    transactions_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the latest versions for a superset of the references that share a leg with another reference.

    Duplicates are rare, so this prefilter shuffles only each version's reference and leg hash. Stale versions and hash
    collisions can only add false positives. All rows are kept for skewed legs that are too large for one task.
    """
    if "versions" in transactions_df.columns:
        # Persisted current rows need no shuffle by reference, so there is none for the candidates to reuse.
        return get_latest_versions(transactions_df, columns)
    leg_key = ["customer_id", upper("flight_no"), "transaction_date"]
    num_partitions = get_shuffle_partitions(transactions_df.sparkSession)
    is_skewed = has_skewed_key(transactions_df, leg_key, num_partitions)
    transaction_ref = col("transaction_ref")
    leg_window = Window.partitionBy("leg_hash").orderBy("transaction_ref")
    candidate_refs_df = (
        transactions_df.where(
            has_customer_id()
            & all_not_null("flight_no", "transaction_date", "transaction_ref")
            & ~is_skewed
        )
        .select(xxhash64(*leg_key).alias("leg_hash"), transaction_ref)
        .repartition(num_partitions, "leg_hash")
        .withColumns(
            {
                "before": lag(transaction_ref).over(leg_window),
                "after": lead(transaction_ref).over(leg_window),
            }
        )
        .where((transaction_ref != col("before")) | (transaction_ref != col("after")))
        .select(transaction_ref)
    )
    # A join would reshuffle all rows. Instead, union a null-filled marker row per candidate, which never ranks as latest.
    marked_df = transactions_df.unionByName(candidate_refs_df, allowMissingColumns=True)
    current_df = get_latest_versions(
        marked_df, columns, bool_or(col("loaded_at").isNull()).alias("is_suspect")
    )
    return current_df.where(col("is_suspect") | is_skewed).drop("is_suspect")
