"""Compare the versions of each transaction reference: within stored data, between feeds and across corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from milewright.functions.grammar import CORRECTION_MARKER
from milewright.functions.text import text_fields
from milewright.functions.values import concat_matching_names, all_not_null, total
from milewright.operators.joins import lookup_join, narrow_to
from milewright.operators.ordered import OrderedScan
from milewright.plans.curation.current import (
    get_latest_versions,
    read_stored_transactions,
    get_version_order,
)
from milewright.plans.parsing.feeds import parse_feeds, read_feeds
from milewright.plans.parsing.text_logs import log_records
from milewright.schema import FEEDS, VERSIONED_FIELDS
from milewright.sources.scratch import materialize
from milewright.sources.tables import read_table

_REFERENCE_KEY = ["transaction_ref"]
_POSITION_COLUMNS = ("arrived_at", "file_id", "record_no")


def find_duplicate_references(stored: DataFrame) -> DataFrame:
    """Return one row per reference that was loaded more than once, with its ``kind`` and the excess points credited.

    A simple count finds the few duplicate references. Their rows are pre-aggregated by member and points, so that
    distinct values are counted without shuffling all rows of a reference to one task.
    """
    version_order = get_version_order(["earned_points"])
    rows_with_ref = stored.where(all_not_null("transaction_ref")).select(
        *_REFERENCE_KEY, *version_order
    )
    duplicate_refs = (
        rows_with_ref.groupBy(*_REFERENCE_KEY)
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    variants = (
        lookup_join(rows_with_ref, duplicate_refs, _REFERENCE_KEY, "left_semi")
        .groupBy("transaction_ref", "customer_id", "earned_points")
        .agg(
            count("*").alias("rows"),
            F.min("loaded_at").alias("first"),
            F.max(struct(*version_order)).alias("last"),
        )
    )
    reference_stats = variants.groupBy("transaction_ref").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("earned_points").alias("points_count"),
        F.min("first").alias("first_loaded"),
        F.max("last").alias("kept"),
        total(col("rows") * col("earned_points")).alias("credited"),
    )
    kind = (
        when(col("customer_count") > 1, "customer_conflict")
        .when(col("points_count") > 1, "points_conflict")
        .otherwise("replay")
    )
    excess_points = col("credited") - zeroifnull("kept.earned_points")
    return (
        reference_stats.where(col("row_count") > 1)
        .withColumns(
            {
                "last_loaded": col("kept.loaded_at"),
                "kind": kind,
                "excess_points": excess_points,
            }
        )
        .drop("kept", "credited")
    )


def reconcile_feeds(landed: DataFrame) -> DataFrame:
    """Return one row per reference comparing its latest version in each feed, on the fields non-null in both."""
    version = struct(*_POSITION_COLUMNS, *VERSIONED_FIELDS)
    latest_by_feed = (
        landed.where(all_not_null("transaction_ref"))
        .groupBy("transaction_ref")
        .agg(
            *[
                count_if(col("source_type") == feed).alias(f"{feed}_rows")
                for feed in FEEDS
            ],
            *[
                F.max(when(col("source_type") == feed, version)).alias(feed)
                for feed in FEEDS
            ],
        )
    )
    differing_fields = concat_matching_names(
        {name: col("text")[name] != col("json")[name] for name in VERSIONED_FIELDS}
    )
    status = (
        when(col("json").isNull(), "text_only")
        .when(col("text").isNull(), "json_only")
        .when(differing_fields != "", "conflict")
        .otherwise("agree")
    )
    return latest_by_feed.select(
        "transaction_ref",
        "text_rows",
        "json_rows",
        *[col(feed)["earned_points"].alias(f"{feed}_points") for feed in FEEDS],
        status.alias("status"),
        differing_fields.alias("differing_fields"),
    )


def compare_corrections(text_files: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each log record marked as modified with its previous landed version, falling back to the stored one.

    A stored version has no arrival time, so it sorts before the landed versions of its reference.
    """
    record = col("record")
    parsed = materialize(
        log_records(text_files).select(
            *_POSITION_COLUMNS,
            record.contains(CORRECTION_MARKER).alias("corrects"),
            *text_fields(record),
        )
    ).where(all_not_null("transaction_ref"))
    corrections = parsed.where("corrects")
    landed = narrow_to(parsed, corrections, _REFERENCE_KEY).withColumn(
        "origin", lit("landed")
    )
    latest_stored = get_latest_versions(
        narrow_to(stored, corrections, _REFERENCE_KEY),
        [*_REFERENCE_KEY, *VERSIONED_FIELDS],
    )
    versions = landed.unionByName(
        latest_stored.withColumn("origin", lit("stored")), allowMissingColumns=True
    )

    scan = OrderedScan.over(versions, _REFERENCE_KEY, _POSITION_COLUMNS).with_previous(
        "old", struct("origin", *VERSIONED_FIELDS)
    )
    previous = col("old")
    changed_fields = concat_matching_names(
        {name: ~previous[name].eqNullSafe(col(name)) for name in VERSIONED_FIELDS}
    )
    return scan.rows.where("corrects").select(
        "file_id",
        "record_no",
        "transaction_ref",
        coalesce(previous["origin"], lit("none")).alias("predecessor"),
        previous["earned_points"].alias("old_points"),
        col("earned_points").alias("new_points"),
        when(previous.isNotNull(), changed_fields).alias("changed_fields"),
    )


def conflicting_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that transaction references are unique, and classify duplicates as harmless replays or conflicts."""
    return find_duplicate_references(read_stored_transactions(spark, tables_dir))


def cross_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the text feed with the JSON feed, reporting missing references and mismatched fields."""
    return reconcile_feeds(parse_feeds(read_feeds(spark, tables_dir)))


def correction_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an audit trail of the corrections in the text logs and the fields each one changes."""
    return compare_corrections(
        read_table(spark, tables_dir, "text_files", spread=True),
        read_stored_transactions(spark, tables_dir),
    )
