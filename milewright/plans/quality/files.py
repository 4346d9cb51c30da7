"""Audit landed files: build the ingest manifest, detect duplicate uploads and quarantine invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    count,
    lit,
    octet_length,
    sha2,
    size,
    unhex,
    when,
    zeroifnull,
)

from milewright.functions.json_text import get_document_error
from milewright.functions.values import (
    add_optimizer_barrier,
    is_unreadable,
    get_missing_required_fields,
    all_not_null,
    seconds_between,
)
from milewright.operators.aggregates import get_first_row_per_key
from milewright.operators.joins import lookup_join
from milewright.plans.parsing.feeds import (
    Feeds,
    parse_feeds_balanced,
    with_parsed_rows,
    read_feeds,
)
from milewright.schema import FIELDS
from milewright.sources.outputs import OverwriteTable
from milewright.sources.scratch import materialize, resolve_output_folder, scratch_scope
from milewright.sources.tables import read_table


def build_manifest(feeds: Feeds) -> DataFrame:
    """Return one row per file with its size, row counts and status. Requires no shuffle."""
    rows = col("rows")
    file_stats = with_parsed_rows(feeds, FIELDS).select(
        "source_type",
        "file_id",
        "file_name",
        "sender",
        zeroifnull(octet_length("content")).cast("bigint").alias("size_bytes"),
        _array_size(rows).alias("row_count"),
        _array_size(F.filter(rows, lambda row: is_unreadable(row))).alias(
            "unreadable_rows"
        ),
        _array_size(array_distinct(array_compact(rows["transaction_ref"]))).alias(
            "distinct_refs"
        ),
        _sum_points(rows).alias("points"),
    )
    status = (
        when(col("row_count") == 0, "empty")
        .when(col("unreadable_rows") == col("row_count"), "failed")
        .when(col("unreadable_rows") > 0, "partial")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)


def find_duplicate_files(feeds: Feeds) -> DataFrame:
    """Return the files that duplicate an earlier file in the same feed, with the extra rows and points they add.

    Files are compared by SHA-256 digest, so their content is read once and never shuffled.
    """
    fingerprints = materialize(
        with_parsed_rows(feeds, ["earned_points"])
        .where(col("content") != "")
        .select(
            "source_type",
            unhex(sha2("content", 256)).alias("digest"),
            "arrived_at",
            "file_id",
            _array_size(col("rows")).alias("extra_rows"),
            _sum_points(col("rows")).alias("extra_points"),
        )
    )
    content_key = ["source_type", "digest"]
    arrival_order = ["arrived_at", "file_id"]
    originals = (
        get_first_row_per_key(
            fingerprints.select(*content_key, *arrival_order),
            content_key,
            arrival_order,
            count("*").alias("uploads"),
        )
        .where(col("uploads") > 1)
        .select(
            *content_key,
            col("file_id").alias("original_file_id"),
            col("arrived_at").alias("first_arrival"),
        )
    )
    return (
        lookup_join(fingerprints, originals, content_key, "inner")
        .where(col("file_id") != col("original_file_id"))
        .withColumn(
            "delay_seconds", seconds_between(col("first_arrival"), col("arrived_at"))
        )
        .select(
            "source_type",
            "file_id",
            "original_file_id",
            "delay_seconds",
            "extra_rows",
            "extra_points",
        )
    )


def quarantine_invalid_rows(
    landed: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows with all required fields to ``usable`` and the rest to ``quarantine``, and read both tables back.

    The rows are parsed once for both tables. Quarantined rows keep all their columns so that they can be repaired.
    """
    spark = landed.sparkSession
    validation_columns = {
        "missing_fields": get_missing_required_fields(),
        "unreadable": is_unreadable(),
    }
    is_valid = col("missing_fields") == ""
    with scratch_scope(spark):
        checked_rows = materialize(landed.withColumns(validation_columns))
        valid_rows = OverwriteTable(spark, f"{folder}/usable").replace(
            checked_rows.where(is_valid).drop(*validation_columns)
        )
        return valid_rows, OverwriteTable(spark, f"{folder}/quarantine").replace(
            checked_rows.where(~is_valid)
        )


def find_malformed_documents(json_files: DataFrame) -> DataFrame:
    """Return the JSON files that cannot be parsed, with the ``cause``."""
    checked_files = json_files.withColumn(
        "cause", add_optimizer_barrier(get_document_error(col("content")))
    )
    return checked_files.where(all_not_null("cause")).select(
        "file_id", "file_name", "sender", "arrived_at", "cause", "content"
    )


def file_ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the size, row counts, points and parse status of every landed file."""
    return build_manifest(read_feeds(spark, tables_dir))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that were re-uploaded under another name, and the rows and points they double-count."""
    return find_duplicate_files(read_feeds(spark, tables_dir))


def quarantine_bad_records(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the landed rows that have member, date, points and reference; quarantine and list the rest with reasons."""
    landed = parse_feeds_balanced(read_feeds(spark, tables_dir))
    _, quarantined_rows = quarantine_invalid_rows(
        landed, resolve_output_folder(spark, folder, "quarantine_bad_records")
    )
    return quarantined_rows.select(
        "source_type",
        "file_id",
        "record_no",
        "file_name",
        "missing_fields",
        "unreadable",
    )


def unreadable_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw content and error cause of every unreadable JSON file, so that its sender can repair it."""
    return find_malformed_documents(
        read_table(spark, tables_dir, "json_files", spread=True)
    )


def _array_size(array: Column) -> Column:
    return size(array).cast("bigint")


def _sum_points(rows: Column) -> Column:
    return aggregate(
        array_compact(rows["earned_points"]),
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
