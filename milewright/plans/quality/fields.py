"""Monitor extraction quality: field completeness, rule outcomes and unrecognized labels."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    row_number,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType

from milewright.functions.grammar import LINE_LABEL, STANDARD_GRAMMAR, LogGrammar
from milewright.functions.text import extract_field, get_rule_outcome
from milewright.functions.values import (
    add_optimizer_barrier,
    truncate_to_month,
    concat_matching_names,
)
from milewright.operators.joins import lookup_join
from milewright.plans.curation.current import read_stored_transactions
from milewright.schema import CANONICAL_SCHEMA, FIELDS
from milewright.sources.scratch import materialize
from milewright.sources.tables import read_table


def compute_completeness(stored: DataFrame) -> DataFrame:
    """Compute the null count, empty count and fill rate for each feed, load month and field."""
    agg_exprs = [
        struct(
            lit(name).alias("field"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(col(name) == "" if _is_string_field(name) else lit(False)).alias(
                "empty_count"
            ),
        )
        for name in FIELDS
    ]
    monthly_groups = stored.groupBy(
        "source_type", truncate_to_month("loaded_at").alias("load_month")
    )
    field_counts = monthly_groups.agg(array(*agg_exprs).alias("tallies")).select(
        "source_type", "load_month", inline("tallies")
    )
    filled_count = col("row_count") - col("null_count") - col("empty_count")
    return field_counts.withColumn("filled_share", filled_count / col("row_count"))


def count_rule_outcomes(
    records: DataFrame, grammar: LogGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Count records by received date, field and rule outcome; see ``text.get_rule_outcome``."""
    body = col("body")
    outcomes = records.where(body != "").select(
        col("received_at").cast("date").alias("received_date"),
        *[get_rule_outcome(body, name, grammar).alias(name) for name in FIELDS],
    )
    combination_counts = outcomes.groupBy("received_date", *FIELDS).count()
    return (
        combination_counts.unpivot(
            ["received_date", "count"], list(FIELDS), "field", "outcome"
        )
        .groupBy("received_date", "field", "outcome")
        .agg(F.sum("count").alias("record_count"))
    )


def find_unknown_labels(
    files: DataFrame, grammar: LogGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Return the log line labels that match no rule, with their line, file and sender counts and first-seen time."""
    known_labels_pattern = "|".join(
        f"(?{'i' if rule.ignore_case else ''}:{re.escape(rule.label)})"
        for rule in grammar.rules
        if rule.label
    )
    lines = files.select(
        "file_id", "sender", "arrived_at", explode(split("content", "\n")).alias("line")
    )
    labelled_lines = lines.withColumn(
        "label", add_optimizer_barrier(regexp_extract("line", LINE_LABEL, 1))
    )
    counts_per_file = (
        labelled_lines.where(~col("label").rlike(rf"\A(?:|{known_labels_pattern})\z"))
        .groupBy("label", "file_id", "sender", "arrived_at")
        .count()
    )
    return counts_per_file.groupBy("label").agg(
        F.sum("count").alias("line_count"),
        count("*").alias("file_count"),
        count_distinct("sender").alias("sender_count"),
        F.min("arrived_at").alias("first_seen"),
    )


def sample_records_for_review(
    records: DataFrame,
    per_stratum: int = 20,
    seed: int = 0,
    grammar: LogGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Return a stratified sample of up to ``per_stratum`` records for each combination of fields parsed as null.

    Records are ranked by a hash of the seed and the record id, so the sample does not depend on input order. Each
    task keeps only its top-ranked rows before the shuffle, and bodies are joined back only for the sampled records.
    """
    body = col("body")
    missing_fields = concat_matching_names(
        {
            name: extract_field(body, name, grammar.fields[name]).isNull()
            for name in FIELDS
        }
    )
    strata = materialize(
        records.where(body != "").select(
            "record_id", missing_fields.alias("missing_fields")
        )
    )
    sample_window = Window.partitionBy("missing_fields").orderBy(
        xxhash64(lit(seed), "record_id"), "record_id"
    )
    sampled_ids = strata.withColumn(
        "sample_no", row_number().over(sample_window)
    ).where(col("sample_no") <= per_stratum)
    with_stratum_size = sampled_ids.join(
        strata.groupBy("missing_fields").agg(count("*").alias("stratum_size")),
        "missing_fields",
    )
    sample = lookup_join(
        records.select("record_id", "body"), with_stratum_size, ["record_id"], "inner"
    )
    return sample.select(
        "missing_fields", "sample_no", "stratum_size", "record_id", "body"
    )


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track the fill rate of each canonical field by feed and load month."""
    return compute_completeness(read_stored_transactions(spark, tables_dir))


def extraction_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per day which rule extracts each text field, and how often a value is invalid or missing."""
    return count_rule_outcomes(
        read_table(spark, tables_dir, "text_records", spread=True)
    )


def unknown_log_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find labels in the text logs that match no extraction rule, to detect new log formats."""
    return find_unknown_labels(read_table(spark, tables_dir, "text_files", spread=True))


def parse_review_sample(
    spark: SparkSession, tables_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of raw records for each pattern of missing fields, to review parsing manually."""
    return sample_records_for_review(
        read_table(spark, tables_dir, "text_records", spread=True), seed=seed
    )


def _is_string_field(field: str) -> bool:
    return isinstance(CANONICAL_SCHEMA[field].dataType, StringType)
