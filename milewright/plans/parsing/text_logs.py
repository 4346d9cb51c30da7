"""Split free-text logs into records and parse them into transactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    posexplode,
    regexp_count,
    size,
    split,
)

from milewright.functions import text
from milewright.functions.grammar import (
    DIALECT_RULES,
    STANDARD_GRAMMAR,
    LogGrammar,
    Rule,
)
from milewright.functions.values import concat_matching_names
from milewright.schema import FIELDS
from milewright.sources.tables import read_table

_TYPED_FIELDS = ("transaction_date", "earned_points")
_STRING_FIELDS = tuple(name for name in FIELDS if name not in _TYPED_FIELDS)


def log_records(files: DataFrame, grammar: LogGrammar = STANDARD_GRAMMAR) -> DataFrame:
    """Explode each file's ``content`` into one row per ``record``, with a 1-based ``record_no``."""
    records = posexplode(text.split_records(F.col("content"), grammar)).alias(
        "record_no", "record"
    )
    return (
        files.select("*", records)
        .withColumn("record_no", F.col("record_no") + 1)
        .drop("content")
    )


def parse_text_transactions(
    files: DataFrame, grammar: LogGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Parse each log file's ``content`` into canonical rows with a ``record_no``. Supports streaming input."""
    return (
        log_records(files, grammar)
        .select("*", *text.text_transaction(F.col("record"), grammar))
        .drop("record")
    )


def evaluate_added_rules(
    records: DataFrame,
    added_rules: Mapping[str, Rule],
    grammar: LogGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Return records where an added rule fills a field the grammar leaves null; ``gained`` lists those fields."""
    record = F.col("record")
    baseline = records.select(
        "*", *text.text_fields(record, list(added_rules), grammar)
    )
    extracted = {
        name: text.extract_field(record, name, [rule])
        for name, rule in added_rules.items()
    }
    gained = concat_matching_names(
        {
            name: col.isNotNull() & F.col(name).isNull()
            for name, col in extracted.items()
        }
    )
    coalesced = {name: coalesce(name, col) for name, col in extracted.items()}
    return (
        baseline.withColumn("gained", gained)
        .where(F.col("gained") != "")
        .withColumns(coalesced)
        .drop("record")
    )


def split_merged_records(
    records: DataFrame, grammar: LogGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Split records with multiple customer ID matches before each match except the first, and parse the segments."""
    customer_id_pattern = "|".join(
        f"(?:{rule.regex})" for rule in grammar.fields["customer_id"]
    )
    merged = records.where(regexp_count("record", lit(customer_id_pattern)) > 1)
    # Prepend a newline so that part 0 is always the text before the first match; it is concatenated with part 1.
    parts = split(concat(lit("\n"), "record"), f"(?={customer_id_pattern})")
    segments = concat(array(concat(parts[0], parts[1])), F.slice(parts, 3, size(parts)))
    exploded = merged.select("*", posexplode(segments).alias("piece_no", "piece"))
    parsed = exploded.select("*", *text.text_fields(F.col("piece"), FIELDS, grammar))
    return parsed.withColumn("piece_no", F.col("piece_no") + 1).drop("record", "piece")


def split_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split log files into transaction records at the start, end and partial-data markers."""
    return log_records(
        read_table(spark, tables_dir, "text_files", spread=True).select(
            "file_id", "content"
        )
    )


def log_records_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each log file's records as an array; an empty file yields an empty array."""
    files = read_table(spark, tables_dir, "text_files", spread=True)
    file_records = files.select(
        "file_id", text.split_records(F.col("content")).alias("records")
    )
    return file_records.withColumn("record_count", size("records"))


def extract_string_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the customer ID, flight, airports, reference and channel verbatim from labelled or prose records."""
    return _read_text_records(spark, tables_dir).select(
        "record_id", *text.text_fields(F.col("body"), _STRING_FIELDS)
    )


def extract_date_and_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the date and points from each record; an invalid value nulls only that field."""
    return _read_text_records(spark, tables_dir).select(
        "record_id", *text.text_fields(F.col("body"), _TYPED_FIELDS)
    )


def extract_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each record's optional values and flags into a JSON object."""
    attributes = text.attribute_bag(F.col("body"))
    return _read_text_records(spark, tables_dir).select(
        "record_id", attributes.alias("additional_data")
    )


def parse_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse individually delivered records into canonical rows, dropping only those with a null or empty body."""
    body = F.col("body")
    records = _read_text_records(spark, tables_dir).where(body != "")
    return records.select("record_id", "received_at", *text.text_transaction(body))


def record_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each record and serialize it as a flat JSON string for a queue or other downstream system."""
    message = text.to_transaction_json(F.col("body"))
    return _read_text_records(spark, tables_dir).select(
        "record_id", message.alias("transaction_json")
    )


def reparse_with_extra_rules(
    spark: SparkSession,
    tables_dir: str,
    added_rules: Mapping[str, Rule] = DIALECT_RULES,
) -> DataFrame:
    """Evaluate added extraction rules on the landed logs and return the records where they fill a null field."""
    return evaluate_added_rules(split_log_records(spark, tables_dir), added_rules)


def recover_merged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover transactions that were merged into one record because of a missing delimiter."""
    return split_merged_records(split_log_records(spark, tables_dir))


def _read_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_records", spread=True)
