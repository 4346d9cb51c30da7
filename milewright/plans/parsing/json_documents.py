"""Parse files of nested JSON records and flatten them to the canonical schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from milewright.functions import json_text
from milewright.functions.json_walks import extract_complete_objects
from milewright.functions.nested import nested_transaction
from milewright.schema import NESTED_SCHEMA
from milewright.sources.tables import read_table


def json_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per nested ``record``, which is null for a malformed file."""
    records = json_text.parse_document_records(col("content"), NESTED_SCHEMA)
    exploded = files.select("*", posexplode(records).alias("record_no", "record"))
    return exploded.withColumn("record_no", col("record_no") + 1).drop("content")


def parse_json_transactions(files: DataFrame) -> DataFrame:
    """Parse each JSON file's ``content`` into canonical rows with a ``record_no``. Supports streaming input."""
    return (
        json_records(files)
        .select("*", *nested_transaction(col("record")))
        .drop("record")
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten the nested columns of typed records into the canonical columns."""
    nested_cols = NESTED_SCHEMA.fieldNames()
    passthrough_cols = [name for name in records.columns if name not in nested_cols]
    return records.select(*passthrough_cols, *nested_transaction(struct(*nested_cols)))


def salvage_transactions(files: DataFrame) -> DataFrame:
    """Return a canonical row per complete JSON object; ``salvaged`` flags those the standard parser drops.

    Files that parse completely stay in the JVM. Only the remaining files' content is passed to the fallback scanner.
    """
    content = col("content")
    parsed_records = col("fed")
    parsed = files.withColumn(
        "fed", array_compact(json_text.parse_document_records(content, NESTED_SCHEMA))
    )
    text = json_text.strip_byte_order_mark(content)
    is_fully_parsed = (size(parsed_records) > 0) & ~json_text.may_have_trailing_content(
        text
    )
    scanned = parsed.withColumn(
        "found", extract_complete_objects(when(~is_fully_parsed, text))
    )
    salvaged = F.slice("found", size(parsed_records) + 1, size("found"))
    records = concat(
        parsed_records,
        transform(salvaged, lambda obj: json_text.decode_records(obj, NESTED_SCHEMA)),
    )
    passthrough_cols = [name for name in files.columns if name != "content"]
    counted = scanned.withColumn("fed_count", size(parsed_records))
    return counted.select(
        *passthrough_cols, "fed_count", posexplode(records).alias("position", "record")
    ).select(
        *passthrough_cols,
        (col("position") + 1).alias("record_no"),
        *nested_transaction(col("record")),
        (col("position") >= col("fed_count")).alias("salvaged"),
    )


def read_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read JSON files with the declared nested schema; a malformed file yields one row flagged as unreadable."""
    records = json_records(_read_json_files(spark, tables_dir))
    return records.select(
        "file_id", "record.*", col("record").isNull().alias("unreadable")
    )


def flatten_nested_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten nested records to the canonical schema, converting the date and serializing the extras as JSON."""
    records = read_table(spark, tables_dir, "nested_records")
    return flatten_records(records.select("record_id", *NESTED_SCHEMA.fieldNames()))


def salvage_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover every complete record from the JSON files, including truncated, malformed and JSON Lines files."""
    return salvage_transactions(_read_json_files(spark, tables_dir))


def _read_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "json_files", spread=True).select(
        "file_id", "content"
    )
