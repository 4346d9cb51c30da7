"""Decode queue messages whose ``payload`` is a single nested or flat JSON object."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import IntegerType, StringType

from milewright.functions import json_text
from milewright.functions.nested import nested_fields
from milewright.functions.values import all_of, add_optimizer_barrier, loose_date
from milewright.schema import (
    CANONICAL_COLUMNS,
    JSON_FEED,
    NESTED_EXTRAS,
    NESTED_PATHS,
    NESTED_SCHEMA,
    struct_of,
)
from milewright.sources.tables import read_table

# Default paths for json_path_lookup, keyed by output column name.
DEFAULT_PATHS = {
    "customer_id": "customer_id",
    "flight_no": "flight_details.flight_no",
    "promo_code": "promo_details.code_used",
    "app_build": "device.app.build",
    "voucher_kind": "vouchers.0.kind",
}

_PARENT_FIELDS = sorted(
    {path.split(".")[0] for path in NESTED_PATHS.values() if "." in path}
)
_FLAT_SCHEMA = struct_of(
    **dict.fromkeys(CANONICAL_COLUMNS, StringType()) | {"earned_points": IntegerType()}
)


def conformed(messages: DataFrame) -> DataFrame:
    """Parse each flat ``payload`` into the ten typed canonical columns, dropping messages with a null payload."""
    row = json_text.decode_object(col("payload"), _FLAT_SCHEMA)
    decoded = (
        messages.where(col("payload").isNotNull())
        .withColumn("row", row)
        .select("*", "row.*")
    )
    return decoded.withColumn(
        "transaction_date", loose_date(col("transaction_date"))
    ).drop("payload", "row")


def normalize_nested_messages(messages: DataFrame) -> DataFrame:
    """Parse each nested ``payload`` into an ``accepted`` flag and the canonical columns, preserving extras as sent.

    A message is accepted only if it is a JSON object whose flight details and transaction info are objects or absent.
    Rejected messages have nulls in all canonical columns. Supports streaming input.
    """
    payload = col("payload")
    members = col("members")
    is_accepted = col("accepted")
    is_object = json_text.is_json_object(payload)
    has_valid_parents = all_of(
        coalesce(
            json_text.get_object_member(members, key)["json_type"] == "object",
            lit(True),
        )
        for key in _PARENT_FIELDS
    )
    return (
        messages.withColumn(
            "members",
            add_optimizer_barrier(
                when(is_object, json_text.parse_object_members(payload))
            ),
        )
        .withColumn("accepted", members.isNotNull() & has_valid_parents)
        .withColumn(
            "record",
            when(is_accepted, json_text.decode_message(payload, NESTED_SCHEMA)),
        )
        .select(
            "*",
            *nested_fields(col("record")),
            when(is_accepted, json_text.select_json_keys(payload, NESTED_EXTRAS)).alias(
                "additional_data"
            ),
            when(is_accepted, JSON_FEED).alias("source_type"),
        )
        .drop("payload", "members", "record")
    )


def extract_path_values(
    messages: DataFrame, paths: Mapping[str, str], default: str | None = None
) -> DataFrame:
    """Replace ``payload`` with one column per named JSON path; see ``json_text.extract_json_paths``."""
    extracted = messages.withColumn(
        "payload", json_text.extract_json_paths(col("payload"), paths, default)
    )
    return extracted.select(
        *[name for name in messages.columns if name != "payload"], "payload.*"
    )


def conform_flat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode flat JSON records into the typed canonical columns; an invalid value nulls only that field."""
    return conformed(
        read_table(spark, tables_dir, "flat_messages", spread=True).select(
            "message_id", "payload"
        )
    )


def normalize_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map individual nested JSON messages to the canonical schema and flag invalid ones."""
    return normalize_nested_messages(_read_nested_messages(spark, tables_dir))


def json_path_lookup(
    spark: SparkSession,
    tables_dir: str,
    paths: Mapping[str, str] = DEFAULT_PATHS,
    default: str | None = "n/a",
) -> DataFrame:
    """Look up dotted paths in JSON messages, using ``default`` to distinguish a missing path from a null value."""
    return extract_path_values(_read_nested_messages(spark, tables_dir), paths, default)


def _read_nested_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "json_messages", spread=True).select(
        "message_id", "payload"
    )
