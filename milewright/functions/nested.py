"""Map a nested transaction record to the canonical columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, to_json

from milewright.functions.values import get_nested_field, loose_date
from milewright.schema import FIELDS, JSON_FEED, NESTED_EXTRAS, NESTED_PATHS


def nested_fields(record: Column, names: Sequence[str] = FIELDS) -> list[Column]:
    """Extract the named canonical fields from a nested record. A field is null if any parent struct is null."""
    return [_extract_field(record, name).alias(name) for name in names]


def serialize_extras(record: Column) -> Column:
    """Serialize a nested record's cabin and promotion details as compact JSON, omitting null fields."""
    return to_json(
        struct(*[record[name].alias(name) for name in NESTED_EXTRAS]),
        {"ignoreNullFields": "true"},
    )


def nested_transaction(record: Column) -> list[Column]:
    """Flatten a nested record into the ten canonical columns."""
    return [
        *nested_fields(record),
        serialize_extras(record).alias("additional_data"),
        lit(JSON_FEED).alias("source_type"),
    ]


def _extract_field(record: Column, name: str) -> Column:
    value = get_nested_field(record, NESTED_PATHS[name])
    return loose_date(value) if name == "transaction_date" else value
