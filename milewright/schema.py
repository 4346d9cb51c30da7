"""Schemas for the canonical transaction row, the nested records that JSON senders deliver, and the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_FEED = "text"
JSON_FEED = "json"
FEEDS = (TEXT_FEED, JSON_FEED)


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type whose fields are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CANONICAL_SCHEMA = struct_of(
    customer_id=StringType(),
    flight_no=StringType(),
    departure=StringType(),
    arrival=StringType(),
    transaction_date=DateType(),
    earned_points=IntegerType(),
    transaction_ref=StringType(),
    channel=StringType(),
    additional_data=StringType(),
    source_type=StringType(),
)
CANONICAL_COLUMNS = tuple(CANONICAL_SCHEMA.fieldNames())

# The eight columns parsed from a record. The other two, additional_data and source_type, are always populated.
FIELDS = CANONICAL_COLUMNS[:8]

# Fields that can differ between versions of the same transaction reference.
VERSIONED_FIELDS = tuple(name for name in FIELDS if name != "transaction_ref")

NESTED_SCHEMA = struct_of(
    customer_id=StringType(),
    flight_details=struct_of(
        flight_no=StringType(),
        departure=StringType(),
        arrival=StringType(),
        date=StringType(),
    ),
    transaction_info=struct_of(
        earned_points=IntegerType(), transaction_ref=StringType(), channel=StringType()
    ),
    additional_info=struct_of(
        **{"class": StringType()},
        status=StringType(),
        baggage_allowance=StringType(),
        lounge_access=BooleanType()
    ),
    promo_details=struct_of(code_used=StringType(), bonus_points=IntegerType()),
)

# The path of each canonical field in a nested record.
NESTED_PATHS = {
    "customer_id": "customer_id",
    "flight_no": "flight_details.flight_no",
    "departure": "flight_details.departure",
    "arrival": "flight_details.arrival",
    "transaction_date": "flight_details.date",
    "earned_points": "transaction_info.earned_points",
    "transaction_ref": "transaction_info.transaction_ref",
    "channel": "transaction_info.channel",
}

# The structs of a nested record that are stored in additional_data.
NESTED_EXTRAS = ("additional_info", "promo_details")

_FILE_SCHEMA = struct_of(
    file_id=LongType(),
    file_name=StringType(),
    sender=StringType(),
    arrived_at=TimestampNTZType(),
    content=StringType(),
)
_MESSAGE_SCHEMA = struct_of(
    message_id=LongType(), received_at=TimestampNTZType(), payload=StringType()
)
_RECEIPT_SCHEMA = struct_of(record_id=LongType(), received_at=TimestampNTZType())
_STORED_SCHEMA = StructType(
    [*CANONICAL_SCHEMA, *struct_of(loaded_at=TimestampNTZType())]
)

# Input table schemas by table name. Timestamps have no time zone and represent UTC.
TABLE_SCHEMAS = {
    "text_files": _FILE_SCHEMA,
    "json_files": _FILE_SCHEMA,
    "text_records": StructType([*_RECEIPT_SCHEMA, *struct_of(body=StringType())]),
    "json_messages": _MESSAGE_SCHEMA,
    "flat_messages": _MESSAGE_SCHEMA,
    "nested_records": StructType([*_RECEIPT_SCHEMA, *NESTED_SCHEMA]),
    "processed_txns": _STORED_SCHEMA,
    "current_txns": StructType([*_STORED_SCHEMA, *struct_of(versions=LongType())]),
    "redemptions": struct_of(
        redemption_id=LongType(),
        customer_id=StringType(),
        redeemed_at=TimestampNTZType(),
        points=IntegerType(),
        reward=StringType(),
    ),
}
