"""Compare the JSON jobs with Python's JSON parser on synthetic documents with duplicate keys and random corruption."""

import json
import random
from collections import Counter
from dataclasses import dataclass

import pytest
from pyspark.sql.types import BooleanType, DataType, IntegerType, StringType, StructType

from milewright.plans import parsing, quality
from milewright.schema import NESTED_EXTRAS, NESTED_SCHEMA
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_sorted_tuples,
    write_tables,
)

NUMBERS = [
    "7",
    "-3",
    "2147483648",
    "1.50",
    "12345678.0",
    "12345678901234567890.5",
    "1e400",
    "-2E-3",
]
SCALARS = [
    *NUMBERS,
    "null",
    "true",
    "false",
    '"1.0]"',
    '""',
    '"7"',
    '"a}],\\"\\\\"',
    '"\\u00e9"',
    '"{}"',
]
INVALID_JSON = object()


class JsonObject(dict):
    """A JSON object that also retains all key-value pairs, including those with duplicate keys."""

    def __init__(self, pairs: list[tuple]):
        super().__init__(pairs)
        self.pairs = pairs


@dataclass(frozen=True)
class FloatLiteral:
    """The original text of a number with a decimal point or an exponent."""

    text: str


DECODER = json.JSONDecoder(object_pairs_hook=JsonObject, parse_float=FloatLiteral)
JSON_TYPES = {
    JsonObject: "object",
    list: "array",
    str: "string",
    int: "number",
    FloatLiteral: "number",
    bool: "boolean",
}


def random_json(rng: random.Random, data_type: DataType) -> str:
    """Generate random JSON text that loosely follows the given type."""
    if isinstance(data_type, StructType) and rng.random() < 0.9:
        fields = rng.choices(data_type.fields, k=rng.randrange(5))
        return (
            "{"
            + ", ".join(
                f'"{field.name}": {random_json(rng, field.dataType)}'
                for field in fields
            )
            + "}"
        )
    return rng.choice([*SCALARS, "[]", '[{"channel": 1}]', '{"channel": [null]}'])


def damaged(rng: random.Random, text: str) -> str:
    """Delete, insert or replace one character of the text about half of the time."""
    pos = rng.randrange(len(text))
    return rng.choice(
        [
            text,
            text[:pos]
            + rng.choice(["", *'{}[],:"\\\n x'])
            + text[pos + rng.randrange(2) :],
        ]
    )


def decode_first_value(text: str):
    try:
        return DECODER.raw_decode(text.lstrip())[0]
    except ValueError:
        return INVALID_JSON


def decode_single_value(text: str):
    try:
        return DECODER.decode(text)
    except ValueError:
        return INVALID_JSON


def compact(value) -> str:
    match value:
        case JsonObject():
            return (
                "{"
                + ",".join(
                    f"{compact(key)}:{compact(item)}" for key, item in value.pairs
                )
                + "}"
            )
        case list():
            return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.text
        if isinstance(value, FloatLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def coerce_to_type(value, data_type: DataType, in_file: bool = False):
    """Coerce a value to the declared type, or return None.

    Duplicate keys use the last value. With ``in_file``, they use the last value that is null or has a valid type.
    """
    match data_type, value:
        case StructType(), JsonObject():
            fields = dict.fromkeys(data_type.names)
            for key, raw_value in value.pairs:
                coerced = (
                    coerce_to_type(raw_value, data_type[key].dataType, in_file)
                    if key in fields
                    else None
                )
                if key in fields and not (
                    in_file and raw_value is not None and coerced is None
                ):
                    fields[key] = coerced
            return fields
        case (StringType(), str() | None) | (BooleanType(), bool()):
            return value
        case StringType(), _:
            return compact(value)
        case IntegerType(), int() if (
            not isinstance(value, bool) and -(2**31) <= value < 2**31
        ):
            return value
    return None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    layouts = ["{0}", "{0}", "{0}", "[{0}, {1}]", "[{0}]", "{0}\n{1}"]
    records = [[random_json(rng, NESTED_SCHEMA) for _ in range(2)] for _ in range(6000)]
    return dict(
        enumerate(
            (damaged(rng, rng.choice(layouts).format(*pair)) for pair in records),
            start=1,
        )
    )


@pytest.fixture(scope="module")
def tables_dir(texts, tmp_path_factory):
    rows = [{"content": text, "payload": text} for text in texts.values()]
    return write_tables(
        tmp_path_factory.mktemp("damaged"), json_files=rows, json_messages=rows
    )


@pytest.fixture(scope="module")
def objects(texts):
    return {
        message_id: value
        for message_id, text in texts.items()
        if isinstance(value := decode_single_value(text), dict)
    }


def test_documents(spark, tables_dir, texts):
    expected = []
    for file_id, text in texts.items():
        value = decode_first_value(text) if text.strip() else []
        records = value if isinstance(value, list) else [value]
        is_readable = all(isinstance(record, dict) for record in records)
        for record in records if is_readable else [JsonObject([])]:
            expected.append(
                {
                    "file_id": file_id,
                    **coerce_to_type(record, NESTED_SCHEMA, True),
                    "unreadable": not is_readable,
                }
            )
    assert_same_rows(
        collect_rows(parsing.read_json_documents(spark, tables_dir)), expected
    )


def test_causes_of_unreadable_files(spark, tables_dir, texts):
    causes = collect_sorted_tuples(
        quality.unreadable_json_files(spark, tables_dir), "file_id", "cause"
    )
    for file_id, cause in causes:
        assert (cause == "impure_array") == isinstance(
            decode_first_value(texts[file_id]), list
        ), texts[file_id]
    assert len({cause for _, cause in causes}) == 3


def test_flat_messages_use_last_duplicate_key_and_preserve_number_literals(
    spark, tmp_path
):
    payloads = [
        '{"earned_points":5,"earned_points":"x","customer_id":12345678.0}',
        '{"earned_points":5,"\\u0065arned_points":[],"customer_id":{"earned_points":1e400,"a":null}}',
        '{"earned_points":"x","earned_points":5,"customer_id":"{\\"a\\":null,\\"a\\":1.0}"}',
    ]
    tables_dir = write_tables(
        tmp_path, flat_messages=[{"payload": payload} for payload in payloads]
    )
    result_df = parsing.conform_flat_messages(spark, tables_dir)
    assert collect_sorted_tuples(
        result_df, "message_id", "earned_points", "customer_id"
    ) == [
        (1, None, "12345678.0"),
        (2, None, '{"earned_points":1e400,"a":null}'),
        (3, 5, '{"a":null,"a":1.0}'),
    ]


def test_path_lookup_shares_parsing_and_supports_overlapping_paths(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, json_messages=[{"payload": '{"a": {"b": null, "c": [1.10]}}'}]
    )
    result_df = parsing.json_path_lookup(
        spark, tables_dir, {"a": "a", "b": "a.b", "c": "a.c", "d": "a.c.d", "e": "a.c"}
    )
    assert collect_sorted_tuples(result_df) == [
        (1, '{"b":null,"c":[1.10]}', None, "[1.10]", "n/a", "[1.10]")
    ]
    assert (
        get_physical_plan(parsing.json_path_lookup(spark, tables_dir)).count(
            "from_json"
        )
        == 2
    )


def test_normalized_messages(spark, tables_dir, objects):
    transaction_fields = NESTED_SCHEMA["transaction_info"].dataType.names
    expected = {}
    for message_id, message in objects.items():
        if all(
            isinstance(message.get(key, {}), dict)
            for key in ("flight_details", "transaction_info")
        ):
            transaction = coerce_to_type(message, NESTED_SCHEMA)[
                "transaction_info"
            ] or dict.fromkeys(transaction_fields)
            expected[message_id] = (
                *transaction.values(),
                {key: message.get(key) for key in NESTED_EXTRAS},
            )
    accepted_df = parsing.normalize_json_messages(spark, tables_dir).where("accepted")
    actual = collect_sorted_tuples(
        accepted_df, "message_id", *transaction_fields, "additional_data"
    )
    assert {
        message_id: (*transaction, DECODER.decode(extras))
        for message_id, *transaction, extras in actual
    } == expected


def test_path_lookup(spark, tables_dir, texts, objects):
    def get_expected_flight_no(message_id: int) -> str | None:
        details = objects.get(message_id, {}).get("flight_details")
        return (
            coerce_to_type(details.get("flight_no", "n/a"), StringType())
            if isinstance(details, dict)
            else "n/a"
        )

    actual = collect_sorted_tuples(
        parsing.json_path_lookup(spark, tables_dir), "message_id", "flight_no"
    )
    assert actual == [
        (message_id, get_expected_flight_no(message_id)) for message_id in texts
    ]


def test_schema_drift(spark, tables_dir, objects):
    def iter_paths(obj: dict, prefix: str = ""):
        for key, value in obj.items():
            yield prefix + key, JSON_TYPES.get(type(value), "null")
            if isinstance(value, dict):
                yield from iter_paths(value, f"{prefix}{key}.")

    drift_df = quality.json_schema_drift(spark, tables_dir)
    actual = {
        (row.path, row.json_type): row.message_count for row in drift_df.collect()
    }
    assert actual == Counter(
        path for message in objects.values() for path in iter_paths(message)
    )


def test_salvage(spark, tables_dir, texts):
    def decode_all_values(text: str) -> list:
        """Decode concatenated JSON values, flattening top-level arrays. Return an empty list if any part is invalid."""
        values = []
        while text := text.lstrip():
            if decode_first_value(text) is INVALID_JSON:
                return []
            value, end = DECODER.raw_decode(text)
            values = values + (value if isinstance(value, list) else [value])
            text = text[end:]
        return values

    expected = []
    for file_id, text in texts.items():
        prefixes = [
            text[: pos + 1] + suffix
            for pos in range(len(text))
            if text[pos] == "}"
            for suffix in ("", "]")
        ]
        recovered_values = max(map(decode_all_values, prefixes), key=len, default=[])
        records = [
            coerce_to_type(value, NESTED_SCHEMA, True)
            for value in recovered_values
            if isinstance(value, dict)
        ]
        expected += [
            (file_id, record_no, record["customer_id"])
            for record_no, record in enumerate(records, start=1)
        ]
    assert (
        collect_sorted_tuples(
            parsing.salvage_json_files(spark, tables_dir),
            "file_id",
            "record_no",
            "customer_id",
        )
        == expected
    )
