"""Tests for parsing JSON files and messages. All JSON here is synthetic, and much of it is deliberately malformed."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from milewright.functions import json_text
from milewright.functions.values import loose_date
from milewright.plans import parsing
from milewright.plans.parsing.json_documents import (
    parse_json_transactions,
    salvage_transactions,
)
from milewright.plans.parsing.messages import (
    conformed,
    normalize_nested_messages,
    extract_path_values,
)
from milewright.plans.quality import json_schema_drift
from milewright.schema import FIELDS, NESTED_SCHEMA
from milewright.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    configured,
    evaluate_columns,
    make_df,
    collect_rows,
    get_sample_dir,
    collect_sorted_tuples,
    write_tables,
)

ONE = '{"customer_id": "1"}'
TWO = '{"customer_id": "2"}'
UNREADABLE = "unreadable"

# Maps each document to the expected customer IDs of its parsed records.
DOCUMENT_CASES = {
    None: [],
    " \r\n": [],
    "[]": [],
    ONE: ["1"],
    f"\ufeff[{ONE},\r\n{TWO}]": ["1", "2"],
    f"{ONE}\n{TWO}": ["1"],
    f"[{ONE}] trailing junk": ["1"],
    "[{}]": [None],
    '{"Customer_ID": "1"}': [None],
    '{"customer_id": "1", "customer_id": "2"}': ["2"],
    '[{"customer_id": 7}, {"customer_id": {"a": [1, true]}}]': ["7", '{"a":[1,true]}'],
    f'[{ONE}, {{"customer_id":': [UNREADABLE],
    f"[{ONE}, 3]": [UNREADABLE],
    f"[{ONE}, null]": [UNREADABLE],
    f"[[{ONE}]]": [UNREADABLE],
    f"[{ONE},]": [UNREADABLE],
    '{"flight_details": {"date": tru}, "customer_id": "1"}': [UNREADABLE],
    "{'customer_id': '1'}": [UNREADABLE],
    '{"a": NaN}': [UNREADABLE],
    "null": [UNREADABLE],
    '"text"': [UNREADABLE],
}

DATE_CASES = {
    "2025-01-05": date(2025, 1, 5),
    "\t2025-1-5 ": date(2025, 1, 5),
    "2025": date(2025, 1, 1),
    "2025-2": date(2025, 2, 1),
    "2025-01-05T23:59:59-11:00": date(2025, 1, 5),
    "2025-01-05 at noon": date(2025, 1, 5),
    **dict.fromkeys(
        [
            "2025-02-30",
            "2025/01/05",
            "2025-01T",
            "2025-01-05x",
            "12025-01-05",
            "-2025",
            "25",
            "",
            None,
        ]
    ),
}


def make_messages_df(spark, payloads):
    return make_df(spark, enumerate(payloads), "message_id int, payload string")


def test_document_parses_to_objects_or_one_unreadable_record(spark):
    rows = evaluate_columns(
        spark,
        DOCUMENT_CASES,
        json_text.parse_document_records(col("text"), NESTED_SCHEMA).alias("records"),
    )
    customer_ids = [
        [record["customer_id"] if record else UNREADABLE for record in row["records"]]
        for row in rows
    ]
    assert dict(zip(DOCUMENT_CASES, customer_ids)) == DOCUMENT_CASES


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_values = [
        '"12"',
        "1.0",
        "2147483648",
        "true",
        "[1]",
        '{"channel": "inner"}',
        '""',
    ]
    transactions = {
        value: f'{{"earned_points": {value}, "channel": "web"}}'
        for value in invalid_values
    }
    records = [
        f'{{"flight_details": [{v}], "transaction_info": {transactions[v]}, "customer_id": "1"}}'
        for v in invalid_values
    ]
    files_df = make_df(
        spark, [(f"[{','.join(records)}]",), *zip(records)], "content string"
    )
    expected = dict.fromkeys(FIELDS) | {"customer_id": "1", "channel": "web"}
    assert collect_rows(parse_json_transactions(files_df).select(*FIELDS)) == [
        expected
    ] * 2 * len(invalid_values)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_partial_dates_and_timestamps_parse_and_invalid_dates_are_null(spark, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = evaluate_columns(spark, DATE_CASES, loose_date(col("text")).alias("day"))
    assert dict(zip(DATE_CASES, (row["day"] for row in rows))) == DATE_CASES


def test_additional_data_omits_nulls_but_keeps_empty_structs(spark):
    files_df = make_df(
        spark,
        [('{"promo_details": {"code_used": null}, "additional_info": null}',)],
        "content string",
    )
    assert (
        parse_json_transactions(files_df).first().additional_data
        == '{"promo_details":{}}'
    )


def test_is_json_object_requires_exactly_one_object(spark):
    objects = ["{}", f" \n{ONE}\t", '{"_seal": "x"}', '{"a": "}]"}']
    non_objects = [
        None,
        "",
        "[]",
        f"[{ONE}]",
        ONE[:-1],
        f"{ONE}{TWO}",
        f"{ONE},{TWO}",
        '{},{"_seal":0}]',
        f"{ONE} x",
        "1",
    ]
    rows = evaluate_columns(
        spark,
        objects + non_objects,
        json_text.is_json_object(col("text")).alias("verdict"),
    )
    assert [row["verdict"] for row in rows] == [True] * len(objects) + [False] * len(
        non_objects
    )


def test_messages_are_rejected_unless_root_and_struct_fields_are_objects(spark):
    cases = {
        "{}": True,
        '{"flight_details": {}}': True,
        '{"flight_details": null, "flight_details": {}}': True,
        '{"flight_details": {}, "flight_details": null}': False,
        '{"flight_details": "{}"}': False,
        '{"transaction_info": []}': False,
        "[{}]": False,
        None: False,
    }
    rows = (
        normalize_nested_messages(make_messages_df(spark, cases))
        .orderBy("message_id")
        .collect()
    )
    assert dict(zip(cases, (row.accepted for row in rows))) == cases
    assert all(set(row[2:]) == {None} for row in rows if not row.accepted)


def test_normalization_preserves_extra_field_values(spark):
    values = [
        None,
        "12",
        12,
        'a "quoted" \\ é',
        "{}",
        [1, None],
        {"class": None, "meal": {"hot": True}},
        False,
    ]
    messages_df = make_messages_df(
        spark, [json.dumps({"promo_details": value}) for value in values]
    )
    extras = [
        json.loads(row.additional_data)
        for row in normalize_nested_messages(messages_df)
        .orderBy("message_id")
        .collect()
    ]
    assert extras == [
        {"additional_info": None, "promo_details": value} for value in values
    ]


def test_default_applies_to_missing_paths_but_not_null_values(spark):
    cases = {
        '{"a": {"b": "text"}}': "text",
        '{"a": {"b": null}}': None,
        '{"a": {"b": {"d": 1, "c": [true]}}}': '{"d":1,"c":[true]}',
        '{"a": {"b": 1, "b": 2}}': "2",
        '{"\\u0061": {"b": 3}}': "3",
        **dict.fromkeys(
            [None, "{}", '{"a": null}', '{"a": [{"b": 1}]}', '{"a": "{\\"b\\": 1}"}'],
            "?",
        ),
        **dict.fromkeys(
            [
                '{"a.b": 1}',
                '{"A": {"b": 1}}',
                '{"a": {"b": 1}, "a": 2}',
                '{"a": {"b": 1}',
            ],
            "?",
        ),
    }
    rows = (
        extract_path_values(make_messages_df(spark, cases), {"value": "a.b"}, "?")
        .orderBy("message_id")
        .collect()
    )
    assert dict(zip(cases, (row.value for row in rows))) == cases


def test_flat_messages_drop_null_payloads_and_parse_malformed_ones_as_null(spark):
    payloads = [
        None,
        "",
        f"[{ONE}]",
        '{"customer_id": 1, "customer_id": 2, "earned_points": "5"}',
    ]
    rows = collect_sorted_tuples(
        conformed(make_messages_df(spark, payloads)),
        "message_id",
        "customer_id",
        "earned_points",
    )
    assert rows == [(1, None, None), (2, None, None), (3, "2", None)]


def test_schema_drift_traverses_nested_objects_and_counts_distinct_messages(
    spark, tmp_path
):
    payload = '{"customer_id": "x", "customer_id": 1, "a.b": {}, "a": {"b": {"c": {"d": [{"e": 1}]}}}}'
    tables_dir = write_tables(
        tmp_path, json_messages=[{"message_id": 1, "payload": payload}] * 2
    )
    assert collect_sorted_tuples(
        json_schema_drift(spark, tables_dir),
        "path",
        "json_type",
        "message_count",
        "verdict",
    ) == [
        ("a", "object", 1, "undeclared"),
        ("a.b", "object", 1, "undeclared"),
        ("a.b.c", "object", 1, "undeclared"),
        ("a.b.c.d", "array", 1, "undeclared"),
        ("customer_id", "number", 1, "mismatch"),
    ]


def test_schema_drift_handles_deep_nesting_and_unpaired_surrogates(spark, tmp_path):
    payloads = [
        '{"a":' * 500 + "1" + "}" * 500,
        '{"half \\ud800": 1}',
        '{"b":' * 5000 + "1" + "}" * 5000,
    ]
    drift_df = json_schema_drift(
        spark,
        write_tables(tmp_path, json_messages=[{"payload": text} for text in payloads]),
    )
    assert collect_sorted_tuples(drift_df.where("json_type = 'number'"), "path") == [
        (".".join("a" * 500),),
        ("half ?",),
    ]


def test_salvage_recovers_complete_objects_at_every_truncation_offset(spark):
    objects = [
        json.dumps({"customer_id": str(n), "note": {"text": '}], "\\'}})
        for n in range(4)
    ]
    document = f'[{objects[0]}, 7, [{ONE}], "{{}}",\n{objects[1]}] null {objects[2]}\n[{objects[3]}]'
    end_offsets = [document.index(text) + len(text) for text in objects]
    truncated_df = make_df(
        spark,
        [(offset, document[:offset]) for offset in range(len(document) + 1)],
        "cut int, content string",
    )
    expected = [
        (offset, n + 1, str(n), True)
        for offset in range(len(document) + 1)
        for n, end in enumerate(end_offsets)
        if end <= offset
    ]
    assert (
        collect_sorted_tuples(
            salvage_transactions(truncated_df),
            "cut",
            "record_no",
            "customer_id",
            "salvaged",
        )
        == expected
    )


def test_salvage_stops_at_the_first_syntax_error(spark):
    contents = [
        f"{ONE}\n{TWO}",
        f"[{ONE} {TWO}]",
        f"{ONE},{TWO}",
        f"[{ONE},] {TWO}",
        f"[] {ONE}",
        f"junk {ONE}",
        None,
    ]
    result_df = salvage_transactions(
        make_df(spark, enumerate(contents), "file_id int, content string")
    )
    assert collect_sorted_tuples(result_df, "file_id", "customer_id", "salvaged") == [
        (0, "1", False),
        (0, "2", True),
        (1, "1", True),
        (2, "1", False),
        (3, "1", True),
        (4, "1", True),
    ]


def test_non_salvaged_rows_match_standard_parser_output(spark):
    tables_dir = get_sample_dir("sf0.01")
    unreadable_df = parsing.read_json_documents(spark, tables_dir).where("unreadable")
    readable_df = read_table(spark, tables_dir, "json_files").join(
        unreadable_df, "file_id", "left_anti"
    )
    non_salvaged_df = (
        parsing.salvage_json_files(spark, tables_dir)
        .where("not salvaged")
        .drop("salvaged")
    )
    assert_same_rows(
        collect_rows(non_salvaged_df),
        collect_rows(parse_json_transactions(readable_df.select("file_id", "content"))),
    )
