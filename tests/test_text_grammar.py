"""Tests for splitting and parsing free-text logs. All log text is synthetic, and some is deliberately malformed."""

import json
import time
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from milewright.functions import text
from milewright.functions.grammar import (
    DIGITS,
    STANDARD_GRAMMAR,
    WORD,
    build_labelled_rule,
)
from milewright.plans.parsing.text_logs import parse_text_transactions
from milewright.schema import FIELDS
from tests.support import configured, evaluate_columns, make_df, collect_rows

END_MARKER = "--- End of Transaction ---"
START_MARKER = "--- Loyalty Transaction Log Start ---"

SPLIT_CASES = {
    None: [],
    "": [],
    " \n": [" \n"],
    f"{START_MARKER}\n{END_MARKER}\n": [f"{START_MARKER}\n{END_MARKER}\n"],
    f"{START_MARKER}\r\none\r\n{END_MARKER}\r\n*PARTIAL DATA*\u00a0two\u2003": [
        "one",
        "two",
    ],
    "one---END OF TRANSACTION---one*partial data*one": ["one", "one", "one"],
    "one---\nEnd of Transaction\n---two": ["one", "two"],
    f"one-{END_MARKER}-two": ["one-", "-two"],
    f"\ufeff{START_MARKER}one": ["\ufeff", "one"],
    "one\n\n*RECORD MODIFIED*\ntwo": ["one\n\n*RECORD MODIFIED*\ntwo"],
    "one -- End of Transaction -- * PARTIAL DATA * two": [
        "one -- End of Transaction -- * PARTIAL DATA * two"
    ],
}

# Maps each input record to its expected non-null fields.
FIELD_CASES = {
    "hello": {},
    "Customer 1\n\nCustomer ID : 002": {"customer_id": "002"},
    "customer id: 5": {},
    "Flight No : XY1": {"flight_no": "No"},
    "flight no: xy1": {"flight_no": "xy1"},
    "Departure: LISBON\nArrival: Oslo": {"departure": "LIS"},
    "from OSL to LIS": {},
    "Date: 2025-02-30\nflown on 2025-03-01": {"transaction_date": date(2025, 3, 1)},
    "Date: 2025-02-30\nDate: 2025-03-01": {},
    "Booking Date=2024-02-29": {"transaction_date": date(2024, 2, 29)},
    "Promotion 2025-04-01": {"transaction_date": date(2025, 4, 1)},
    "Date: 0000-01-01": {},
    "Date: 0001-01-01": {"transaction_date": date(1, 1, 1)},
    "Date: ٢٠٢٥-٠١-٠١": {},
    "Earned Points: 4,500": {"earned_points": 4},
    "Earned Points: -5": {},
    "EARNED POINTS=0002147483647": {"earned_points": 2**31 - 1},
    "Earned Points: 3000000000\nEarned 7 points": {},
    "Earned Points: ١٢\nEarned 7 points": {},
    "earned\n7\tPoints": {"earned_points": 7},
    "TXREF = TXN-1-A Transaction Ref: TXN-2-Bc": {"transaction_ref": "TXN-2-B"},
    "Channel:\nTier Status: Gold": {"channel": "Tier"},
    "Source\u00a0=\u00a0café_2!": {"channel": "café_2"},
}

ATTRIBUTE_CASES = {
    None: "{}",
    "had lounge access today": "{}",
    "No lounge access .": '{"lounge_access":"Yes"}',
    "tier status: Gold": "{}",
    "Fare Paid= EUR 2,400": '{"fare_paid":"EUR 2"}',
    "Fare Paid: EUR 2": "{}",
    "Booking Class: J\r\nend": '{"booking_class":"J"}',
    "Special Request: , none": '{"special_request":""}',
    'Agent Comment: said "très bien"': '{"agent_comment":"said \\"très bien\\""}',
    "PARTNER: Cars | x\nStatus Match Request | a | b": '{"partner":"Cars","status_match":"a | b"}',
    "anniversary bonus\nSeat Location: 3C\nTier Status: Gold": (
        '{"tier_status":"Gold","seat_location":"3C","anniversary_bonus":"Yes"}'
    ),
}

TRANSACTIONS = st.fixed_dictionaries(
    {
        "customer_id": st.from_regex(r"[0-9]{1,12}", fullmatch=True),
        "flight_no": st.from_regex(r"[A-Z]{2}[0-9]{1,4}", fullmatch=True),
        "departure": st.from_regex(r"[A-Z]{3}", fullmatch=True),
        "arrival": st.from_regex(r"[A-Z]{3}", fullmatch=True),
        "transaction_date": st.dates(),
        "earned_points": st.integers(0, 2**31 - 1),
        "transaction_ref": st.from_regex(r"TXN-[0-9]{1,6}-[A-Z]{1,4}", fullmatch=True),
        "channel": st.from_regex(r"[a-z_]{1,12}", fullmatch=True),
    }
)


def test_documents_are_split_only_at_markers(spark):
    rows = evaluate_columns(
        spark, SPLIT_CASES, text.split_records(col("text")).alias("records")
    )
    assert dict(zip(SPLIT_CASES, (row["records"] for row in rows))) == SPLIT_CASES


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_value_nulls_only_its_own_field(spark, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = evaluate_columns(spark, FIELD_CASES, *text.text_fields(col("text")))
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    assert dict(zip(FIELD_CASES, non_null_fields)) == FIELD_CASES


def test_attributes_are_trimmed_and_in_rule_order(spark):
    rows = evaluate_columns(
        spark, ATTRIBUTE_CASES, text.attribute_bag(col("text")).alias("bag")
    )
    assert dict(zip(ATTRIBUTE_CASES, (row["bag"] for row in rows))) == ATTRIBUTE_CASES


def test_each_attribute_accepts_exactly_one_separator(spark):
    lines = [
        f"{rule.label} {separator} 12"
        for (rule,) in STANDARD_GRAMMAR.attributes.values()
        for separator in ":=|"
    ]
    parsed_attributes = [
        json.loads(row["bag"])
        for row in evaluate_columns(
            spark, lines, text.attribute_bag(col("text")).alias("bag")
        )
    ]
    assert [attributes for attributes in parsed_attributes if attributes] == [
        {key: "12"} for key in STANDARD_GRAMMAR.attributes
    ]


def test_json_output_preserves_oversized_points_and_embeds_attributes_as_string(spark):
    json_suffix = '"additional_data":"{}","source_type":"text"}'
    cases = {
        None: None,
        "": None,
        " ": "{" + json_suffix,
        "Earned Points: 000": '{"earned_points":0,' + json_suffix,
        "Earned Points: 00"
        + "9" * 50: '{"earned_points":'
        + "9" * 50
        + ","
        + json_suffix,
        'Date: 2025-01-02 Booking Notes: "earned_points":"5"': (
            r'{"transaction_date":"2025-01-02","additional_data":'
            r'"{\"booking_notes\":\"\\\"earned_points\\\":\\\"5\\\"\"}","source_type":"text"}'
        ),
    }
    rows = evaluate_columns(
        spark, cases, text.to_transaction_json(col("text")).alias("json")
    )
    assert dict(zip(cases, (row["json"] for row in rows))) == cases


def test_extra_rules_fill_missing_values_without_overriding(spark):
    grammar = STANDARD_GRAMMAR.extended(
        fields={"customer_id": build_labelled_rule("Member", "#", DIGITS)},
        attributes={"gate": build_labelled_rule("Gate", ":", WORD)},
    )
    records = ["Member # 1 Gate: B2", "Member #1 Customer 2"]
    rows = evaluate_columns(
        spark, records, *text.text_transaction(col("text"), grammar)
    )
    assert [(row["customer_id"], row["additional_data"]) for row in rows] == [
        ("1", '{"gate":"B2"}'),
        ("2", "{}"),
    ]


def test_rule_for_unknown_field_raises():
    with pytest.raises(ValueError, match="seat"):
        STANDARD_GRAMMAR.extended(
            fields={"seat": build_labelled_rule("Seat", ":", WORD)}
        )


def test_long_repetitive_input_parses_without_catastrophic_backtracking(spark):
    tokens = [" ", "-", "Customer ", "---  ", "Earned 1", "Agent Comment: ", "9", "a_"]
    files_df = make_df(
        spark,
        [(f"x{token * 200_000}\nCustomer ID: 42",) for token in tokens],
        "content string",
    )
    start = time.monotonic()
    assert [
        row["customer_id"] for row in collect_rows(parse_text_transactions(files_df))
    ] == ["42"] * len(tokens)
    assert time.monotonic() - start < 60


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    transactions=st.lists(TRANSACTIONS, min_size=5, max_size=15),
    separator=st.sampled_from([": ", "=", ":\n"]),
)
def test_transactions_round_trip_through_text_logs(spark, transactions, separator):
    labels = {name: rules[0].label for name, rules in STANDARD_GRAMMAR.fields.items()}
    records = [
        "\n".join(f"{labels[name]}{separator}{row[name]}" for name in FIELDS)
        for row in transactions
    ]
    log_df = make_df(
        spark,
        [(f"{START_MARKER}\n" + f"\n{END_MARKER}\n".join(records),)],
        "content string",
    )
    assert (
        collect_rows(
            parse_text_transactions(log_df).orderBy("record_no").select(*FIELDS)
        )
        == transactions
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(documents=st.lists(st.text(min_size=1), min_size=20, max_size=40))
def test_non_empty_text_yields_at_least_one_row(spark, documents):
    rows = collect_rows(
        parse_text_transactions(
            make_df(spark, enumerate(documents), "file_id int, content string")
        )
    )
    assert {row["file_id"] for row in rows} == set(range(len(documents)))
