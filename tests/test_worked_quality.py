"""Hand-computed cases for ties, nulls and boundary values in the parsing and data quality jobs.

All input is synthetic, and some is deliberately malformed.
"""

import json
from datetime import date, datetime, timedelta

from milewright.plans import parsing, quality
from tests.support import make_transaction, collect_sorted_tuples

NOON = datetime(2025, 1, 1, 12)


def document(reference: str, points: int | None, **extra_fields) -> dict:
    transaction_info = {"transaction_ref": reference, "earned_points": points}
    return {
        "content": json.dumps({"transaction_info": transaction_info, **extra_fields})
    }


def test_feeds_are_unioned_by_name_keeping_duplicates_and_null_rows(run):
    tables = {
        "processed_txns": [make_transaction(0, points=1, loaded_at=NOON)] * 2,
        "nested_records": [
            {
                "record_id": 7,
                "customer_id": "b",
                "transaction_info": {"earned_points": 2},
            }
        ],
        "flat_messages": [
            {"payload": text}
            for text in ('{"earned_points": 3, "customer_id": "c"}', "junk", None)
        ],
    }
    unioned_df = run(parsing.union_uneven_feeds, **tables)
    assert collect_sorted_tuples(
        unioned_df,
        "feed",
        "customer_id",
        "earned_points",
        "loaded_at",
        "record_id",
        "message_id",
    ) == [
        ("flat", None, None, None, None, 2),
        ("flat", "c", 3, None, None, 1),
        ("nested", "b", 2, None, 7, None),
        *[("stored", "a", 1, NOON, None, None)] * 2,
    ]


def test_extra_rules_fill_only_null_fields(run):
    logs = [
        "Customer 1 Card Holder: 2 Departure: AMS from OSL to LIS",
        "Customer 1 Card Holder: 2",
        "card holder: 3",
    ]
    reparsed_df = run(
        parsing.reparse_with_extra_rules, text_files=[{"content": log} for log in logs]
    )
    assert collect_sorted_tuples(reparsed_df) == [
        (1, 1, "1", "AMS", "LIS", None, "arrival")
    ]


def test_text_before_first_customer_id_belongs_to_first_recovered_record(run):
    logs = [
        "Channel: web Customer ID: 1 Earned Points: 5 Customer 2 Earned 7 points",
        "Customer 3",
    ]
    recovered_df = run(
        parsing.recover_merged_records, text_files=[{"content": log} for log in logs]
    )
    assert collect_sorted_tuples(
        recovered_df, "piece_no", "customer_id", "earned_points", "channel"
    ) == [
        (1, "1", 5, "web"),
        (2, "2", 7, None),
    ]


def test_array_with_duplicate_keys_and_scalar_is_impure_array_not_syntax_error(run):
    files = [
        {"content": text} for text in ('[{"a":1,"a":2},3]', "[{},", "7", "[]", None)
    ]
    causes = collect_sorted_tuples(
        run(quality.unreadable_json_files, json_files=files), "file_id", "cause"
    )
    assert causes == [(1, "impure_array"), (2, "broken_syntax"), (3, "not_a_document")]


def test_whitespace_counts_as_populated_but_empty_string_does_not(run):
    report_df = run(
        quality.field_completeness,
        processed_txns=[{"channel": value} for value in (None, "", " ", " ")],
    )
    assert report_df.count() == 8
    assert collect_sorted_tuples(report_df.where("field = 'channel'")) == [
        ("text", date(2024, 12, 1), "channel", 4, 1, 1, 0.5)
    ]


def test_nonexistent_date_is_invalid_unless_fallback_rule_matches(run):
    bodies = [
        "Date: 2025-01-05",
        "Date: 2025-02-30 on 2025-03-01",
        "Date: 2025-02-30",
        " ",
        " ",
        "",
        None,
    ]
    audit_df = run(
        quality.extraction_rule_audit, text_records=[{"body": body} for body in bodies]
    )
    outcomes = collect_sorted_tuples(
        audit_df.where("field = 'transaction_date'"), "outcome", "record_count"
    )
    assert outcomes == [
        ("first_rule", 1),
        ("invalid", 1),
        ("no_match", 2),
        ("second_rule", 1),
    ]


def test_unknown_label_detection_respects_rule_case_sensitivity(run):
    files = [
        {
            "content": " Gate No : 1\nGate No= 2\nFLIGHT NO: X\nCHANNEL: web\nsee 1 Gate: 3",
            "sender": "s",
        },
        {"content": "Gate No | 4", "arrived_at": NOON},
    ]
    labels = collect_sorted_tuples(run(quality.unknown_log_labels, text_files=files))
    assert labels == [
        ("CHANNEL", 1, 1, 1, datetime(2025, 1, 1)),
        ("Gate No", 3, 2, 1, datetime(2025, 1, 1)),
    ]


def test_duplicate_files_selects_original_by_earliest_arrival_then_lowest_file_id(run):
    log = "Earned 5 points*PARTIAL DATA*junk"
    later = NOON + timedelta(seconds=1.9)
    files = [
        (log, later),
        (log, NOON),
        (log, NOON),
        (log + " ", NOON),
        ("", NOON),
        ("", NOON),
    ]
    rows = [
        {"content": content, "arrived_at": arrived_at} for content, arrived_at in files
    ]
    duplicates_df = run(quality.duplicate_files, text_files=rows, json_files=rows[:1])
    assert collect_sorted_tuples(duplicates_df) == [
        ("text", 1, 2, 1, 2, 5),
        ("text", 3, 2, 0, 2, 5),
    ]


def test_reconciliation_compares_latest_versions_and_ignores_nulls(run):
    logs = [
        "TXREF=TXN-1-A Earned 1 points",
        "TXREF=TXN-1-A Earned 2 points Customer 9",
        "TXREF=TXN-2-A Customer 9",
    ]
    documents = [
        document("TXN-1-A", 2),
        document("TXN-2-A", 4, customer_id="09"),
        document("TXN-3-A", None),
    ]
    result_df = run(
        quality.cross_feed_reconciliation,
        text_files=[{"content": log} for log in logs],
        json_files=documents,
    )
    assert collect_sorted_tuples(result_df) == [
        ("TXN-1-A", 2, 1, 2, 2, "agree", ""),
        ("TXN-2-A", 1, 1, None, 4, "conflict", "customer_id"),
        ("TXN-3-A", 0, 1, None, None, "json_only", ""),
    ]


def test_lag_percentiles_round_rank_up(run):
    lags = [-1, 0, *[7] * 8, *[8] * 8, 30, 99]
    rows = [
        make_transaction(-lag, channel=" Web", loaded_at=datetime(2023, 1, 1, 23))
        for lag in lags
    ] + [{"channel": "web"}]
    assert collect_sorted_tuples(
        run(quality.load_lag_profile, processed_txns=rows)
    ) == [("text", "web", 20, 7, 30, 99, 99, 10, 1)]


def test_correction_is_compared_with_previous_landed_record_falling_back_to_stored(run):
    records = [
        "TXN-1-A Earned 2 points",
        "TXN-1-A Earned 2 points Channel: web",
        "TXN-2-A",
    ]
    files = [{"content": f"*RECORD MODIFIED* TXREF={record}"} for record in records]
    stored_rows = [{"transaction_ref": "TXN-1-A", "earned_points": 1}]
    assert collect_sorted_tuples(
        run(quality.correction_change_log, text_files=files, processed_txns=stored_rows)
    ) == [
        (1, 1, "TXN-1-A", "stored", 1, 2, "earned_points"),
        (2, 1, "TXN-1-A", "landed", 2, 2, "channel"),
        (3, 1, "TXN-2-A", "none", None, None, None),
    ]


def test_empty_customer_id_conflicts_but_null_does_not(run):
    versions = [
        ("R", "a", 5),
        ("R", None, 5),
        ("P", "a", 5),
        ("P", "a", 7),
        ("C", "a", 1),
        ("C", "", 9),
        ("X", "a", 1),
    ]
    rows = [
        make_transaction(0, member=member, points=points, transaction_ref=reference)
        for reference, member, points in versions
    ]
    conflicts_df = run(quality.conflicting_references, processed_txns=[*rows, {}, {}])
    assert collect_sorted_tuples(
        conflicts_df, "transaction_ref", "kind", "excess_points"
    ) == [
        ("C", "customer_conflict", 9),
        ("P", "points_conflict", 5),
        ("R", "replay", 5),
    ]


def test_additional_data_is_profiled_two_levels_deep_with_ties_broken_by_lowest_value(
    run,
):
    payloads = [
        '{"k": "b", "o": {"n": 1, "deep": {"x": 1}}, "list": [1], "none": null}',
        '{"\\u006b":"B"}',
        '{"k": "cut',
    ]
    profile_df = run(
        quality.extras_key_profile,
        processed_txns=[{"additional_data": payload} for payload in payloads],
    )
    assert collect_sorted_tuples(profile_df) == [
        ("text", "k", 2, 2, "B", 1),
        ("text", "o.n", 1, 1, "1", 1),
    ]


def test_outliers_require_deviation_over_six_times_spread_and_ten_rows_per_route(run):
    high_volume_rows = [
        make_transaction(0, "osl-LIS", points=points)
        for points in [100] * 7 + [106, 107, 93]
    ]
    low_volume_rows = [
        make_transaction(0, "LIS-OSL", points=points) for points in [100] * 8 + [9999]
    ]
    outliers_df = run(
        quality.points_outliers, processed_txns=high_volume_rows + low_volume_rows
    )
    assert collect_sorted_tuples(
        outliers_df, "earned_points", "route_median", "route_spread"
    ) == [(93, 100, 0), (107, 100, 0)]
