"""Hand-computed edge cases for the jobs' business rules. All input is synthetic, and some is deliberately malformed."""

import json
from datetime import date, datetime

from milewright.plans import members, programme, quality
from tests.support import FIRST_DAY, make_transaction, collect_sorted_tuples


def test_trailing_year_window_spans_365_days_and_includes_same_day_rows(run):
    rows = [
        make_transaction(0, points=1),
        make_transaction(364, points=10),
        make_transaction(365, points=100),
        make_transaction(365, points=1000, flight="ZZ2"),
    ]
    lines = collect_sorted_tuples(
        run(members.member_statement, processed_txns=rows),
        "line_no",
        "balance",
        "trailing_year_points",
    )
    assert lines == [(1, 1, 1), (2, 11, 11), (3, 111, 1110), (4, 1111, 1110)]


def test_promo_code_user_counts_as_returning_from_day_30_to_day_120(run):
    additional_data = json.dumps({"promo_details": {"code_used": "go"}})
    promo_rows = [
        make_transaction(0, member=str(day), additional_data=additional_data)
        for day in (29, 30, 120, 121)
    ]
    return_rows = [make_transaction(day, member=str(day)) for day in (29, 30, 120, 121)]
    result_df = run(
        programme.promo_code_results, processed_txns=promo_rows + return_rows
    )
    assert collect_sorted_tuples(
        result_df, "promo_code", "members", "returning_members"
    ) == [("GO", 4, 2)]


def test_points_expire_after_a_year_without_flights_and_reduce_liability(run):
    before_expiry_rows = [
        make_transaction(0, points=1),
        make_transaction(364, points=10),
    ]
    after_expiry_rows = [
        make_transaction(0, member="b", points=100),
        make_transaction(396, member="b", points=1000),
    ]
    after_expiry_rows.append(
        make_transaction(396, member="b", points=2**31 - 1, flight="ZZ2")
    )
    balances_df = run(
        members.points_expiry, processed_txns=before_expiry_rows + after_expiry_rows
    )
    assert collect_sorted_tuples(
        balances_df, "customer_id", "live_points", "expired_points"
    ) == [("a", 0, 11), ("b", 1000, 100)]
    months = collect_sorted_tuples(run(programme.points_liability))
    assert len(months) == 24 and [months[index] for index in (0, 1, 11, 13, 23)] == [
        (date(2023, 1, 1), 0, 101, 0, 101, 0),
        (date(2023, 2, 1), 101, 0, 0, 101, 0),
        (date(2023, 12, 1), 101, 10, 100, 11, 0),
        (date(2024, 2, 1), 11, 1000, 0, 1011, 2**31 - 1),
        (date(2024, 12, 1), 1011, 0, 11, 1000, 0),
    ]


def test_correction_after_close_restates_month(run):
    versions = [
        make_transaction(0, points=n, loaded_at=datetime(2023, 2, day))
        for n, day in ((10, 1), (20, 7), (50, 8))
    ]
    assert collect_sorted_tuples(
        run(programme.monthly_restatements, processed_txns=versions)
    ) == [(FIRST_DAY, 1, 20, 1, 50, 30)]


def test_shared_account_signals_flag_parallel_legs_but_not_connections_or_round_trips(
    run,
):
    single_traveller_rows = [
        make_transaction(0, "LIS-BOS"),
        make_transaction(0, "OSL-LIS"),
        make_transaction(1, "BOS-SYD"),
        make_transaction(1, "SYD-BOS"),
    ]
    shared_account_rows = [
        make_transaction(0, route, "b") for route in ("OSL-LIS", "OSL-AMS", "BOS-SYD")
    ] + [make_transaction(1, member="b")]
    assert collect_sorted_tuples(
        run(
            members.shared_account_signals,
            processed_txns=single_traveller_rows + shared_account_rows,
        )
    ) == [("b", 2, 1, 3, FIRST_DAY)]


def test_disconnected_round_trip_requires_extra_traveller(run):
    disconnected_legs = [
        make_transaction(0, route) for route in ("OSL-LIS", "LIS-OSL", "BOS-SYD")
    ]
    connected_legs = [
        make_transaction(0, route, "b") for route in ("OSL-LIS", "LIS-OSL", "OSL-SYD")
    ]
    assert collect_sorted_tuples(
        run(
            members.shared_account_signals,
            processed_txns=disconnected_legs + connected_legs,
        )
    ) == [("a", 1, 1, 2, FIRST_DAY)]


def test_unserved_markets_exclude_routes_flown_nonstop(run):
    trips = [
        make_transaction(0, "OSL-LIS"),
        make_transaction(1, "LIS-BOS"),
        make_transaction(5, "BOS-LIS"),
        make_transaction(6, "LIS-OSL"),
        make_transaction(9, "bos-osl", "b"),
    ]
    assert collect_sorted_tuples(
        run(programme.unserved_markets, processed_txns=trips)
    ) == [("OSL", "BOS", 1, 1, 2.0, 2)]


def test_misparsed_values_are_reported_with_raw_values(run):
    valid_log = "Customer ID: 1, Flight No: ZZ1; Arrival= LIS | Date=2025-01-01T10:00 Channel: web."
    misparsed_log = "Flight No : ZZ1\nDeparture: LISBON\nEarned Points: 4,500\nChannel:\nTier Status: Gold"
    result_df = run(
        quality.misread_text_values,
        text_files=[{"content": valid_log}, {"content": misparsed_log}],
    )
    assert collect_sorted_tuples(result_df.drop("record_no")) == [
        (2, "channel", "Tier", "", "taken_from_elsewhere"),
        (2, "departure", "LIS", "LISBON", "cut_short"),
        (2, "earned_points", "4", "4,500", "cut_short"),
        (2, "flight_no", "No", "ZZ1", "taken_from_elsewhere"),
    ]


def test_misparsed_values_are_detected_for_fallback_labels_and_attributes(run):
    valid_log = "Seat Location: 4A, Fare Paid = EUR 9,\r\nPARTNER: Cars | Source=app"
    misparsed_log = "Fare Paid = EUR 2,400\nSource = mobile-app | TXREF=TXN-1-Ab"
    result_df = run(
        quality.misread_text_values,
        text_files=[{"content": valid_log}, {"content": misparsed_log}],
    )
    assert collect_sorted_tuples(result_df, "field", "read_value", "written_value") == [
        ("channel", "mobile", "mobile-app"),
        ("fare_paid", "EUR 2", "EUR 2,400"),
        ("transaction_ref", "TXN-1-A", "TXN-1-Ab"),
    ]


def test_missing_field_is_repaired_only_when_stored_versions_agree(run):
    versions = [("TXN-1-A", 5), ("TXN-2-A", 5), ("TXN-2-A", 6)]
    stored_rows = [
        make_transaction(0, points=points, transaction_ref=reference)
        for reference, points in versions
    ]
    logs = [{"content": f"TXREF=TXN-{number}-A Customer 7"} for number in (1, 2, 3)]
    repaired_df = run(
        quality.repair_quarantined_rows,
        processed_txns=stored_rows,
        text_files=logs,
        json_files=[],
    )
    assert collect_sorted_tuples(
        repaired_df,
        "file_id",
        "customer_id",
        "earned_points",
        "repaired_fields",
        "usable",
    ) == [
        (1, "7", 5, "transaction_date,earned_points", True),
        (2, "7", None, "transaction_date", False),
    ]


def test_drift_is_total_variation_distance(run):
    logs = [
        {"content": f"Departure: OSL Channel: {channel}"}
        for channel in ("Web", "web", "app", "kiosk")
    ]
    drift_df = run(
        quality.landed_value_drift,
        processed_txns=[make_transaction(0, channel="web")],
        text_files=logs,
        json_files=[],
    )
    assert collect_sorted_tuples(
        drift_df.where("aspect in ('channel', 'departure')")
    ) == [
        ("text", "channel", 1, 4, 0.5, 2, "web", -0.5),
        ("text", "departure", 1, 4, 0.0, 0, "OSL", 0.0),
    ]


def test_volume_anomalies_flag_empty_day_as_drop_and_spike_as_surge(run):
    daily_counts = [8] * 14 + [0, 9, 40]
    files = [
        {"sender": "s", "arrived_at": datetime(2025, 1, day)}
        for day, n in enumerate(daily_counts, 1)
        for _ in range(n)
    ]
    anomalies_df = run(quality.sender_volume_anomalies, text_files=files, json_files=[])
    assert collect_sorted_tuples(anomalies_df, "arrival_date", "anomaly") == [
        (date(2025, 1, 15), "drop"),
        (date(2025, 1, 17), "surge"),
    ]
