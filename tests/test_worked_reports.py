"""Test the curation, member and programme jobs on ties, nulls and boundaries, using synthetic input and hand-computed results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from milewright.plans import curation, members, programme
from tests.support import FIRST_DAY, make_transaction, collect_sorted_tuples

EARLIER_LOAD_TIME = datetime(2024, 6, 1)


def on_day(day: int) -> date:
    return FIRST_DAY + timedelta(day)


def make_additional_data(**entries) -> dict:
    return {"additional_data": json.dumps(entries)}


# Gold from day 10 (the latest load takes precedence); silver from day 30 (ties resolve to the maximum tier value).
TIER_TRANSACTIONS = [
    make_transaction(10, **make_additional_data(tier_status="Gold")),
    make_transaction(
        10,
        flight="ZZ2",
        loaded_at=EARLIER_LOAD_TIME,
        **make_additional_data(tier_status="Silver"),
    ),
    make_transaction(
        20,
        **make_additional_data(
            tier_status="GOLD", lounge_access="Yes", additional_miles="7"
        ),
    ),
    make_transaction(30, **make_additional_data(tier_status="Gold")),
    make_transaction(30, flight="ZZ2", **make_additional_data(tier_status="Silver")),
]


def test_tier_history_uses_highest_priority_observation_per_day(run):
    periods = collect_sorted_tuples(
        run(curation.member_tier_history, processed_txns=TIER_TRANSACTIONS * 2)
    )
    assert periods == [
        ("a", on_day(10), on_day(30), "gold", 2),
        ("a", on_day(30), None, "silver", 1),
    ]
    assert collect_sorted_tuples(run(programme.tier_movements)) == [
        ("gold", "silver", 1, 1, 20.0)
    ]


def test_tier_period_includes_start_date_and_excludes_end_date(run):
    lookup_rows = [
        make_transaction(day, flight="P", source_type="json") for day in (9, 10, 29, 30)
    ] + [make_transaction(20, member="")]
    tiers_df = run(
        curation.tier_at_transaction, processed_txns=TIER_TRANSACTIONS + lookup_rows
    ).where("source_type = 'json'")
    expected = [
        (on_day(9), None),
        (on_day(10), "gold"),
        (on_day(29), "gold"),
        (on_day(30), "silver"),
    ]
    assert collect_sorted_tuples(tiers_df, "transaction_date", "tier") == expected
    assert collect_sorted_tuples(
        run(programme.perk_uptake_by_tier).where("source_type = 'text'")
    ) == [
        (None, "text", 1, 0, 0, 0, 0),
        ("gold", "text", 3, 1, 1, 0, 7),
        ("silver", "text", 2, 1, 0, 0, 0),
    ]


def test_points_summary_deduplicates_replays_and_keeps_all_rows_without_ref(run):
    null_ref_row = {
        "customer_id": "a",
        "earned_points": -1,
        "departure": "OSL",
        **make_additional_data(additional_miles="4"),
    }
    rows = [
        make_transaction(0, points=10),
        make_transaction(0, points=10),
        make_transaction(5, "osl-LIS", points=None),
        null_ref_row,
        null_ref_row,
    ]
    summary_df = run(
        members.member_points_summary,
        processed_txns=[*rows, make_transaction(0, member="")],
    )
    assert collect_sorted_tuples(summary_df) == [
        ("a", 4, 8, 8, on_day(0), on_day(5), 2)
    ]


def test_preferences_break_ties_by_minimum_value(run):
    rows = [
        make_transaction(day, channel=channel)
        for day, channel in enumerate([" Web", "web", "app", "APP", "kiosk", None])
    ]
    preferences_df = run(members.member_preferences, processed_txns=rows)
    assert collect_sorted_tuples(
        preferences_df.where("aspect in ('channel', 'cabin')")
    ) == [("a", "channel", "app", 2, 5, 3)]


def test_preferences_count_latest_versions_and_rows_without_ref_under_member_skew(run):
    hot_key_rows = [make_transaction(day, "ams-BOS", "pool") for day in range(30)]
    tied_rows = [
        make_transaction(0, **make_additional_data(booking_class=cabin))
        for cabin in "YJY"
    ]
    member_removed_rows = [
        make_transaction(1, loaded_at=EARLIER_LOAD_TIME),
        make_transaction(1) | {"customer_id": None},
    ]
    null_ref_rows = [{"customer_id": "a", "channel": " "}] * 2
    rows = [
        *hot_key_rows,
        *tied_rows,
        *member_removed_rows,
        *null_ref_rows,
        make_transaction(0, member=""),
        {"customer_id": "b"},
        {},
    ]
    assert collect_sorted_tuples(
        run(members.member_preferences, processed_txns=rows)
    ) == [
        ("a", "arrival", "LIS", 1, 1, 1),
        ("a", "cabin", "Y", 1, 1, 1),
        ("a", "channel", "", 2, 2, 1),
        ("a", "departure", "OSL", 1, 1, 1),
        ("pool", "arrival", "BOS", 30, 30, 1),
        ("pool", "departure", "AMS", 30, 30, 1),
    ]


def test_rfm_scores_count_strictly_lower_ranked_members(run):
    rows = [
        make_transaction(730, points=5),
        make_transaction(0, points=5),
        make_transaction(729, member="b", points=10),
        make_transaction(729, member="c", points=None),
    ]
    assert collect_sorted_tuples(
        run(
            members.member_rfm_scores,
            processed_txns=[*rows, make_transaction(731, member="d")],
        )
    ) == [
        ("a", 1, 2, 10, 4, 4, 2),
        ("b", 2, 1, 10, 1, 1, 2),
        ("c", 2, 1, 0, 1, 1, 1),
    ]


def test_cohort_retention_uses_calendar_months_and_excludes_flights_after_load_time(
    run,
):
    rows = [
        make_transaction(30),
        make_transaction(31),
        make_transaction(31),
        make_transaction(0, member="b"),
        make_transaction(600, member="b", loaded_at=EARLIER_LOAD_TIME),
    ]
    cohorts = collect_sorted_tuples(run(members.cohort_retention, processed_txns=rows))
    assert cohorts == [(FIRST_DAY, 0, 2, 2, 1.0), (FIRST_DAY, 1, 1, 2, 0.5)]


def test_channel_switching_orders_same_day_rows_by_load_time_and_skips_null_channels(
    run,
):
    earliest_row = make_transaction(
        0, flight="ZZ9", channel="Web", loaded_at=EARLIER_LOAD_TIME
    )
    rows = [
        earliest_row,
        make_transaction(0, channel="app"),
        make_transaction(1),
        make_transaction(2, channel="web"),
        make_transaction(3, channel="web "),
    ]
    transitions = collect_sorted_tuples(
        run(members.channel_switching, processed_txns=rows)
    )
    assert transitions == [
        ("app", "web", 1, 1, 1.0),
        ("web", "app", 1, 1, 0.5),
        ("web", "web", 1, 1, 0.5),
    ]


def test_journeys_merge_legs_connecting_at_same_airport_within_one_day(run):
    rows = [
        make_transaction(0, "OSL-lis"),
        make_transaction(1, "LIS-BOS", points=None),
        make_transaction(3, "BOS-SYD"),
        make_transaction(3, "DEL-OSL"),
    ]
    assert collect_sorted_tuples(run(members.member_journeys, processed_txns=rows)) == [
        ("a", 1, "OSL", "BOS", on_day(0), on_day(1), 2, 1),
        ("a", 2, "BOS", "SYD", on_day(3), on_day(3), 1, 1),
        ("a", 3, "DEL", "OSL", on_day(3), on_day(3), 1, 1),
    ]


def test_double_credit_treats_first_loaded_claim_as_valid_and_ignores_replays(run):
    claims = [
        make_transaction(0, points=5, transaction_ref="B", loaded_at=EARLIER_LOAD_TIME),
        make_transaction(0, points=7, flight="zz1"),
        make_transaction(1),
        make_transaction(1),
    ]
    assert collect_sorted_tuples(
        run(members.double_credit_claims, processed_txns=claims)
    ) == [("a", "ZZ1", on_day(0), 2, "B", 12, 7)]


def test_double_credit_groups_claims_by_leg_of_latest_version_under_skew(run):
    hot_key_rows = [make_transaction(9, transaction_ref=f"H{n:03}") for n in range(150)]
    leg_changed_rows = [
        make_transaction(0, transaction_ref="A", loaded_at=EARLIER_LOAD_TIME),
        make_transaction(1, flight="zz1", transaction_ref="A", points=None),
    ]
    leg_removed_rows = [
        make_transaction(2),
        make_transaction(2, transaction_ref="B", loaded_at=EARLIER_LOAD_TIME),
        {"transaction_ref": "B"},
    ]
    null_load_time_rows = [
        make_transaction(3),
        make_transaction(3, transaction_ref="z", points=5, loaded_at=None),
    ]
    unflagged_rows = [
        make_transaction(4),
        make_transaction(4),
        make_transaction(4, transaction_ref=None),
        make_transaction(5, member=""),
        make_transaction(5, "AMS-BOS", member=""),
    ]
    rows = [
        *hot_key_rows,
        make_transaction(0),
        make_transaction(1),
        make_transaction(1, "AMS-BOS"),
        *leg_changed_rows,
        *leg_removed_rows,
        *null_load_time_rows,
        *unflagged_rows,
        {},
    ]
    assert collect_sorted_tuples(
        run(members.double_credit_claims, processed_txns=rows)
    ) == [
        ("a", "ZZ1", on_day(1), 3, "A", 2, 2),
        ("a", "ZZ1", on_day(3), 2, "z", 6, 1),
        ("a", "ZZ1", on_day(9), 150, "H000", 150, 149),
    ]


def test_rollup_depth_distinguishes_subtotals_from_null_groups(run):
    rows = [
        make_transaction(0, points=1, channel=" Web"),
        make_transaction(1, points=2, channel="web", source_type="json"),
        {"earned_points": 4},
    ]
    assert collect_sorted_tuples(
        run(programme.channel_points_rollup, processed_txns=rows)
    ) == [
        (0, None, None, None, 3, 1, 7),
        (1, None, None, None, 1, 0, 4),
        (1, FIRST_DAY, None, None, 2, 1, 3),
        (2, None, None, None, 1, 0, 4),
        (2, FIRST_DAY, "web", None, 2, 1, 3),
        (3, None, None, "text", 1, 0, 4),
        (3, FIRST_DAY, "web", "json", 1, 1, 2),
        (3, FIRST_DAY, "web", "text", 1, 1, 1),
    ]


def test_rollup_counts_distinct_members_per_subtotal_and_null_group(run):
    january_rows = [
        make_transaction(0),
        make_transaction(0),
        make_transaction(1, source_type="json"),
        make_transaction(2, channel="web"),
        make_transaction(0, member=""),
    ]
    null_date_rows = [
        {"customer_id": "a"},
        {"customer_id": "a"},
        {"customer_id": "b", "source_type": None},
        {},
    ]
    assert collect_sorted_tuples(
        run(
            programme.channel_points_rollup,
            processed_txns=january_rows + null_date_rows,
        )
    ) == [
        (0, None, None, None, 8, 2, 4),
        (1, None, None, None, 4, 2, 0),
        (1, FIRST_DAY, None, None, 4, 1, 4),
        (2, None, None, None, 4, 2, 0),
        (2, FIRST_DAY, None, None, 3, 1, 3),
        (2, FIRST_DAY, "web", None, 1, 1, 1),
        (3, None, None, None, 1, 1, 0),
        (3, None, None, "text", 3, 1, 0),
        (3, FIRST_DAY, None, "json", 1, 1, 1),
        (3, FIRST_DAY, None, "text", 2, 1, 2),
        (3, FIRST_DAY, "web", "text", 1, 1, 1),
    ]


# The malformed additional_data values are synthetic test inputs.
@pytest.mark.parametrize(
    ("text_bags", "json_bags"),
    [
        (
            ['{"b": "1"}', '{"b": "3"}', "a:z", "{}", "", None],
            ['{"a":9}', '{"c":0}', "a1:", "a", '{"b"', "{}", None],
        ),
        (['{"b": "1"}', '{"b": "3"}'], ['{"b": "2"}', '{"b": "3"}']),
    ],
    ids=["own_keys", "shared_key"],
)
def test_rollup_attributes_tied_versions_to_source_with_max_additional_data(
    run, text_bags, json_bags
):
    payload_pairs = list(product(text_bags, json_bags))
    rows = [
        make_transaction(
            0,
            flight=f"ZZ{n}",
            channel=f"{n:02}",
            source_type=source_type,
            additional_data=payload,
        )
        for n, pair in enumerate(payload_pairs)
        for source_type, payload in zip(["text", "json"], pair)
    ]
    by_source_df = run(programme.channel_points_rollup, processed_txns=rows).where(
        "depth = 3"
    )
    assert [
        source_type
        for _, source_type in collect_sorted_tuples(
            by_source_df, "channel", "source_type"
        )
    ] == [
        (
            "json"
            if json_payload is not None
            and (text_payload is None or json_payload > text_payload)
            else "text"
        )
        for text_payload, json_payload in payload_pairs
    ]


def test_top_routes_include_previous_month_counts_from_outside_top_ten(run):
    january_rows = [
        make_transaction(0, f"OSL-{letter}") for letter in "ABCDEFGHIJK"
    ] + [make_transaction(0, "AMS-ams")]
    top_routes_df = run(
        programme.top_routes_by_month,
        processed_txns=[
            *january_rows,
            make_transaction(31, "osl-K"),
            make_transaction(90, "OSL-K"),
        ],
    )
    assert collect_sorted_tuples(
        top_routes_df, "txn_month", "route_rank", "arrival", "previous_transactions"
    ) == [
        *[
            (FIRST_DAY, rank, letter, 0)
            for rank, letter in enumerate("ABCDEFGHIJ", start=1)
        ],
        (on_day(31), 1, "K", 1),
        (on_day(90), 1, "K", 0),
    ]


def test_points_yield_requires_positive_fare_and_non_null_points(run):
    fares = [("EUR 2.50", 12), ("EUR 2.5", -2), ("EUR 0", 99), ("EUR 7", None)]
    rows = [
        make_transaction(day, points=points, **make_additional_data(fare_paid=fare))
        for day, (fare, points) in enumerate(fares)
    ]
    assert collect_sorted_tuples(
        run(programme.fare_points_yield, processed_txns=rows)
    ) == [("EUR", None, 2, Decimal(5), 10, 2.0)]


def test_route_feedback_normalises_ratings_to_five_point_scale_and_keeps_unrated_routes(
    run,
):
    rows = [
        make_transaction(day, **make_additional_data(feedback_rating=rating))
        for day, rating in enumerate(["8/10", "2/5", "skipped"])
    ]
    feedback = collect_sorted_tuples(
        run(
            programme.route_feedback,
            processed_txns=[*rows, make_transaction(0, "lis-osl")],
        )
    )
    assert feedback == [("LIS", "OSL", 1, 0, 0, None), ("OSL", "LIS", 3, 2, 1, 3.0)]


def test_frequent_itemsets_require_one_percent_support_over_text_baskets_including_empty(
    run,
):
    rows = [
        make_additional_data(b=None, a=1),
        make_additional_data(a=1, b=1, c=1),
        make_additional_data(c=1) | {"source_type": "json"},
        *[{}] * 198,
    ]
    itemsets = collect_sorted_tuples(
        run(programme.frequent_attribute_sets, processed_txns=rows)
    )
    assert itemsets == [("a", 1, 2, 0.01), ("a,b", 2, 2, 0.01), ("b", 1, 2, 0.01)]
