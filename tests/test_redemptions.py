"""Tests for redemptions against sequential reference implementations, and for dormant member erasure."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from milewright.plans.curation import erase_dormant_members
from milewright.plans.members import redeem_oldest_points_first
from milewright.schema import CANONICAL_COLUMNS
from milewright.sources.outputs import OverwriteTable
from milewright.sql_specs import load_statements
from milewright.streaming import stream_redemption_decisions
from tests.odd_rows import split_into_batches, make_edge_case_tables
from tests.support import (
    FIRST_DAY,
    make_transaction,
    run_sql,
    get_sample_dir,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)


def read_sorted_requests(tables_dir):
    return sorted(
        read_table_rows(tables_dir, "redemptions"),
        key=lambda row: (row["redeemed_at"], row["redemption_id"]),
    )


def spendable_points(row):
    return row["earned_points"] if 0 < (row["earned_points"] or 0) < 2**31 - 1 else 0


def reference_allocations(tables_dir):
    credits = defaultdict(list)
    for line in sorted(
        run_sql(load_statements()["member_statement"], tables_dir),
        key=lambda line: line["line_no"],
    ):
        credits[line["customer_id"]] += [line] * bool(spendable_points(line))
    for request in read_sorted_requests(tables_dir):
        member, remaining, redemption_date = (
            request["customer_id"],
            request["points"] or 0,
            request["redeemed_at"].date(),
        )
        unexpired_credits, next_date = [], redemption_date
        for credit in reversed(
            [
                credit
                for credit in credits[member]
                if credit["transaction_date"] <= redemption_date
            ]
        ):
            if (next_date - credit["transaction_date"]).days > 365:
                break
            unexpired_credits = [credit, *unexpired_credits]
            next_date = credit["transaction_date"]
        for credit in unexpired_credits:
            if (allocated := min(remaining, credit["earned_points"])) > 0:
                remaining, credit["earned_points"] = (
                    remaining - allocated,
                    credit["earned_points"] - allocated,
                )
                yield request["redemption_id"], member, credit[
                    "transaction_ref"
                ], credit["transaction_date"], allocated
        if member and remaining > 0:
            yield request["redemption_id"], member, None, None, remaining


def reference_decisions(tables_dir):
    def version_sort_key(row):
        return [
            (row[name] is not None, row[name])
            for name in ("loaded_at", *CANONICAL_COLUMNS)
        ]

    pending_rows = sorted(
        read_table_rows(tables_dir, "processed_txns"),
        key=version_sort_key,
        reverse=True,
    )
    latest_by_ref, spent = {}, Counter()
    for request in read_sorted_requests(tables_dir):
        while pending_rows and pending_rows[-1]["loaded_at"] <= request["redeemed_at"]:
            if (row := pending_rows.pop())["transaction_ref"] is not None:
                latest_by_ref[row["transaction_ref"]] = row
        member, points, available, decision = (
            request["customer_id"],
            request["points"],
            None,
            "invalid",
        )
        if member and (points or 0) > 0:
            available = (
                sum(
                    spendable_points(row)
                    for row in latest_by_ref.values()
                    if row["customer_id"] == member
                )
                - spent[member]
            )
            decision = "approved" if points <= available else "declined"
            spent[member] += points * (points <= available)
        yield request["redemption_id"], member, points, available, decision


@pytest.fixture(params=["sample", "odd"])
def tables_dir(request, odd_dir):
    """Provide the sample tables, or the edge-case tables with limits that force the large-table plans."""
    if request.param == "sample":
        return get_sample_dir("sf0.001")
    request.getfixturevalue("tight_limits")
    return odd_dir


def test_allocations_match_reference_implementation(spark, tables_dir):
    assert Counter(
        collect_sorted_tuples(redeem_oldest_points_first(spark, tables_dir))
    ) == Counter(reference_allocations(tables_dir))


def test_decisions_match_reference_implementation(spark, tables_dir):
    actual = collect_sorted_tuples(stream_redemption_decisions(spark, tables_dir))
    assert (
        actual == sorted(reference_decisions(tables_dir))
        and len({decision for *_, decision in actual}) == 3
    )


def test_decisions_are_independent_of_batch_boundaries(spark, odd_dir, tmp_path):
    tables = {
        name: make_edge_case_tables()[name]
        for name in ("processed_txns", "redemptions")
    }
    for batch in split_into_batches(tables):
        decisions_df = stream_redemption_decisions(
            spark, write_tables(tmp_path, **batch), str(tmp_path / "live")
        )
    assert collect_sorted_tuples(decisions_df) == sorted(reference_decisions(odd_dir))


def test_in_order_decisions_are_written_once_and_corrections_are_not_retroactive(
    spark, tmp_path
):
    for day, (earned, requested) in enumerate([(100, 80), (50, 10)], start=1):
        transaction = make_transaction(
            0, points=earned, loaded_at=datetime(2024, 1, day)
        )
        request = {
            "redemption_id": day,
            "customer_id": "a",
            "points": requested,
            "redeemed_at": datetime(2024, 1, day),
        }
        tables_dir = write_tables(
            tmp_path, processed_txns=[transaction], redemptions=[request]
        )
        decisions_df = stream_redemption_decisions(
            spark, tables_dir, str(tmp_path / "live")
        )
    assert collect_sorted_tuples(decisions_df) == [
        (1, "a", 80, 100, "approved"),
        (2, "a", 10, -30, "declined"),
    ]
    assert (
        spark.read.parquet(
            str(tmp_path / "live/decisions"), recursiveFileLookup=True
        ).count()
        == 2
    )


def test_points_are_valid_through_day_365_and_later_credits_do_not_cover_shortfalls(
    spark, tmp_path
):
    timestamps = [
        datetime(2023, 1, 1, 23) + timedelta(days) for days in (365, 366, 367)
    ]
    requests = [
        {"customer_id": "a", "redeemed_at": timestamp, "points": 4}
        for timestamp in timestamps
    ]
    tables_dir = write_tables(
        tmp_path,
        processed_txns=[
            make_transaction(0, points=10),
            make_transaction(367, points=10),
        ],
        redemptions=requests,
    )
    allocations = collect_sorted_tuples(
        redeem_oldest_points_first(spark, tables_dir),
        "redemption_id",
        "transaction_date",
        "points",
    )
    assert allocations == [
        (1, FIRST_DAY, 4),
        (2, None, 4),
        (3, FIRST_DAY + timedelta(367), 4),
    ]


def test_erasure_retains_recently_active_members_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    before_cutoff = datetime(2023, 5, 31, 23, 59)
    cutoff = datetime(2023, 6, 1)
    tables_dir = write_tables(
        tmp_path,
        processed_txns=[
            {"customer_id": n, "loaded_at": before_cutoff, "additional_data": "bag"}
            for n in ("1", "2", "3", "")
        ],
        redemptions=[
            {"customer_id": "1", "redeemed_at": before_cutoff},
            {"customer_id": "2", "redeemed_at": cutoff},
        ],
        text_files=[{"content": "Customer 3"}],
        json_files=[],
    )
    for _ in range(2):
        result_df = erase_dormant_members(
            spark, tables_dir, str(tmp_path / "kept"), cutoff
        )
    retained_rows = [(member, "bag", False) for member in ("", "2", "3")]
    assert collect_sorted_tuples(
        result_df, "customer_id", "additional_data", "erased"
    ) == [(None, "{}", True), *retained_rows]
    redemptions_df = OverwriteTable(spark, str(tmp_path / "kept/redemptions")).read()
    assert collect_sorted_tuples(redemptions_df, "redemption_id", "customer_id") == [
        (1, None),
        (2, "2"),
    ]
