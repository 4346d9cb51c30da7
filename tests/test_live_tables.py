"""Test that streaming output tables are independent of micro-batch boundaries and restarts."""

from datetime import datetime, timedelta

import pytest

from milewright import streaming
from milewright.jobs import JOBS
from milewright.sql_specs import load_statements
from tests.odd_rows import split_into_batches, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

FILE_TABLES = ("text_files", "json_files")

# Source tables for each streaming job that has a reference SQL query.
JOB_INPUTS = {
    "stream_cross_feed_match": FILE_TABLES,
    "stream_daily_points_late_rows": ["processed_txns"],
    "stream_error_rate_alerts": FILE_TABLES,
    "stream_first_seen_refs": [*FILE_TABLES, "processed_txns"],
    "stream_hourly_channel_points": ["json_messages"],
    "stream_member_balances": ["nested_records"],
    "stream_member_sessions": ["nested_records"],
    "stream_minute_load": FILE_TABLES,
    "stream_points_milestones": ["processed_txns"],
    "stream_silent_senders": FILE_TABLES,
}


def nested(
    hour: float, customer_id: str | None, transaction_ref: str = "R", points: int = 1
) -> dict:
    transaction = {"transaction_ref": transaction_ref, "earned_points": points}
    return {
        "received_at": at_hour(hour),
        "customer_id": customer_id,
        "transaction_info": transaction,
    }


def at_hour(hour: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hour)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the source tables, resumes a job and returns its output table."""
    return lambda job, **rows: job(
        spark, write_tables(tmp_path / "tables", **rows), str(tmp_path / "live")
    )


@pytest.mark.parametrize("name", JOB_INPUTS)
def test_output_matches_reference_sql_after_restarts_and_batch_replay(
    deliver, odd_dir, tmp_path, name
):
    tables = make_edge_case_tables()
    first_batch, second_batch, third_batch = split_into_batches(
        {table: tables.pop(table) for table in JOB_INPUTS[name]}
    )
    deliver(JOBS[name], **first_batch, **tables)
    deliver(JOBS[name], **second_batch)
    # Delete the second batch's commit files to force a replay, simulating a crash just before the commit.
    commit_files = [
        path
        for pattern in ("1", ".1.crc")
        for path in tmp_path.glob(f"live/checkpoints/*/commits/{pattern}")
    ]
    for commit_file in commit_files:
        commit_file.unlink()
    result = collect_rows(deliver(JOBS[name], **third_batch))
    assert commit_files and result
    assert_same_rows(result, run_sql(load_statements()[name], odd_dir))


def test_balances_apply_corrections_and_ignore_stale_versions(deliver):
    job = streaming.stream_member_balances
    deliver(
        job,
        nested_records=[
            nested(1, "a", "R1", 10),
            nested(5, "a", "R2", 20),
            nested(5, "b", "R3", 30),
        ],
    )
    balances_df = deliver(
        job,
        nested_records=[
            nested(0, "z", "R1"),
            nested(6, "c", "R2", 21),
            nested(6, None, "R3"),
        ],
    )
    assert collect_sorted_tuples(balances_df) == [
        ("a", 1, 10, at_hour(1)),
        ("c", 1, 21, at_hour(6)),
    ]


def test_late_row_merges_two_sessions(deliver):
    job = streaming.stream_member_sessions
    assert (
        deliver(
            job, nested_records=[nested(0, "a"), nested(8, "a"), nested(12.001, "a")]
        ).count()
        == 3
    )
    sessions_df = deliver(job, nested_records=[nested(4, "a")])
    assert collect_sorted_tuples(sessions_df) == [
        ("a", at_hour(0), at_hour(8), 3, 3),
        ("a", at_hour(12.001), at_hour(12.001), 1, 1),
    ]


def test_milestones_are_emitted_once_and_points_are_summed_per_load(deliver):
    def make_transactions(*hours_and_points):
        return [
            {"customer_id": "a", "loaded_at": at_hour(hour), "earned_points": n}
            for hour, n in hours_and_points
        ]

    job = streaming.stream_points_milestones
    deliver(
        job, processed_txns=make_transactions((1, 60_000), (1, -35_000), (2, -10_000))
    )
    milestones_df = deliver(
        job, processed_txns=make_transactions((3, 11_000), (4, 74_000))
    )
    assert collect_sorted_tuples(milestones_df, "milestone", "reached_at") == [
        (25_000, at_hour(1)),
        (50_000, at_hour(4)),
        (100_000, at_hour(4)),
    ]


def test_milestone_is_retracted_when_later_batch_of_same_load_lowers_balance(deliver):
    job = streaming.stream_points_milestones
    assert (
        deliver(
            job, processed_txns=[{"customer_id": "a", "earned_points": 60_000}]
        ).count()
        == 2
    )
    milestones_df = deliver(
        job, processed_txns=[{"customer_id": "a", "earned_points": -30_000}]
    )
    assert collect_sorted_tuples(milestones_df, "milestone", "balance") == [
        (25_000, 30_000)
    ]


def test_first_seen_refs_keep_earliest_row_and_drop_newly_processed_refs(deliver):
    job = streaming.stream_first_seen_refs
    logs = [{"content": "TXREF=TXN-1-A"}]
    deliver(job, text_files=logs, json_files=[], processed_txns=[])
    second_batch = {
        "json_files": [
            {"content": '{"transaction_info": {"transaction_ref": "TXN-1-A"}}'}
        ],
        "text_files": [{"file_id": 2, "content": "TXREF=TXN-2-A"}],
        "processed_txns": [{"transaction_ref": "TXN-2-A"}, {"transaction_ref": None}],
    }
    assert collect_sorted_tuples(
        deliver(job, **second_batch), "transaction_ref", "source_type"
    ) == [("TXN-1-A", "json")]


def test_late_rows_are_also_written_to_side_table(spark, deliver, tmp_path):
    rows = [
        {
            "transaction_date": at_hour(0).date(),
            "loaded_at": at_hour(24 * lag),
            "earned_points": lag,
        }
        for lag in (-1, 7, 8)
    ]
    deliver(streaming.stream_daily_points_late_rows, processed_txns=rows)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "live/late_rows")), "earned_points"
    ) == [(8,)]
