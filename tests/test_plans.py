"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id

from milewright.jobs import JOBS
from milewright.plans.curation.current import get_latest_versions
from milewright.plans.parsing.feeds import parse_feeds_balanced, parse_feeds, read_feeds
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    make_transaction,
    get_physical_plan,
    measure_shuffles,
    collect_sorted_tuples,
    write_tables,
)

PYTHON_ON_EXECUTORS = re.compile("EvalPython|InArrow|InPandas")


@pytest.fixture(scope="module")
def many_files_dir(spark, tmp_path_factory):
    """Write tables with one file per core to mimic the layout of large tables."""
    tables_dir = tmp_path_factory.mktemp("many_files")
    for seed in range(spark.sparkContext.defaultParallelism):
        write_tables(tables_dir, **make_edge_case_tables(seed))
    return str(tables_dir)


def test_feeds_are_scanned_once_and_unused_fields_are_pruned(spark, many_files_dir):
    plan = get_physical_plan(
        parse_feeds(read_feeds(spark, many_files_dir)).select("transaction_ref")
    )
    assert (
        plan.count("FileScan") == 2
        and "Exchange" not in plan
        and not PYTHON_ON_EXECUTORS.search(plan)
    )
    assert "TXREF" in plan and "Customer" not in plan and "Tier" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_routes_by_month",
        "double_credit_claims",
        "points_expiry",
        "cohort_retention",
    ],
)
def test_reports_prune_unused_additional_data(spark, many_files_dir, name):
    assert "additional_data" not in get_physical_plan(JOBS[name](spark, many_files_dir))


def test_filters_are_pushed_down(spark, many_files_dir):
    assert "PushedFilters: [IsNotNull(departure)" in get_physical_plan(
        JOBS["approx_points_quantiles"](spark, many_files_dir)
    )


def test_large_file_records_are_balanced_across_partitions(
    spark, tmp_path, tight_limits
):
    log = {"content": "Customer 1*PARTIAL DATA*" * 400}
    parsed_df = parse_feeds_balanced(
        read_feeds(spark, write_tables(tmp_path, text_files=[log], json_files=[]))
    )
    assert (
        parsed_df.count() == 400
        and parsed_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )


def test_member_statement_uses_one_shuffle_and_no_join(spark, many_files_dir):
    plan = get_physical_plan(JOBS["member_statement"](spark, many_files_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_member_preferences_shuffles_each_transaction_once(run):
    rows = [
        make_transaction(day, f"A{day}-B{day}", member, channel="web")
        for member in "abcde"
        for day in range(4)
    ]
    assert measure_shuffles(run(JOBS["member_preferences"], processed_txns=rows)) == [
        len(rows)
    ]


def test_member_preferences_preaggregates_skewed_accounts(run):
    rows = [make_transaction(day, member="pool") for day in range(500)] + [
        make_transaction(0),
        make_transaction(1),
    ]
    assert (
        sum(measure_shuffles(run(JOBS["member_preferences"], processed_txns=rows))) < 50
    )


def test_rollup_shuffles_one_row_per_member(run):
    rows = [
        make_transaction(day, member=f"m{n}") for n in range(50) for day in range(3)
    ]
    subtotal_row_count, member_row_count, *_ = measure_shuffles(
        run(JOBS["channel_points_rollup"], processed_txns=rows)
    )
    assert subtotal_row_count < member_row_count == 50


def test_rollup_does_not_shuffle_additional_data_values(run):
    note = "x" * 100_000
    rows = [
        make_transaction(0, additional_data=f'{{"booking_notes": "{note}"}}'),
        make_transaction(1),
        make_transaction(2, source_type="json"),
    ]
    assert sum(
        measure_shuffles(
            run(JOBS["channel_points_rollup"], processed_txns=rows), "dataSize"
        )
    ) < len(note)


def test_double_credit_claims_shuffles_full_rows_only_for_shared_legs(run):
    rows = [make_transaction(day) for day in range(100)] * 2 + [
        make_transaction(0, transaction_ref="again")
    ]
    assert (
        measure_shuffles(run(JOBS["double_credit_claims"], processed_txns=rows))[0] <= 2
    )


@pytest.mark.parametrize("references", [1, 500])
def test_skewed_leg_is_excluded_from_shared_leg_detection(run, references):
    rows = [
        make_transaction(0, transaction_ref=str(n % references)) for n in range(500)
    ] + [make_transaction(1), make_transaction(2)]
    assert (
        measure_shuffles(run(JOBS["double_credit_claims"], processed_txns=rows))[-1]
        == 2
    )


def test_double_credit_claims_uses_one_shuffle_with_materialized_current_transactions(
    run, tmp_path
):
    run(
        JOBS["dedup_transactions"],
        processed_txns=[make_transaction(0), make_transaction(1)],
    ).write.parquet(f"{tmp_path}/current_txns.parquet")
    assert measure_shuffles(run(JOBS["double_credit_claims"])) == [2]


def test_latest_versions_uses_32_bit_hash_and_tolerates_collisions(spark):
    stored_df = spark.range(300_000).select(
        md5(F.hex("id")).alias("transaction_ref"), col("id").alias("loaded_at")
    )
    assert stored_df.select(F.hash("transaction_ref")).distinct().count() < 300_000
    latest_df = get_latest_versions(stored_df, ["transaction_ref", "loaded_at"])
    assert (
        "xxhash64" not in get_physical_plan(latest_df) and latest_df.count() == 300_000
    )


def test_heavy_hitter_sketches_are_merged_in_two_stages(spark, many_files_dir):
    assert (
        get_physical_plan(JOBS["approx_heavy_hitters"](spark, many_files_dir)).count(
            "Exchange"
        )
        == 2
    )


def test_reports_use_materialized_current_transactions_until_stale(run, tmp_path):
    run(
        JOBS["dedup_transactions"],
        processed_txns=[make_transaction(0), make_transaction(0)],
    ).write.parquet(f"{tmp_path}/current_txns.parquet")
    assert "SortAggregate" not in get_physical_plan(run(JOBS["route_feedback"]))
    assert collect_sorted_tuples(
        run(JOBS["route_feedback"], processed_txns=[make_transaction(1)]),
        "transactions",
    ) == [(2,)]
