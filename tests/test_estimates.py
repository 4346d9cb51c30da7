"""Tests that sketches stay within their error bounds and that samples are unbiased and reproducible."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from milewright.plans import parsing, quality, sketches
from milewright.plans.quality.fields import sample_records_for_review
from milewright.plans.sketches.estimates import find_heavy_hitters
from milewright.schema import FIELDS
from tests.support import (
    collect_rows,
    get_sample_dir,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(params=["odd", "sf0.01"])
def tables_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir(request.param)


def test_active_member_estimates_are_within_five_percent(spark, tables_dir):
    groups = defaultdict(list)
    for row in read_table_rows(tables_dir, "processed_txns"):
        if row["customer_id"] and (day := row["transaction_date"]):
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                groups[
                    row["channel"] and row["channel"].strip(" ").lower(), period
                ].append(row["customer_id"])
    for channel, period, row_count, estimate in sketches.approx_active_members(
        spark, tables_dir
    ).collect():
        members = groups.pop((channel, period))
        assert (row_count, estimate) == (
            len(members),
            pytest.approx(len(set(members)), rel=0.05, abs=2),
        )
    assert not groups


def test_quantile_rank_error_is_within_one_percent(spark, tables_dir):
    points_by_route = defaultdict(list)
    for row in read_table_rows(tables_dir, "processed_txns"):
        if None not in (row["departure"], row["arrival"], row["earned_points"]):
            points_by_route[row["departure"].upper(), row["arrival"].upper()].append(
                row["earned_points"]
            )
    for departure, arrival, size, *estimates in sketches.approx_points_quantiles(
        spark, tables_dir
    ).collect():
        points = sorted(points_by_route.pop((departure, arrival)))
        assert size == len(points)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in points[
                    max(0, math.floor((quantile - 0.01) * size) - 1) : math.ceil(
                        (quantile + 0.01) * size
                    )
                ]
            )
    assert not points_by_route


def test_finds_all_heavy_hitters_within_error_bounds(spark, tables_dir):
    rows = read_table_rows(tables_dir, "processed_txns")
    counts = Counter(
        ("member", row["customer_id"]) for row in rows if row["customer_id"]
    )
    counts.update(
        ("flight", row["flight_no"].upper()) for row in rows if row["flight_no"]
    )
    routes = [(row["departure"], row["arrival"]) for row in rows]
    counts.update(
        ("route", "-".join(route).upper()) for route in routes if None not in route
    )
    estimates = {
        (kind, item): count
        for kind, item, count in sketches.approx_heavy_hitters(
            spark, tables_dir
        ).collect()
    }
    assert estimates.keys() >= {
        item for item, count in counts.items() if count > 0.005 * len(rows)
    }
    for item, estimate in estimates.items():
        assert counts[item] >= 0.004 * len(rows) and abs(
            estimate - counts[item]
        ) <= 0.001 * len(rows)


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    member = (
        when(bucket < 51, "heavy")
        .when(bucket < 90, "light")
        .otherwise(col("id").cast("string"))
    )
    null_columns = dict.fromkeys(
        ["flight_no", "departure", "arrival"], lit(None).cast("string")
    )
    transactions_df = spark.range(400_000).withColumns(
        {"customer_id": member, **null_columns}
    )
    assert collect_sorted_tuples(find_heavy_hitters(transactions_df)) == [
        ("member", "heavy", pytest.approx(2040, abs=400))
    ]


def test_approx_known_refs_has_no_false_negatives(spark, tables_dir):
    stored_refs = {
        row["transaction_ref"] for row in read_table_rows(tables_dir, "processed_txns")
    }
    incoming_counts = Counter(
        row.transaction_ref
        for row in parsing.unified_backfill(spark, tables_dir).collect()
    )
    del incoming_counts[None]
    results = sketches.approx_known_refs(spark, tables_dir).collect()
    flagged_refs = {row.transaction_ref for row in results if row.maybe_stored}
    assert sorted(row[:2] for row in results) == sorted(incoming_counts.items())
    assert flagged_refs >= stored_refs & incoming_counts.keys() != set()
    assert (
        len(flagged_refs - stored_refs)
        <= 0.02 * len(incoming_counts.keys() - stored_refs) + 5
    )


def test_review_sample_has_up_to_twenty_records_per_stratum(spark, tables_dir):
    body_by_id = {
        row["record_id"]: row["body"]
        for row in read_table_rows(tables_dir, "text_records")
    }
    parsed_rows = collect_rows(parsing.parse_text_records(spark, tables_dir))
    stratum_by_id = {
        row["record_id"]: ",".join(name for name in FIELDS if row[name] is None)
        for row in parsed_rows
    }
    stratum_sizes = sorted(Counter(stratum_by_id.values()).items())
    sample = collect_sorted_tuples(quality.parse_review_sample(spark, tables_dir))
    assert [row[:3] for row in sample] == [
        (stratum, n + 1, size)
        for stratum, size in stratum_sizes
        for n in range(min(size, 20))
    ]
    assert all(
        (stratum_by_id.pop(record_id), body_by_id[record_id]) == (stratum, body)
        for stratum, _, _, record_id, body in sample
    )


def test_review_sample_depends_on_seed_not_row_order(spark):
    records_df = spark.range(4000).select(
        col("id").alias("record_id"), lit("junk").alias("body")
    )
    sampled_ids = collect_sorted_tuples(
        sample_records_for_review(records_df, 400), "record_id"
    )
    assert sampled_ids == collect_sorted_tuples(
        sample_records_for_review(records_df.repartition(3), 400), "record_id"
    )
    assert sampled_ids != collect_sorted_tuples(
        sample_records_for_review(records_df, 400, seed=1), "record_id"
    )
    assert list(
        Counter(record_id // 1000 for (record_id,) in sampled_ids).values()
    ) == pytest.approx([100] * 4, abs=30)
