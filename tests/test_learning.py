"""Evaluate models against simple baselines on held-out data and check for data leakage.

The agent comments and log lines in these tests are synthetic.
"""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from milewright.functions.grammar import STANDARD_GRAMMAR, Rule
from milewright.functions.text import attribute_bag
from milewright.jobs import JOBS
from milewright.plans import learning
from milewright.plans.learning.chances import CUTOFF_DATE
from milewright.plans.learning.forecast import FORECAST_START
from milewright.plans.parsing import split_log_records
from milewright.sources.outputs import OverwriteTable
from tests.support import (
    LOW_THRESHOLD_SETTINGS,
    assert_same_rows,
    configured,
    evaluate_columns,
    collect_rows,
    get_sample_dir,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)

YEAR_END = date(2024, 12, 31)


@pytest.fixture(scope="module")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="module")
def stored(large_dir):
    return read_table_rows(large_dir, "processed_txns")


@pytest.fixture(scope="module")
def flights(stored):
    return [row for row in stored if row["customer_id"] and row["transaction_date"]]


def is_held_out(row: dict) -> bool:
    return (row["customer_id"] or "").endswith(("0", "1"))


def is_future(row: dict) -> bool:
    return (row["transaction_date"] or date.min) >= CUTOFF_DATE


def is_held_out_outcome(row: dict) -> bool:
    return is_held_out(row) and is_future(row)


def is_to_be_forecast(row: dict) -> bool:
    return row["loaded_at"].date() >= FORECAST_START


@pytest.mark.parametrize(
    "job, outcome, chance",
    [
        (learning.member_lapse_risk, "lapsed", "risk"),
        (learning.promo_propensity, "responded", "propensity"),
    ],
)
def test_classifiers_beat_base_rate_and_report_brier_score(
    spark, large_dir, tmp_path, job, outcome, chance
):
    members = collect_rows(job(spark, large_dir, str(tmp_path)))
    held_out = [row for row in members if is_held_out(row)]
    base_rate = fmean(row[outcome] for row in members if not is_held_out(row))
    model_error = fmean((row[chance] - row[outcome]) ** 2 for row in held_out)
    baseline_error = fmean((base_rate - row[outcome]) ** 2 for row in held_out)
    assert model_error <= 0.92 * baseline_error
    reported_metrics = (
        OverwriteTable(spark, str(tmp_path / "evaluation")).read().first()
    )
    assert reported_metrics == pytest.approx(
        (len(held_out), model_error, baseline_error)
    )


def test_label_window_is_exactly_six_months(spark, tmp_path):
    promo_fields = {"additional_data": '{"promo_details": {"code_used": "A"}}'}
    future_dates = {"10": CUTOFF_DATE, "12": YEAR_END, "13": YEAR_END + timedelta(1)}
    member_dates = [
        *future_dates.items(),
        *[(member, CUTOFF_DATE - timedelta(1)) for member in (*future_dates, "10")],
        ("14", CUTOFF_DATE),
    ]
    rows = [
        {"customer_id": member, "transaction_date": day, **promo_fields}
        for member, day in member_dates
    ]
    tables_dir = write_tables(tmp_path, processed_txns=rows)
    risks = collect_sorted_tuples(
        learning.member_lapse_risk(spark, tables_dir).drop("risk")
    )
    assert risks == [("10", True, False), ("12", False, False), ("13", False, True)]
    responses = collect_sorted_tuples(
        learning.promo_propensity(spark, tables_dir).drop("propensity")
    )
    assert responses == [
        ("10", 2, True, True),
        ("12", 1, False, True),
        ("13", 1, False, False),
    ]


def test_estimated_points_beat_the_overall_median(spark, large_dir, stored):
    median_points = median(
        row["earned_points"]
        for row in stored
        if row["earned_points"] is not None and not is_held_out(row)
    )
    estimates = learning.estimate_missing_points(spark, large_dir).collect()
    held_out = [row for row in estimates if row.role == "held_out"]
    assert len(estimates) == sum(
        row["earned_points"] is None or is_held_out(row) for row in stored
    )
    model_error = median(
        abs(row.estimated_points - row.earned_points) for row in held_out
    )
    assert model_error <= 0.7 * median(
        abs(median_points - row.earned_points) for row in held_out
    )


def test_forecast_is_comparable_to_seasonal_naive_baseline(spark, large_dir, stored):
    rows_with_channel = [row for row in stored if row["channel"] is not None]
    daily_counts = Counter(
        (row["channel"].strip(" ").lower(), row["loaded_at"].date())
        for row in rows_with_channel
    )
    forecast = learning.daily_volume_forecast(spark, large_dir).collect()
    assert len(forecast) == 28 * len(
        {channel for channel, day in daily_counts if day < FORECAST_START}
    )
    model_error = baseline_error = 0
    for channel, day, actual, predicted in forecast:
        assert actual == daily_counts[channel, day]
        model_error += abs(predicted - actual)
        baseline_error += abs(
            daily_counts[
                channel, FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)
            ]
            - actual
        )
    assert model_error <= 1.1 * baseline_error


def test_recommendations_are_unvisited_and_comparable_to_popularity_baseline(
    spark, large_dir, flights
):
    visited = defaultdict(set)
    future_visits = defaultdict(set)
    recommended = defaultdict(list)
    for row in flights:
        if row["arrival"] is not None and row["transaction_date"] <= YEAR_END:
            (future_visits if is_future(row) else visited)[row["customer_id"]].add(
                row["arrival"].upper()
            )
    for row in (
        learning.destination_recommendations(spark, large_dir)
        .orderBy(desc("score"), "choice_no")
        .collect()
    ):
        recommended[row.customer_id].append(row.airport)
        assert row.choice_no == len(recommended[row.customer_id])
    assert {
        member: len(set(recommended[member]) - visited[member])
        for member in recommended
    } == dict.fromkeys(visited, 5)

    visitor_counts = Counter(
        airport for airports in visited.values() for airport in airports
    )
    popular = sorted(
        visitor_counts, key=lambda airport: (-visitor_counts[airport], airport)
    )
    model_hits = sum(
        not future_visits[member].isdisjoint(recommended[member]) for member in visited
    )
    baseline_hits = sum(
        not future_visits[member].isdisjoint(
            [a for a in popular if a not in visited[member]][:5]
        )
        for member in visited
    )
    assert model_hits >= 0.95 * baseline_hits


def test_segments_have_lower_inertia_than_activity_quintiles(spark, large_dir, flights):
    members = (
        learning.member_segments(spark, large_dir)
        .orderBy("active_days", "customer_id")
        .collect()
    )
    member_dates = {
        (row["customer_id"], row["transaction_date"])
        for row in flights
        if row["transaction_date"] <= YEAR_END
    }
    assert {row.customer_id: row.active_days for row in members} == Counter(
        member for member, _ in member_dates
    )

    log_features = np.log1p(
        [(row.active_days, row.points, row.recency_days) for row in members]
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    segments = np.array([row.segment for row in members])
    assert set(segments) == set(range(5))
    clusters = [scaled_features[segments == segment] for segment in range(5)]
    distances = np.array(
        [
            ((scaled_features - cluster.mean(axis=0)) ** 2).sum(axis=1)
            for cluster in clusters
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95

    def compute_inertia(groups) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert compute_inertia(clusters) <= 0.85 * compute_inertia(
        np.array_split(scaled_features, 5)
    )


# For each model: its prediction columns, a predicate for rows it must not train on, and overrides for those rows.
LEAKAGE_CASES = {
    "member_lapse_risk": (
        ["customer_id", "risk"],
        is_held_out_outcome,
        {"customer_id": ""},
    ),
    "promo_propensity": (
        ["customer_id", "propensity"],
        is_held_out_outcome,
        {"customer_id": ""},
    ),
    "estimate_missing_points": (
        ["customer_id", "estimated_points"],
        is_held_out,
        {"earned_points": 1},
    ),
    "destination_recommendations": (
        ["customer_id", "airport", "score"],
        is_future,
        {"arrival": "NEW"},
    ),
    "daily_volume_forecast": (
        ["channel", "forecast_rows"],
        is_to_be_forecast,
        {"channel": "new"},
    ),
}


@pytest.mark.parametrize("name", LEAKAGE_CASES)
def test_edge_case_predictions_are_finite_and_independent_of_held_out_data(
    spark, odd_dir, tmp_path, name
):
    columns, is_excluded, overrides = LEAKAGE_CASES[name]
    rows = read_table_rows(odd_dir, "processed_txns")
    altered_dir = write_tables(
        tmp_path,
        processed_txns=[row | overrides if is_excluded(row) else row for row in rows],
    )
    predictions = collect_rows(JOBS[name](spark, odd_dir).select(*columns))
    assert (
        any(map(is_excluded, rows))
        and predictions
        and all(math.isfinite(row[columns[-1]]) for row in predictions)
    )
    assert_same_rows(
        collect_rows(JOBS[name](spark, altered_dir).select(*columns)), predictions
    )


@pytest.mark.parametrize(
    "name", ["member_segments", "member_lapse_risk", "estimate_missing_points"]
)
def test_models_handle_single_row_input(spark, tmp_path, name):
    row = {
        "customer_id": "5",
        "transaction_date": date(2024, 1, 1),
        "additional_data": '{"agent_comment": "delay"}',
    }
    (result,) = JOBS[name](
        spark, write_tables(tmp_path, processed_txns=[row])
    ).collect()
    assert result[-1] is not None


def test_join_and_matrix_recommendations_match(spark):
    matrix_rows = collect_rows(
        learning.destination_recommendations(spark, get_sample_dir("sf0.001"))
    )
    with configured(spark, LOW_THRESHOLD_SETTINGS):
        assert_same_rows(
            collect_rows(
                learning.destination_recommendations(spark, get_sample_dir("sf0.001"))
            ),
            matrix_rows,
        )


def test_proposed_rules_parse_their_training_lines(spark, tmp_path):
    logs = [
        f"Customer ID: {n}\r\nGate Change: {'ABCD'[n % 4]}{n}\r\nOffset {n} kg (est.)\r\n"
        for n in range(30)
    ]
    tables_dir = write_tables(
        tmp_path, text_files=[{"content": log} for log in [*logs, None, "seen once"]]
    )
    templates = (
        learning.learn_log_templates(spark, tables_dir).orderBy("template").collect()
    )
    assert [(row.template, row.line_count, row.proposed_key) for row in templates] == [
        ("Customer ID : <*>", 30, None),
        ("Gate Change : <*>", 30, "gate_change"),
        ("Offset <*> kg (est.)", 30, "offset"),
    ]
    proposed_rules = {
        row.proposed_key: Rule(row.proposed_pattern)
        for row in templates
        if row.proposed_key
    }
    attributes_col = attribute_bag(
        col("text"), STANDARD_GRAMMAR.extended(attributes=proposed_rules)
    ).alias("bag")
    assert evaluate_columns(spark, logs[5:6], attributes_col) == [
        {"bag": '{"gate_change":"B5","offset":"5"}'}
    ]


def test_proposed_rules_preserve_existing_attribute_values(spark):
    tables_dir = get_sample_dir("sf0.01")
    proposals = (
        learning.learn_log_templates(spark, tables_dir)
        .where("proposed_key is not null")
        .collect()
    )
    proposed_rules = {
        row.proposed_key: Rule(row.proposed_pattern) for row in proposals
    } | {"lounge_access": Rule("(.)")}
    grammars = (STANDARD_GRAMMAR, STANDARD_GRAMMAR.extended(attributes=proposed_rules))
    attributes_df = split_log_records(spark, tables_dir).select(
        *[attribute_bag(col("record"), grammar) for grammar in grammars]
    )
    pairs = [
        (json.loads(before), json.loads(after))
        for before, after in attributes_df.collect()
    ]
    assert proposed_rules.keys() & STANDARD_GRAMMAR.attributes.keys()
    assert all(before.items() <= after.items() for before, after in pairs)
