"""Test per-source word targets, exponentially tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from milewright.llm.mixing import Mix
from tests.llm.corpora import documents, make_edge_case_documents, split_words
from tests.support import collect_rows, collect_sorted_tuples


def group_by_source(mix):
    groups = defaultdict(list)
    for row in collect_rows(mix.decisions()):
        groups[row["source"]].append(row)
    return groups


def test_tilted_rates_meet_targets_within_half_a_document_after_rounding(
    spark, either_limits
):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, rng.choice("aaabbc"))
        for n in range(600)
    ]
    total_words = sum(len(text.split()) for _, text, _, _ in rows)
    mix = Mix.balance(
        documents(spark, rows), {"a": 1, "b": 2, "c": 1}, share=1.0, max_copies=3
    )
    for source, decisions in group_by_source(mix).items():
        target = total_words * {"a": 0.25, "b": 0.5, "c": 0.25}[source]
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in decisions
            if 0 < row["rate"] < 3
        ]
        assert decisions[0]["target"] == pytest.approx(
            target
        ) and tilts == pytest.approx([tilts[0]] * len(tilts))
        assert sum(row["rate"] * row["size"] for row in decisions) == pytest.approx(
            target, rel=1e-5
        )
        assert (
            abs(sum(row["taken"] for row in decisions) - target)
            <= max(row["size"] for row in decisions) / 2
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
            for row in decisions
        )


def test_shortfall_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Split 330 words by weights 5, 2, 1, 5: B and null are capped first, then a, and é gets the remainder.
    sizes = {"B": 10, "a": 80, "é": 120, None: 10}
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    mix = Mix.balance(documents(spark, rows), (5, 2, 1), share=1.5, max_copies=2)
    assert collect_sorted_tuples(mix.decisions(), "doc_id", "target") == [
        (0, 20),
        (1, 160),
        (2, 130),
        (3, 20),
    ]


def test_mixing_edge_case_rows_is_deterministic_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    mix, repartitioned_mix = (
        Mix.balance(docs.repartition(num_partitions), (5, 2, 1), 1.5, 2)
        for num_partitions in (1, 5)
    )
    decisions = collect_rows(mix.decisions())
    assert collect_sorted_tuples(mix.decisions()) == collect_sorted_tuples(
        repartitioned_mix.decisions()
    )
    assert Counter((row["doc_id"], row["size"]) for row in decisions) == Counter(
        (doc_id, len(split_words(text)))
        for doc_id, text, _, _ in make_edge_case_documents()
    )
    assert all(row["copies"] <= 2 * bool(row["size"]) for row in decisions)
    assert all(row["taken"] == row["copies"] * row["size"] for row in decisions)
    assert mix.documents().columns == docs.columns
    copies = Counter(row["doc_id"] for row in decisions for _ in range(row["copies"]))
    assert Counter(row["doc_id"] for row in collect_rows(mix.documents())) == copies


def test_source_without_weight_or_words_is_not_sampled(spark):
    docs = documents(
        spark,
        [(1, "a b", None, None), (2, "c", None, "unnamed"), (3, "", None, "blank")],
    )
    mix = Mix.balance(docs, {None: 1, "blank": 1}, share=9, max_copies=2)
    assert collect_sorted_tuples(mix.decisions(), "doc_id", "target", "taken") == [
        (1, 4, 4),
        (2, 0, 0),
        (3, 0, 0),
    ]
