"""Test rule-based PII spans against reference regexes, and model-predicted spans on injected PII.

All names, numbers and credentials in this module are synthetic.
"""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, size

from milewright.llm.pii import estimate_labeler_accuracies, detect_pii, redact_spans
from milewright.llm.pii_labelers import scan
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tests.support import collect_rows, collect_sorted_tuples

PII_CASES = [
    ("person", "Ask Dr. {} today", "Quill Varnish"),
    ("person", "we met {} there", "Maria Schneider"),
    ("address", "she lives at {} now", "12 Maple Street"),
    ("birth_date", "he was born on {} there", "03/04/1980"),
    ("national_id", "it reads {} here", "123-45-6789"),
    ("iban", "pay to {} soon", "GB82 WEST 1234 5698 7654 32"),
    ("account", "my account number is {} now", "0012345678"),
    ("local_phone", "please call {} soon", "(415) 555-0133"),
    ("spelled_email", "try {} instead", "jo [at] example [dot] org"),
    ("secret", 'set token = "{}" first', "04dbebab91ab85687d33eeaaf9ac699e"),
]
TEXT_FRAGMENTS = [
    *"a_@.-+ (0é😀",
    "b.c",
    "@d.e",
    "1.2",
    "255.",
    "0256.",
    "+49 30 1234",
    "4111111111111111",
]
NON_PII_TEXTS = [
    "released on 2020-01-02 as version 1.2.3",
    "see commit 04dbebab91ab85687d33eeaaf9ac699e",
    "order 123-45-6789 of 1234567890123456 parts",
    "from New York to the Miller Hotel",
    "in 1999 Things changed for 300.400.500.600 reasons",
]


def reference_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        weighted = [
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(value)[::-1])
        ]
        return sum(extract_digits(str(weighted))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_rule_based_spans_match_reference_regexes(fragments):
    assert scan("".join(fragments))[0] == reference_spans("".join(fragments))


@pytest.mark.parametrize("unit", ["a", "7", "7.", "a@", "Ab ", "a-", "+1 "])
def test_long_repetitive_text_is_fully_scanned(unit):
    text = unit * 50_000 + "; 1 x@y.zz"
    assert scan(text)[0][0] == ("email", len(text) - 6, len(text))


def test_detects_injected_pii_without_false_positives(spark):
    pii_texts = {
        500 + n: f"😀 {prose(n, 12)} {template.format(value)}."
        for n, (_, template, value) in enumerate(PII_CASES)
    }
    rows = [
        *pii_texts.items(),
        *enumerate(NON_PII_TEXTS, 600),
        *make_edge_case_documents(),
    ]
    detections = collect_rows(detect_pii(documents(spark, rows)))
    added_spans = [
        (row["doc_id"], *span.values()) for row in detections for span in row["added"]
    ]
    assert len(detections) == len(rows) and not any(
        row["certain"] for row in detections
    )
    assert [
        (kind, pii_texts.get(doc_id, "")[start:end])
        for doc_id, kind, start, end in sorted(added_spans)
    ] == [(kind, value) for kind, _, value in PII_CASES]


@pytest.mark.parametrize(
    "flood, lost",
    [(NON_PII_TEXTS[:2] + NON_PII_TEXTS[3:], None), (NON_PII_TEXTS, "national_id")],
)
def test_many_non_pii_candidates_downweight_only_the_contradicted_labeler(
    spark, flood, lost
):
    texts = [template.format(value) for _, template, value in PII_CASES]
    rows = [
        *enumerate(texts),
        *((100 + n, flood[n % len(flood)] + f" and {n:09d}") for n in range(5000)),
    ]
    detections_df = detect_pii(documents(spark, rows), max_examples=2000).where(
        size("added") > 0
    )
    assert collect_sorted_tuples(detections_df, "doc_id") == [
        (n,) for n, (kind, _, _) in enumerate(PII_CASES) if kind != lost
    ]


def test_estimates_labeler_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.9)
    estimated, _ = estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True), [0.8] * 4
    )
    assert estimated == pytest.approx(accuracies, abs=0.1) and all(
        np.diff(estimated) < 0
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark, [(1, "é 10.0.0.1@x.org or +49 30 1234567."), (2, None), (3, "plain")]
    )
    spans_df = docs.join(detect_pii(docs), "doc_id")
    redacted_df = spans_df.select(
        "doc_id", redact_spans(col("text"), concat("certain", "added")).alias("text")
    )
    assert collect_sorted_tuples(redacted_df) == [
        (1, "é [EMAIL] or [PHONE]."),
        (2, None),
        (3, "plain"),
    ]
