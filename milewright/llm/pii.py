"""Detect personally identifiable information (PII) with weak supervision (Ratner et al., 2016).

Email addresses, IP addresses, card numbers and international phone numbers are detected by format alone. For names,
addresses, secrets and other ambiguous kinds, pattern, gazetteer and context labelers vote on candidate spans.
Expectation-maximisation (EM) estimates each labeler's accuracy from their agreement over the whole corpus, which turns
the votes into soft labels. A logistic classifier is trained on these labels using the votes, the span's shape and its
context words, so it can also use evidence that no labeler covers.
"""

import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, inline
from pyspark.sql.pandas.types import from_arrow_type

from milewright.llm.documents import hash_to_uniform, text_or_empty
from milewright.llm.pii_labelers import NUM_FEATURES, LABELERS, Span, scan
from milewright.sources.scratch import materialize

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {**_SPAN_FIELDS, "votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
    )
)
_FINDINGS_TYPE = pa.struct({"certain": _SPANS_TYPE, "candidates": _CANDIDATES_TYPE})
_VOTE_PATTERN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "n": pa.int64(),
        "label": pa.float64(),
    }
)

# Prior accuracies get this many pseudo-votes plus this fraction of the observed votes, so they matter at any scale.
_PRIOR_VOTES, _PRIOR_SHARE = 10, 0.25
_EM_STEPS = 200
# Prior odds that a candidate is PII when every labeler abstains.
_PRIOR_ODDS = 1 / 3
_DESCENT_STEPS = 150
_STEP_SIZE = 0.3
_PENALTY = 0.02


def detect_pii(docs: DataFrame, max_examples: int = 100_000) -> DataFrame:
    """Return ``doc_id``, the rule-based ``certain`` spans and the classifier's ``added`` spans for every row.

    The classifier is trained on ``docs``, including duplicate rows. Both span columns are arrays of ``kind``, ``start``
    and ``end`` structs, and are empty for null text.
    """
    findings = materialize(
        docs.select("doc_id", scan_for_pii(text_or_empty()).alias("found")).select(
            "doc_id", "found.*"
        )
    )
    classifier = SpanClassifier.train(
        findings.select("doc_id", inline("candidates")), max_examples
    )
    return findings.select(
        "doc_id", "certain", classifier.accepted(col("candidates")).alias("added")
    )


def scan_for_pii(text: Column) -> Column:
    """Return a struct of the text's rule-based ``certain`` spans and its ``candidates`` with votes and features."""

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text.as_py() or "") for text in texts], _FINDINGS_TYPE)

    return scan_udf(text)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span, or run of overlapping spans, with a ``[KIND]`` placeholder. Null text stays null."""

    def redact(text: str, spans: list[dict]) -> str:
        parts, offset = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= offset:
                parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
            offset = max(offset, span["end"])
        return "".join([*parts, text[offset:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [redact(text, spans) if text and spans else text for text, spans in pairs],
            pa.string(),
        )

    return redact_udf(text, spans)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic classifier for candidate PII spans. Create one with ``SpanClassifier.train``.

    ``reliabilities`` holds the estimated accuracies by PII kind and labeler, and ``weights`` the model coefficients.
    """

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: np.ndarray

    @classmethod
    def train(cls, candidates: DataFrame, max_examples: int) -> "SpanClassifier":
        """Train on a materialized DataFrame of candidates with their ``doc_id``.

        Labeler accuracies are estimated from candidate counts grouped by kind and vote pattern, a few hundred groups
        at most. The classifier is fitted on at most ``max_examples`` candidates, sampled evenly across the patterns.
        Patterns are weighted equally, so a rare one is learned as well in a large corpus as in a small one.
        """
        patterns = sorted(candidates.groupBy("kind", "votes").count().collect())
        reliabilities, label_rows = {}, []
        for kind in dict.fromkeys(kind for kind, _, _ in patterns):
            _, votes, counts = zip(
                *(pattern for pattern in patterns if pattern.kind == kind)
            )
            accuracies, labels = estimate_labeler_accuracies(
                np.array(votes), np.array(counts), list(LABELERS.values())
            )
            reliabilities[kind] = dict(zip(LABELERS, accuracies.tolist()))
            label_rows += zip([kind] * len(votes), votes, counts, labels.tolist())

        labels = candidates.sparkSession.createDataFrame(
            pa.Table.from_struct_array(pa.array(label_rows, _VOTE_PATTERN_TYPE))
        )
        # A uniform value times the pattern's count approximates the example's rank in a random order of that pattern.
        sample_rank = hash_to_uniform(0, "doc_id", "start", "features") * col("n")
        ranked = candidates.join(broadcast(labels), ["kind", "votes"]).withColumn(
            "place", sample_rank
        )
        sampled = ranked.where(
            col("place") <= max_examples / max(1, len(patterns))
        ).orderBy("place")
        examples = (
            sampled.select("kind", "votes", "features", "label")
            .limit(max_examples)
            .collect()
        )
        feature_indices = [
            _get_feature_indices(kind, votes, features)
            for kind, votes, features, _ in examples
        ]
        pattern_counts = Counter((example.kind, *example.votes) for example in examples)
        sample_weights = np.array(
            [1 / pattern_counts[(example.kind, *example.votes)] for example in examples]
        )
        return cls(
            reliabilities,
            _fit_logistic(
                feature_indices,
                np.array([example.label for example in examples]),
                sample_weights,
            ),
        )

    def accepted(self, candidates: Column) -> Column:
        """Return the candidates with a PII probability above 0.5, sorted by kind and start.

        When candidates overlap, the highest-scoring one is kept.
        """
        weights = self.weights

        def select_spans(candidates: list[dict]) -> list[Span]:
            logits = [
                weights[
                    _get_feature_indices(span["kind"], span["votes"], span["features"])
                ].sum()
                for span in candidates
            ]
            selected, covered = [], set()
            for logit, span in sorted(
                zip(logits, candidates), key=lambda pair: -pair[0]
            ):
                if logit > 0 and covered.isdisjoint(
                    positions := range(span["start"], span["end"])
                ):
                    selected.append(Span(span["kind"], span["start"], span["end"]))
                    covered.update(positions)
            return sorted(selected)

        @arrow_udf(from_arrow_type(_SPANS_TYPE))
        def classify_udf(candidate_lists: pa.Array) -> pa.Array:
            return pa.array(
                [select_spans(candidates.as_py()) for candidates in candidate_lists],
                _SPANS_TYPE,
            )

        return classify_udf(candidates)


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior_accuracies: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's PII probability with EM.

    Labelers are assumed to make independent errors and to be no worse than chance. Accuracy is measured by agreement
    between labelers, so patterns with a single vote do not contribute to it.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.array(prior_accuracies)
    total_votes = counts @ np.abs(votes)
    prior_votes = _PRIOR_VOTES + _PRIOR_SHARE * total_votes
    for _ in range(_EM_STEPS):
        posteriors = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        accuracies = np.maximum(
            (correct_votes + prior_votes * prior_accuracies)
            / (total_votes + prior_votes),
            0.5,
        )
    return accuracies, _sigmoid(
        np.log(_PRIOR_ODDS) + votes @ np.log(accuracies / (1 - accuracies))
    )


def _get_feature_indices(kind: str, votes: list[int], features: list[int]) -> list[int]:
    """Return a candidate's feature indices, plus one per vote or abstention hashed into a separate index range."""
    vote_features = (
        f"{kind} {labeler} {vote}" for labeler, vote in zip(LABELERS, votes)
    )
    return [
        *features,
        *(
            NUM_FEATURES + zlib.crc32(feature.encode()) % NUM_FEATURES
            for feature in vote_features
        ),
    ]


def _fit_logistic(
    examples: list[list[int]], labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels with full-batch AdaGrad, using weighted cross-entropy and an L2 penalty."""
    weights = np.zeros(2 * NUM_FEATURES)
    squared_gradient_sum = np.full(2 * NUM_FEATURES, 1e-8)
    if not examples:
        return weights
    feature_indices = np.concatenate(examples)
    row_indices = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    for _ in range(_DESCENT_STEPS):
        errors = sample_weights * (
            _sigmoid(np.bincount(row_indices, weights[feature_indices])) - labels
        )
        gradient = (
            np.bincount(feature_indices, errors[row_indices], len(weights))
            + _PENALTY * weights
        )
        squared_gradient_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
