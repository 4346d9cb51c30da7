"""Test the sharded language model against a dictionary-based reference implementation of Katz backoff."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col

from milewright.llm.katz import KatzModel, compute_good_turing_discounts
from milewright.llm.ngram_blocks import Layout, find, pack, sum_by_key, unpack_block
from milewright.llm.vocabulary import END_TOKEN, WordFrequencies, Vocabulary
from tests.llm.corpora import documents, make_edge_case_documents, split_words
from tests.support import assert_same_rows, collect_rows


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for *context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[tuple(context[start:])][word] += 1
        self.tallies = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def grams(self, text):
        tokens = [" "] * (self.order - 1) + split_words(text) + [END_TOKEN]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def discount(self, context_length, count):
        n = [self.tallies[context_length, frequency] for frequency in range(7)]
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        ratio = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 0 < ratio < 1 else 1

    def seen(self, context):
        counts = self.followers[context]
        discounted = {
            word: count * self.discount(len(context), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def backoff(self, context):
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in self.seen(context)
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        if not context:
            return (1 - sum(self.seen(context).values())) / (
                len(self.seen(context)) + 1
            )
        return self.backoff(context) * self.probability(context[1:], word)

    def expected(self, doc_id, text):
        counts = self.followers[()]
        ngrams = self.grams(text)
        total = counts.total() + 0.1 * (len(counts) + 1)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in counts for ngram in ngrams),
            "base_score": sum(
                math.log10((counts[ngram[-1]] + 0.1) / total) for ngram in ngrams
            ),
            "score": sum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            ),
        }


def make_zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"w{int(rng.paretovariate(0.45))}" for _ in range(rng.randrange(200))
    )


TRAINING_DOCS = [(1000 + seed, make_zipf_text(seed)) for seed in range(80)] + [
    (1, None),
    (2, "x" * 50 + " of the" * 900),
]
# The word before "hub" determines the word after it, so some cells of its shard grid have no trigram.
TRAINING_DOCS.append((3, " ".join(f"a{n % 3} hub b{n % 3}" for n in range(1500))))
SCORING_DOCS = (
    TRAINING_DOCS[-10:]
    + [(2000 + seed, make_zipf_text(100 + seed)) for seed in range(10)]
    + make_edge_case_documents()
)


def train_and_score(spark, folder, training_rows, scoring_rows, order, **shard_options):
    vocabulary = Vocabulary.learn(documents(spark, training_rows), f"{folder}/words")
    training_df = vocabulary.encode(
        documents(spark, training_rows), f"{folder}/training"
    )
    KatzModel.train(training_df, vocabulary, f"{folder}/model", order, **shard_options)
    encoded_df = vocabulary.encode(
        documents(spark, scoring_rows), f"{folder}/scored", sent_words=20
    )
    reloaded_model = KatzModel(
        spark, Vocabulary(spark, f"{folder}/words"), f"{folder}/model"
    )
    scores_df = encoded_df.join(reloaded_model.score(encoded_df), "row").withColumn(
        "base", vocabulary.unigram_scores(col("tokens"))
    )
    return collect_rows(scores_df.select("doc_id", "base.*", "score"))


@pytest.mark.parametrize(
    "order, sizes",
    [
        (3, {"shard_tokens": 200, "parts": 2}),
        (2, {"shard_tokens": 700, "parts": 1}),
        (4, {}),
    ],
)
def test_scores_match_reference_regardless_of_sharding(spark, tmp_path, order, sizes):
    reference = ReferenceKatzModel([text for _, text in TRAINING_DOCS], order)
    expected = [reference.expected(*row[:2]) for row in SCORING_DOCS]
    assert_same_rows(
        train_and_score(spark, tmp_path, TRAINING_DOCS, SCORING_DOCS, order, **sizes),
        expected,
    )


def test_reference_model_applies_discounts_and_sums_to_one_per_context():
    reference = ReferenceKatzModel([text for _, text in TRAINING_DOCS], 3)
    assert all(reference.discount(context_length, 1) < 1 for context_length in range(3))
    words = [*reference.followers[()], *["unseen"] * (len(reference.followers[()]) + 1)]
    for context in [("of", "the"), ("w1", "unseen"), *list(reference.followers)[:40]]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    expected = [
        {"doc_id": 1, "n_tokens": 3, "n_known": 0, "base_score": 0.0, "score": 0.0}
    ]
    assert train_and_score(spark, tmp_path, [], [(1, "two words")], 3) == expected


def test_total_discount_equals_singleton_count():
    counts_of_counts = np.array([0, 1000, 300, 150, 90, 60, 42])
    assert (1 - compute_good_turing_discounts(counts_of_counts)) @ (
        np.arange(7) * counts_of_counts
    ) == pytest.approx(1000)


def test_skewed_context_is_spread_across_shards():
    layout = Layout.of(
        WordFrequencies(np.array([10**6, 1]), np.array([0, 2, 10**6 + 2])),
        3,
        shard_tokens=1000,
    )
    rare_ids = np.arange(2, 10**4)
    varying_last = np.stack([0 * rare_ids, 0 * rare_ids + 1, rare_ids])
    varying_middle = np.stack([0 * rare_ids, rare_ids, 0 * rare_ids])
    assert (
        len(set(layout.shards_of(varying_last))) > 30
        and len(set(layout.shards_of(varying_middle))) > 30
    )


def test_blocks_store_ids_of_any_width_losslessly():
    table = np.array([[2**40, 0, 2**40, 7], [2**39, 0, 2**39, 2**39], [5, 2**41, 5, 0]])
    distinct, counts = sum_by_key(table, np.ones(4, int))
    assert np.array_equal(unpack_block(pack(table)), table) and counts.tolist() == [
        1,
        1,
        2,
    ]
    assert find(distinct, np.hstack([table, [[7], [2**39], [1]]])).tolist() == [
        2,
        0,
        2,
        1,
        -1,
    ]
