"""Test code lengths against a reference PPM coder, and language predictions on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from milewright.llm.language_id import ContextTree, LanguageIdentifier
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tests.support import evaluate_columns, collect_sorted_tuples


def reference_code_length(counts_by_context, context, byte):
    """Return a byte's code length in bits using PPM method C with exclusions, one escape at a time."""
    bits, excluded = 0.0, set()
    for start in range(len(context) + 1):
        counts = counts_by_context[context[start:]]
        total = sum(
            count for symbol, count in counts.items() if symbol not in excluded
        ) + len(counts)
        if byte in counts:
            return bits - math.log2(counts[byte] / total)
        if counts:
            bits, excluded = bits - math.log2(len(counts) / total), excluded | set(
                counts
            )
    return bits + math.log2(256 - len(excluded))


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.train(documents(spark, make_edge_case_documents()))


def predict_languages(spark, identifier, texts):
    return [
        row["verdict"]
        for row in evaluate_columns(
            spark, texts, identifier.predict(col("text")).alias("verdict")
        )
    ]


def test_code_lengths_match_reference_and_probabilities_sum_to_one():
    text = prose(1, 400, "cc").encode()
    ngram_counts = Counter(text[start : start + 4] for start in range(len(text) - 3))
    counts_by_context = defaultdict(Counter)
    for ngram, count in ngram_counts.items():
        for start in range(4):
            counts_by_context[ngram[start:3]][ngram[3]] += count
    tree = ContextTree.grow(
        np.array([int.from_bytes(ngram, "big") for ngram in ngram_counts]),
        np.array([*ngram_counts.values()]),
        3,
    )
    for context in (text[:3], text[50:53], b"zau", b"zze", b"zzz"):
        bits = tree.code_lengths(int.from_bytes(context, "big") * 256 + np.arange(256))
        assert bits == pytest.approx(
            [
                reference_code_length(counts_by_context, context, byte)
                for byte in range(256)
            ]
        )
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_classifies_held_out_texts_regardless_of_case_and_non_letters(
    spark, identifier
):
    languages = ["aa", "bb", "cc"] * 20
    texts = [prose(700 + n, 5, language) for n, language in enumerate(languages)]
    predictions = predict_languages(
        spark,
        identifier,
        texts + [text.upper().replace(" ", "!! 42 ") for text in texts],
    )
    assert [prediction["lang_pred"] for prediction in predictions] == languages * 2
    assert all(0.9 < prediction["score"] <= 1 for prediction in predictions)


def test_prediction_uses_full_text_and_is_independent_of_adjacent_rows(
    spark, identifier
):
    short_text = prose(1, 9, "cc")
    phrase = prose(2, 60, "bb") + " "
    baseline = predict_languages(spark, identifier, [short_text, phrase * 100])
    mixed = predict_languages(
        spark, identifier, [prose(3, 2000) + phrase * 15_000, None, short_text]
    )
    assert mixed[0]["lang_pred"] == "bb" and mixed[0]["bits_per_byte"] == pytest.approx(
        baseline[1]["bits_per_byte"], 0.05
    )
    assert mixed[2] == pytest.approx(baseline[0])


def test_texts_without_letters_are_undetermined_and_unseen_scripts_are_rejected(
    spark, identifier
):
    undetermined = {"lang_pred": "und", "score": 0.0, "bits_per_byte": None}
    assert (
        predict_languages(spark, identifier, [None, "", " 12 !? 😀"])
        == [undetermined] * 3
    )
    rows = [
        (1, prose(1, 9)),
        (1, prose(1, 9)),
        (2, None),
        (3, "Совсем другое письмо"),
        (None, prose(4, 9, "bb")),
    ]
    docs = documents(spark, rows)
    assert identifier.keep(docs).columns == docs.columns
    assert collect_sorted_tuples(identifier.keep(docs), "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    assert collect_sorted_tuples(identifier.keep(docs, ["bb"]), "doc_id") == [(None,)]


def test_small_training_sample_covers_every_language(spark, identifier):
    small_model = LanguageIdentifier.train(
        documents(spark, make_edge_case_documents()[:30]), sample_bytes=3
    )
    assert list(small_model.trees) == ["aa", "bb", "cc"]
    assert len(small_model.trees["bb"].levels[-1].grams) < len(
        identifier.trees["bb"].levels[-1].grams
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = documents(spark, [(1, "words"), (2, "42")])
    empty_model = LanguageIdentifier.train(docs)
    assert predict_languages(spark, empty_model, ["words"])[0]["lang_pred"] == "und"
    assert collect_sorted_tuples(empty_model.keep(docs), "doc_id") == [(1,)]
