"""Test span deduplication against a sequential pass over the corpus."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from milewright.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tests.support import collect_sorted_tuples


def test_deduplication_matches_sequential_reference(spark, either_limits):
    rng = random.Random(2)
    corpus = [
        [f"Sentence {rng.randrange(7)}." for _ in range(rng.randrange(14))]
        for _ in range(60)
    ]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(corpus):
        removed = set()
        for start in range(len(sentences) - 2):
            if (span := tuple(sentences[start : start + 3])) in seen:
                removed.update(range(start, start + 3))
            seen.add(span)
        expected.append(
            (
                doc_id,
                " ".join(
                    sentence for i, sentence in enumerate(sentences) if i not in removed
                ),
                len(removed),
            )
        )
    docs = documents(
        spark,
        [(doc_id, " ".join(sentences)) for doc_id, sentences in enumerate(corpus)],
    )
    deduped_df = remove_repeated_spans(docs, SpanRule(sentences=3, words=1))
    assert (
        collect_sorted_tuples(deduped_df, "doc_id", "text", "removed_sentences")
        == expected
    )


def test_deduplication_ignores_case_and_whitespace_and_keeps_short_spans(spark):
    passage = prose(1, 54)
    variant = passage.upper().replace(" ", "  ")
    rows = [
        (1, f"Yes. No. Maybe. {passage}"),
        (2, f"Own start. {variant}\nOwn end. "),
        (3, "Yes. No. Maybe. So."),
    ]
    actual = collect_sorted_tuples(remove_repeated_spans(documents(spark, rows)))
    assert actual == [
        (*rows[0], 0, 0),
        (2, "Own start.\nOwn end. ", 9, len(variant) + 1),
        (*rows[2], 0, 0),
    ]


def test_long_sentence_is_deduplicated_by_clause(spark):
    clauses = prose(1, 54).replace(".", ",")
    deduped_df = remove_repeated_spans(
        documents(
            spark, [(1, f"Here {clauses} and so on."), (2, f"There {clauses} too.")]
        )
    )
    assert collect_sorted_tuples(
        deduped_df.where("removed_chars > 0"), "doc_id", "text"
    ) == [(2, f"There {prose(1, 6)[:-1]}, too.")]


def test_unpunctuated_passage_is_removed_from_all_later_documents(spark):
    def make_unpunctuated_text(seed, num_words):
        return prose(seed, num_words).replace(".", "")

    rows = [
        (
            n,
            f"{make_unpunctuated_text(n, n)} {make_unpunctuated_text(100, 51)} {make_unpunctuated_text(200 + n, 30)}",
        )
        for n in range(30)
    ] + [(99, make_unpunctuated_text(99, 3000))]
    deduped_df = remove_repeated_spans(documents(spark, rows))
    assert collect_sorted_tuples(deduped_df.where("removed_chars > 0"), "doc_id") == [
        (n,) for n in range(1, 30)
    ]


@pytest.mark.parametrize("words_per_mark", [1, 5, 20, 60, 10**6])
@pytest.mark.parametrize("vocabulary", [2, 1000])
def test_fifty_word_duplicates_share_a_span_regardless_of_context(
    words_per_mark, vocabulary
):
    rng, rule = random.Random(0), SpanRule()

    def make_text(num_words):
        separators = rng.choices(
            [" ", ". ", ", ", "\n"], [3 * words_per_mark, 1, 1, 1], k=num_words
        )
        return "".join(
            f"w{rng.randrange(vocabulary)}{separator}" for separator in separators
        )

    def hash_spans_in_context(passage):
        text = make_text(rng.randrange(30)) + passage + make_text(rng.randrange(30))
        return {span_hash for span_hash, _ in rule.spans(rule.split(text))}

    assert rule.certain_words == 50
    for passage in (make_text(50) for _ in range(300)):
        assert hash_spans_in_context(passage) & hash_spans_in_context(passage.upper())


def test_removes_rewrapped_duplicates_and_treats_unpunctuated_lines_as_sentences(spark):
    def wrap_text(text, line_break):
        return "".join(
            word + (line_break if n % 10 == 4 else " ")
            for n, word in enumerate(text.split())
        ).strip()

    first, second = (
        " ".join(f"{letter}{n}" + "." * (n % 10 == 9) for n in range(60))
        for letter in "ab"
    )
    lines = prose(1, 18).replace(". ", "\n").rstrip(".")
    originals = [(1, first), (2, wrap_text(second, "\n")), (3, f"Top\n{lines}\nBottom")]
    duplicates = [
        (4, wrap_text(first, "\n")),
        (5, wrap_text(first, "\r\n\r\n")),
        (6, second),
        (7, f"Head\n{lines}\nFoot"),
    ]
    deduped_df = remove_repeated_spans(documents(spark, originals + duplicates))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        *originals,
        (4, ""),
        (5, ""),
        (6, ""),
        (7, "Head\nFoot"),
    ]


@pytest.mark.parametrize("words_per_mark", [1, 5, 20, 10**6])
def test_fifty_word_duplicates_share_a_span_regardless_of_line_wrapping(words_per_mark):
    rng, rule = random.Random(0), SpanRule()

    def make_words(count):
        punctuation = rng.choices(["", ".", ","], [2 * words_per_mark, 1, 1], k=count)
        return [f"w{rng.randrange(1000)}{mark}" for mark in punctuation]

    def hash_spans_in_context(passage):
        words = make_words(rng.randrange(30)) + passage + make_words(rng.randrange(30))
        text = "".join(
            word + rng.choices([" ", "\n", "\n\n"], [20, 3, 1])[0] for word in words
        )
        segments, spans = rule.read(text)
        assert "".join(segments) == text
        return {span_hash for span_hash, _ in spans}

    for passage in (make_words(50) for _ in range(300)):
        assert hash_spans_in_context(passage) & hash_spans_in_context(passage)


def test_trailing_short_sentences_are_removed_with_duplicate_passage(spark):
    passage = f"{prose(1, 18)} Yes. No. Maybe."
    deduped_df = remove_repeated_spans(
        documents(spark, [(1, f"{passage} One end."), (2, f"{passage} Another end.")])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, f"{passage} One end."),
        (2, "Another end."),
    ]


def test_edge_case_texts_are_unchanged_except_for_later_duplicates(spark):
    rows = [row for row in make_edge_case_documents() if row[0] != 204]
    duplicate_text = prose(99, 40)
    expected = [
        (doc_id, "" if text == duplicate_text and doc_id != 100 else text)
        for doc_id, text, _, _ in rows
    ]
    assert Counter(
        collect_sorted_tuples(
            remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
        )
    ) == Counter(expected)


def test_splits_sentences_at_terminal_punctuation_and_line_breaks():
    sentences = [' \n"Is 3.5 much?" ', "No!  ", "A line\n\n", "你好。", "End"]
    assert SpanRule().split("".join(sentences)) == sentences


@given(st.text('.!? \n"a。'))
def test_sentence_splitting_is_lossless(text):
    assert (
        "".join(SpanRule().split(text))
        == "".join(SpanRule(sentence_words=2).split(text))
        == text
    )
