"""Test the containment search against a brute-force comparison of documents and benchmark items."""

import re

from milewright.llm.decontamination import (
    find_benchmark_matches,
    score_contamination,
    decontaminate,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

ITEMS = [
    (n, prose(900 + n, num_words))
    for n, num_words in enumerate((5, 9, 14, 24, 37, 70, 200))
]
EDGE_CASE_ITEMS = [
    *ITEMS,
    ITEMS[2],
    (None, ITEMS[3][1]),
    (20, None),
    (21, "?!"),
    (22, "One"),
]


def shingles(text, length=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + length])
        for start in range(max(1, len(words) - length + 1))
    } - {()}


def make_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def test_finds_exactly_the_pairs_at_or_above_threshold(spark, either_limits):
    drop_counts = (0, 1, 2, 3, 4, 5, 7, 13, 14, 39, 40)
    truncated_texts = [
        " ".join(text.split()[: -drop_count or None])
        for _, text in ITEMS
        for drop_count in drop_counts
    ]
    rows = make_edge_case_documents() + [
        (500 + n, f"{prose(n, 300)} {excerpt} {excerpt} tail")
        for n, excerpt in enumerate(truncated_texts)
    ]
    rows += [(None, ITEMS[4][1]), (1, prose(5, 20_000) + " " + ITEMS[2][1]), rows[-11]]
    shingled_docs = [
        (
            row[0],
            {shingle for length in range(1, 6) for shingle in shingles(row[1], length)},
        )
        for row in rows
    ]
    expected = {
        (doc_id, item_id, len(doc_shingles & shingles(text)), len(shingles(text)))
        for item_id, text in EDGE_CASE_ITEMS
        for doc_id, doc_shingles in shingled_docs
        if shingles(text)
        and 5 * len(doc_shingles & shingles(text)) >= 4 * len(shingles(text))
    }
    pairs = find_benchmark_matches(
        documents(spark, rows), make_benchmark_df(spark, EDGE_CASE_ITEMS)
    )
    actual = collect_sorted_tuples(
        pairs, "doc_id", "item_id", "shared_shingles", "item_shingles"
    )
    assert set(actual) == expected and len(actual) == len(expected)
    assert any(5 * shared == 4 * size for _, _, shared, size in actual)


def test_ignores_case_and_punctuation_and_preserves_clean_rows(spark):
    reformatted_item = ITEMS[3][1].upper().replace(" ", ",\n")
    rows = [
        (1, f"Start: {reformatted_item}"),
        *[(2, prose(2, 99))] * 2,
        (3, None),
        (None, "one more"),
        (None, "none more"),
    ]
    docs = documents(spark, rows)
    clean = decontaminate(docs, make_benchmark_df(spark, EDGE_CASE_ITEMS))
    assert clean.columns == docs.columns and collect_sorted_tuples(clean, "doc_id") == [
        (None,),
        (2,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(clean.where("doc_id is null"), "text") == [
        ("none more",)
    ]
    flagged = score_contamination(
        docs, make_benchmark_df(spark, EDGE_CASE_ITEMS)
    ).where("contaminated")
    assert collect_sorted_tuples(flagged) == [(None, True, 1, 1.0), (1, True, 2, 1.0)]


def test_finds_short_and_unspaced_items_inside_documents(spark):
    # These questions are synthetic test data.
    spaced_items = ["Zebra", "Why blue?", "Name three moons", "Who wrote this poem?"]
    unspaced_items = [
        "哪条河流最长，为什么？",
        "いちばん高いタワーはどれですか",
        "แม่น้ำสายใดยาวที่สุด",
        "月亮",
    ]
    rows = [
        (n, f"{prose(n, 40)} {item} {prose(9, 40)}")
        for n, item in enumerate(spaced_items)
    ]
    rows += [
        (n, f"前面的文字{item}后面的文字")
        for n, item in enumerate(unspaced_items, len(spaced_items))
    ]
    rows += [
        (90, "Zebras: who wrote this long poem, and why not blue?"),
        (91, "哪条道路最长，月光很亮"),
    ]
    pairs = find_benchmark_matches(
        documents(spark, rows),
        make_benchmark_df(spark, list(enumerate(spaced_items + unspaced_items))),
    )
    assert collect_sorted_tuples(pairs, "doc_id", "item_id", "containment") == [
        (n, n, 1.0) for n in range(8)
    ]


def test_shared_template_alone_is_not_contamination(spark):
    template = prose(1, 24)
    items = [(n, f"{template} {prose(800 + n, 12)}") for n in range(40)]
    docs = documents(
        spark,
        [(n, f"{template} {prose(n, 50)}") for n in range(40)] + [(99, items[7][1])],
    )
    assert collect_sorted_tuples(
        find_benchmark_matches(docs, make_benchmark_df(spark, items)),
        "doc_id",
        "item_id",
    ) == [(99, 7)]


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(
        documents(spark, ITEMS), make_benchmark_df(spark, [])
    ).count() == len(ITEMS)
