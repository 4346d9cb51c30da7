"""Test exact deduplication within and across batches."""

import hashlib
from collections import Counter, defaultdict

import pytest

from milewright.llm.digest_index import DigestIndex
from tests.llm.corpora import documents, ascii_lowercase, make_edge_case_documents
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


def test_dedup_decisions_match_reference_grouping(spark, either_limits):
    ids_by_digest = defaultdict(list)
    for doc_id, text, _, _ in make_edge_case_documents():
        ids_by_digest[
            hashlib.sha256(ascii_lowercase(text).encode()).hexdigest()
        ].append(doc_id)
    expected = []
    for digest, doc_ids in ids_by_digest.items():
        doc_ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected += [
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        ]
    decisions = (
        DigestIndex(spark)
        .add(documents(spark, make_edge_case_documents()))
        .drop("document")
    )
    assert Counter(collect_sorted_tuples(decisions)) == Counter(expected)


def test_dedup_ignores_only_ascii_case_and_keeps_one_row_per_digest(spark):
    rows = [
        (1, "Été A"),
        (2, "Été a"),
        (3, "été a"),
        (4, "Été  a"),
        (5, None),
        (6, ""),
        (6, "", "aa"),
        (6, "", "bb"),
    ]
    docs = documents(spark, rows)
    deduplicated = DigestIndex(spark).drop_copies(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "lang") == [
        (2, None),
        (3, None),
        (4, None),
        (6, "aa"),
    ]


def test_reopened_index_retains_state_and_add_is_idempotent(spark, tmp_path):
    DigestIndex(spark, tmp_path / "an index", buckets=3).add(
        documents(spark, [(1, "old"), (2, "OLD")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    index = DigestIndex(spark, tmp_path / "an index", buckets=9)
    for _ in range(2):
        decisions = index.add(documents(spark, [(3, "Old"), (4, "new")]))
        assert collect_sorted_tuples(decisions, "doc_id", "keep_id", "kept") == [
            (3, 2, False),
            (4, 4, True),
        ]
    assert index.buckets == 3 and index.read().count() == 2


def test_anti_join_uses_sort_merge_without_shuffling_index(spark):
    index = DigestIndex(spark)
    index.add(documents(spark, [(1, "text")]))
    plan = get_physical_plan(index.unseen(make_df(spark, [(b"x",)], "digest binary")))
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_file_per_bucket_and_preserves_decisions(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, tmp_path / "index", buckets=2)
    for start_id in (0, 50):
        index.add(
            documents(
                spark,
                [(n or None, f"text {n}") for n in range(start_id, start_id + 100)],
            )
        )
    compacted_index = index.compacted(tmp_path / "copy", buckets)
    assert (
        len(index.read().inputFiles()),
        len(compacted_index.read().inputFiles()),
    ) == (4, buckets or 2)

    batch = documents(spark, [(1000 + n, f"text {n}") for n in range(200)])
    expected = [
        (1000 + n, n or None, False) if n < 150 else (1000 + n, 1000 + n, True)
        for n in range(200)
    ]
    for target_index in (index, compacted_index):
        assert (
            collect_sorted_tuples(target_index.add(batch), "doc_id", "keep_id", "kept")
            == expected
        )
    with pytest.raises(FileExistsError):
        index.compacted(tmp_path / "copy")
