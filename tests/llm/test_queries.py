"""Test the corpus jobs and pipeline on sample tables, edge-case rows and empty tables."""

import hashlib
import html
import re
import shutil
import zlib
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import array, create_map, lit

import corpus_pipeline
from milewright.llm import queries
from milewright.llm.__main__ import main
from milewright.sql_specs import load_statements
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    get_sample_dir,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.01")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("job", [queries.exact_duplicates, queries.archived_pages])
def test_result_matches_reference_sql(spark, sample, job):
    assert_same_rows(
        collect_rows(job(spark, sample)),
        run_sql(load_statements()[job.__name__], sample),
    )


def test_baseline_matches_sql_and_model_beats_it_on_training_texts(
    spark, sample, tmp_path
):
    ids = [row["doc_id"] for row in read_table_rows(sample, "documents")]
    pq.write_table(
        pa.table(
            {"doc_id": ids, "held_out": [not assign_fold(doc_id, 10) for doc_id in ids]}
        ),
        tmp_path / "folds.parquet",
    )
    shutil.copyfile(f"{sample}/documents.parquet", tmp_path / "documents.parquet")
    scores = collect_rows(
        queries.language_model_scores(spark, sample).drop("perplexity")
    )
    assert all(
        row.pop("score") > row["base_score"] or row["held_out"] for row in scores
    )
    assert_same_rows(scores, run_sql(load_statements()["unigram_scores"], tmp_path))


def test_predicts_languages_of_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample, "documents")
        if assign_fold(row["doc_id"], 4) == 2
    }
    predicted = dict(
        collect_sorted_tuples(
            queries.document_languages(spark, sample).where("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert (
        predicted.keys() == labels.keys()
        and fmean(predicted[doc_id] == labels[doc_id] for doc_id in labels) > 0.99
    )


def test_extracts_article_blocks_from_sample_pages(spark, sample):
    def extract_article(page):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = sorted(
        (row["page_id"], extract_article(row["html"]))
        for row in read_table_rows(sample, "pages")
    )
    assert (
        collect_sorted_tuples(queries.page_texts(spark, sample), "page_id", "text")
        == expected
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = prose(900, 30)
    long_text = prose(901, 3000)
    docs = documents(
        spark,
        [
            *make_edge_case_documents(),
            (300, long_text),
            (301, long_text + " ta"),
            (302, f"{prose(902, 99)} {benchmark_text}"),
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    stage_dfs = [
        docs,
        *(
            spark.read.parquet(f"{tmp_path}/stages/{name}")
            for name, _ in corpus_pipeline.STAGES
        ),
    ]
    ids = [
        {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}
        for df in stage_dfs
    ]
    assert all(df.columns == docs.columns for df in stage_dfs)
    assert ids[0] - ids[1] == {200, 201, 202, 203}
    assert ids[1] - ids[2] == set(range(100, 121))
    assert (ids[2] - ids[3], ids[3] - ids[4]) == ({301}, {302})
    assert ids[5] <= ids[4] and max(
        collect_sorted_tuples(mixed_df.groupBy("doc_id", "text").count(), "count")
    ) == (2,)


def test_pii_spans_are_ordered_by_kind_with_rule_based_spans_first(spark, tmp_path):
    # The email address and numbers are synthetic.
    text = "😀 ssn 123-45-6789, 10.0.0.1 or jo@example.org"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rule_spans = "email:31:45,ip:19:27"
    assert collect_sorted_tuples(queries.personal_data_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            f"{rule_spans},national_id:6:17",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_single_shingle_fingerprint_is_its_unsigned_hex_hash(spark, tmp_path):
    texts = ["", *(f"one\tSHINGLE {n}" for n in range(20))]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        "0" * 16,
        *(xxhash.xxh64_hexdigest(f"one shingle {n}".encode(), 42) for n in range(20)),
    ]
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, str(tmp_path)), "doc_id", "fingerprint"
    ) == [*enumerate(expected)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_null_rows_and_preserves_complex_columns(
    spark, sample, tight_limits, name, stage
):
    rows = [(None, None)] * 30 + [(1, "some words")] * 30
    docs = documents(spark, rows).withColumn(
        "tags", create_map(lit("k"), array("lang"))
    )
    result_df = stage(spark, docs, sample)
    expected = {
        "language_id": 30,
        "exact_dedup": 2,
        "near_dedup": 2,
        "decontamination": 60,
        "mixing": 60,
    }
    assert (
        result_df.dtypes == docs.dtypes and len(result_df.collect()) == expected[name]
    )


def test_job_runs_from_command_line(spark, sample, tmp_path):
    main(
        [
            "exact_duplicates",
            sample,
            str(tmp_path / "result"),
            "--folder",
            str(tmp_path / "index"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_table_rows(sample, "documents")
    )
    assert list(tmp_path.glob("index/buckets-*/*.parquet"))


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, sample, tmp_path, job):
    for name in ("documents", "pages", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []
