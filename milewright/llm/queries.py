"""The corpus jobs with their production parameters. Each takes ``(spark, tables_dir)`` and reads whole tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from milewright.llm.decontamination import score_contamination
from milewright.llm.digest_index import DigestIndex
from milewright.llm.documents import is_in_fold, read_corpus_table
from milewright.llm.html_extraction import extract_main_text
from milewright.llm.katz import KatzModel
from milewright.llm.language_id import LanguageIdentifier
from milewright.llm.mixing import Mix
from milewright.llm.pii import detect_pii
from milewright.llm.pii_labelers import BASE_KINDS
from milewright.llm.sentence_spans import remove_repeated_spans
from milewright.llm.simhash import group_near_duplicates
from milewright.llm.vocabulary import Vocabulary
from milewright.llm.warc import (
    PAGE_ID_FIELD,
    archive_pages,
    read_records,
    resolve_revisits,
)
from milewright.sources.scratch import materialize, resolve_output_folder


def language_model_scores(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Score every document with a Katz trigram model and a unigram baseline, both trained on 90% of the documents."""
    folder = resolve_output_folder(spark, folder, "language_model")
    docs = read_corpus_table(spark, tables_dir, "documents")
    is_held_out = is_in_fold(0, folds=10)
    vocabulary = Vocabulary.learn(docs.where(~is_held_out), f"{folder}/vocabulary")
    encoded = vocabulary.encode(docs, f"{folder}/encoded")
    model = KatzModel.train(
        encoded.where(~is_held_out), vocabulary, f"{folder}/model", order=3
    )
    baseline = encoded.select(
        "row", "doc_id", vocabulary.unigram_scores(col("tokens")).alias("unigrams")
    )
    return baseline.join(model.score(encoded), "row").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "unigrams.n_tokens",
        "unigrams.n_known",
        lit(vocabulary.frequencies.tokens).cast("long").alias("train_tokens"),
        "unigrams.base_score",
        "score",
        F.pow(10, -col("score") / col("unigrams.n_tokens")).alias("perplexity"),
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build the standard training mix.

    Source weights cycle through 5, 2 and 1, the word budget is 150% of the corpus, and no document is used more than
    twice.
    """
    return Mix.balance(docs, weights=(5, 2, 1), share=1.5, max_copies=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the standard training mix."""
    return build_training_mix(
        read_corpus_table(spark, tables_dir, "documents")
    ).decisions()


def archived_pages(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    folder = resolve_output_folder(spark, folder, "archives")
    archive_pages(read_corpus_table(spark, tables_dir, "pages"), folder)
    return resolve_revisits(
        materialize(read_records(spark, folder, payloads=False))
    ).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original")[PAGE_ID_FIELD.lower()].cast("long").alias("refers_to"),
        "fault",
    )


def exact_duplicates(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Add the documents to the digest index in ``folder`` (a new one by default) and identify the canonical copies."""
    return (
        DigestIndex(spark, folder)
        .add(read_corpus_table(spark, tables_dir, "documents"))
        .drop("document")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every document's PII spans, with per-kind counts and a SHA-256 digest of the rule-based spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(serialize_spans(col("certain")), 256).alias("base_sha256"),
        serialize_spans(concat("certain", "added")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the labels from training."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    is_held_out = is_in_fold(2, folds=4)
    prediction = LanguageIdentifier.train(docs.where(~is_held_out)).predict(col("text"))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.select("doc_id", "held_out", "verdict.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from every document, keeping the first occurrence."""
    return remove_repeated_spans(read_corpus_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, tables_dir, "pages"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each document contains at least 80% of the five-word shingles of any benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return score_contamination(docs, benchmark)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id and size of its connected component.

    Fingerprints are linked when their Hamming distance is at most 4.
    """
    groups = group_near_duplicates(read_corpus_table(spark, tables_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


JOBS = (
    archived_pages,
    page_texts,
    document_languages,
    personal_data_spans,
    exact_duplicates,
    near_duplicates,
    repeated_passages,
    benchmark_contamination,
    language_model_scores,
    source_mix,
)
