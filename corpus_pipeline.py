"""Build a training mix from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and returns rows of ``docs``
with the same schema. Each result is materialized as Parquet and read by the next stage to avoid recomputation.
See the operators in ``milewright.llm`` for how null texts, ties, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from milewright.llm.decontamination import decontaminate
from milewright.llm.digest_index import DigestIndex
from milewright.llm.documents import read_corpus_table
from milewright.llm.language_id import LanguageIdentifier
from milewright.llm.queries import build_training_mix
from milewright.llm.simhash import drop_near_duplicates
from milewright.sources.scratch import (
    resolve_output_folder,
    scratch_scope,
    low_disk_usage,
)
from milewright.sources.tables import write_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match a language in the labelled documents."""
    return LanguageIdentifier.train(docs).keep(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return DigestIndex(spark).drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains an item from the ``benchmark`` table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count."""
    return build_training_mix(docs).documents()


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under its stage name in a new ``folder``."""
    folder = resolve_output_folder(spark, folder, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark), low_disk_usage(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
