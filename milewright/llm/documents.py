"""Shared column expressions for documents, and helpers for reading and filtering corpus tables."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from milewright.sources.tables import repartition_across_cores, get_table_path

_WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``benchmark`` from a folder of tables."""
    path = get_table_path(tables_dir, name)
    return repartition_across_cores(spark.read.parquet(path), path)


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column_name), lit(""))


def document_key() -> Column:
    """Build the ``document`` join key, which identifies documents even when ids are null or duplicated."""
    # A nullable hash makes the key's type match its stored schema, which avoids a cast and an extra shuffle in joins.
    text_hash = when(col("text").isNotNull(), xxhash64("text"))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("hash")
    ).alias("document")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text, lit(_WORD)).cast("long")


def is_in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``folds`` deterministic folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``document`` in ``selected_keys``.

    Among a document's duplicate rows, the one whose non-text columns sort first as JSON is kept. Duplicates are
    combined map-side before the shuffle, and the join reuses that shuffle.
    """
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields("text"), {"ignoreNullFields": "false"})
    deduplicated = keyed_docs.groupBy("document").agg(
        min_by("row", tiebreaker).alias("row")
    )
    return deduplicated.join(
        selected_keys.select("document"), "document", "left_semi"
    ).select("row.*")


def hash_to_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52
