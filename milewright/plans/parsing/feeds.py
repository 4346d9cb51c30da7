"""Combine the feeds into a single batch or streaming DataFrame of canonical rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, struct, transform

from milewright.functions.grammar import STANDARD_GRAMMAR, LogGrammar
from milewright.functions.json_text import parse_document_records
from milewright.functions.nested import nested_fields, nested_transaction
from milewright.functions.text import split_records, text_fields, text_transaction
from milewright.plans.parsing.json_documents import (
    flatten_nested_records,
    json_records,
    parse_json_transactions,
)
from milewright.plans.parsing.messages import conform_flat_messages
from milewright.plans.parsing.text_logs import log_records, parse_text_transactions
from milewright.schema import CANONICAL_COLUMNS, FEEDS, NESTED_SCHEMA, TEXT_FEED
from milewright.session import get_shuffle_partitions, get_task_rows
from milewright.sources.outputs import OverwriteTable
from milewright.sources.scratch import resolve_output_folder
from milewright.sources.tables import read_table, stream_table

# Maps each feed name to a DataFrame with one row per file and the full file text in ``content``.
Feeds = Mapping[str, DataFrame]

# Sort columns that define the arrival order of landed rows.
ARRIVAL_ORDER = ("arrived_at", "source_type", "file_id", "record_no")

# Parsing this many bytes takes about as long as joining or sorting one row.
_BYTES_PER_TASK_ROW = 10


def read_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    """Read the ``text_files`` and ``json_files`` tables."""
    return {
        feed: read_table(spark, tables_dir, f"{feed}_files", spread=True)
        for feed in FEEDS
    }


def stream_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    """Read the ``text_files`` and ``json_files`` tables as streams."""
    return {
        feed: stream_table(spark, tables_dir, f"{feed}_files", spread=True)
        for feed in FEEDS
    }


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def parse_feeds(feeds: Feeds, grammar: LogGrammar = STANDARD_GRAMMAR) -> DataFrame:
    """Parse all feeds into canonical rows, each with its ``record_no`` and file metadata columns."""
    return union_by_name(
        (
            parse_text_transactions(files, grammar)
            if feed == TEXT_FEED
            else parse_json_transactions(files)
        )
        for feed, files in feeds.items()
    )


def parse_feeds_balanced(feeds: Feeds) -> DataFrame:
    """Like ``parse_feeds``, but repartition records from large files to avoid skew in jobs that read every field."""

    def parse_feed(feed: str, files: DataFrame) -> DataFrame:
        spark = files.sparkSession
        split, parse = (
            (log_records, text_transaction)
            if feed == TEXT_FEED
            else (json_records, nested_transaction)
        )
        is_large = octet_length("content") > _BYTES_PER_TASK_ROW * get_task_rows(spark)
        repartitioned = split(files.where(is_large)).repartition(
            get_shuffle_partitions(spark), "file_id", "record_no"
        )
        return (
            split(files.where(~is_large))
            .union(repartitioned)
            .select("*", *parse(col("record")))
            .drop("record")
        )

    return union_by_name(parse_feed(feed, files) for feed, files in feeds.items())


def extract_file_records(feed: str) -> Column:
    """Extract the records in a file's ``content`` as an array with one element per canonical row."""
    content = col("content")
    return (
        split_records(content)
        if feed == TEXT_FEED
        else parse_document_records(content, NESTED_SCHEMA)
    )


def with_parsed_rows(feeds: Feeds, fields: Sequence[str]) -> DataFrame:
    """Return each file with its ``source_type`` and a ``rows`` array holding the given fields of its records.

    Per-file metrics can be computed directly from the array, which avoids an explode followed by a shuffle.
    """

    def parse_rows(feed: str) -> Column:
        extract_fields = text_fields if feed == TEXT_FEED else nested_fields
        return transform(
            extract_file_records(feed),
            lambda record: struct(*extract_fields(record, fields)),
        )

    return union_by_name(
        files.withColumns({"source_type": lit(feed), "rows": parse_rows(feed)})
        for feed, files in feeds.items()
    )


def unified_backfill(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse all landed files from both feeds in one batch and write the rows with their source file and position.

    Each run overwrites the ``backfill`` table under ``folder``.
    """
    transactions = parse_feeds_balanced(read_feeds(spark, tables_dir))
    output = transactions.select(
        "file_id", "record_no", "file_name", "arrived_at", *CANONICAL_COLUMNS
    )
    return OverwriteTable(
        spark, f"{resolve_output_folder(spark, folder, 'unified_backfill')}/backfill"
    ).replace(output)


def union_uneven_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union stored, nested and flat transactions, whose schemas differ, and tag each row with its feed."""
    feeds = {
        "stored": read_table(spark, tables_dir, "processed_txns").select(
            *CANONICAL_COLUMNS, "loaded_at"
        ),
        "nested": flatten_nested_records(spark, tables_dir),
        "flat": conform_flat_messages(spark, tables_dir),
    }
    return union_by_name(
        df.select(lit(name).alias("feed"), "*") for name, df in feeds.items()
    )
