"""Streaming deduplication and cross-feed matching of transactions by reference."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, window
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampNTZType

from milewright.functions.values import all_not_null
from milewright.operators.aggregates import get_first_row_per_key
from milewright.operators.joins import narrow_to, build_pushdown_filter, pair_join
from milewright.plans.parsing.feeds import (
    ARRIVAL_ORDER,
    parse_feeds,
    union_by_name,
    stream_feeds,
)
from milewright.schema import (
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    JSON_FEED,
    TEXT_FEED,
    struct_of,
)
from milewright.sources.outputs import AppendTable, UpsertTable
from milewright.sources.scratch import materialize, resolve_output_folder
from milewright.sources.tables import stream_table
from milewright.streaming.live import StreamingTable

_REFERENCE_KEY = ["transaction_ref"]
_FIRST_SEEN_SCHEMA = StructType(
    [*struct_of(file_id=LongType(), record_no=IntegerType()), *CANONICAL_SCHEMA]
)
_OCCURRENCE_SCHEMA = """
    transaction_ref string, source_type string, arrived_at timestamp_ntz, file_id bigint, record_no int, points int
"""
_PAIR_SCHEMA = """
    transaction_ref string, text_file_id bigint, text_record_no int, text_points int,
    json_file_id bigint, json_record_no int, json_points int
"""


class FirstSeenReferences(StreamingTable):
    """Keep the earliest row for each reference not already stored, plus all incoming rows without a reference.

    Consumes the union of incoming transactions and stored references, in any order. The ``firsts`` table holds the
    earliest row seen for each reference; a later batch can replace it with an earlier one. Stored references have
    a null arrival time, so they sort before all incoming rows and are never credited.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType(
            [*_FIRST_SEEN_SCHEMA, *struct_of(arrived_at=TimestampNTZType())]
        )
        self.firsts = UpsertTable(spark, f"{folder}/firsts", schema, _REFERENCE_KEY)
        self.unreferenced = AppendTable(
            spark, f"{folder}/unreferenced", _FIRST_SEEN_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("arrived_at", "file_id", "record_no", *CANONICAL_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        self.unreferenced.append(
            batch.where(all_not_null("arrived_at") & ~all_not_null(*_REFERENCE_KEY)),
            batch_id,
        )
        sort_key = struct(*ARRIVAL_ORDER)
        existing = self.firsts.read(
            before=batch_id, narrow=build_pushdown_filter(batch, _REFERENCE_KEY)
        ).select(*_REFERENCE_KEY, sort_key.alias("held"))
        candidates = get_first_row_per_key(
            batch.where(all_not_null(*_REFERENCE_KEY)), _REFERENCE_KEY, ARRIVAL_ORDER
        ).join(existing, _REFERENCE_KEY, "left")
        self.firsts.upsert(
            candidates.where(col("held").isNull() | (sort_key < col("held"))), batch_id
        )

    def read(self) -> DataFrame:
        credited = (
            self.firsts.read().where(all_not_null("arrived_at")).drop("arrived_at")
        )
        return self.unreferenced.read(before=self.firsts.next_batch_id()).unionByName(
            credited
        )


class CrossFeedMatches(StreamingTable):
    """Left join text rows to JSON rows with the same reference and arrival times at most ``within`` apart.

    Consumes incoming transactions in any order. A stream-stream outer join would need a watermark and drop late
    rows, so every occurrence is stored in ``sightings`` and each batch appends its new matches to ``pairs``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=48)
    ):
        super().__init__(spark, folder)
        self.within = within
        self.sightings = AppendTable(
            spark, f"{folder}/sightings", _OCCURRENCE_SCHEMA, "arrived_at"
        )
        self.pairs = AppendTable(spark, f"{folder}/pairs", _PAIR_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_reference = stream.where(all_not_null(*_REFERENCE_KEY)).withColumnRenamed(
            "earned_points", "points"
        )
        return with_reference.select(*self.sightings.schema.fieldNames())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_rows = self.sightings.append(batch, batch_id)
        pairs = self._match(new_rows, new_rows)
        if batch_id > 0:
            # This predicate is pushed down to the Parquet scan, which skips older files using footer statistics.
            in_lookback = (
                col("arrived_at")
                >= new_rows.agg(F.min("arrived_at") - lit(self.within)).scalar()
            )
            prior_rows = materialize(
                narrow_to(
                    self.sightings.read(before=batch_id).where(in_lookback),
                    new_rows,
                    _REFERENCE_KEY,
                )
            )
            pairs = union_by_name(
                [
                    pairs,
                    self._match(new_rows, prior_rows),
                    self._match(prior_rows, new_rows),
                ]
            )
        self.pairs.append(pairs, batch_id)

    def read(self) -> DataFrame:
        next_batch_id = self.pairs.next_batch_id()
        pairs = self.pairs.read(before=next_batch_id)
        text_row_key = ["text_file_id", "text_record_no"]
        text_rows = _select_feed_with_prefix(
            self.sightings.read(before=next_batch_id), TEXT_FEED
        ).drop("text_arrived_at")
        unmatched = text_rows.join(
            pairs.select(*text_row_key).distinct(), text_row_key, "left_anti"
        )
        return pairs.unionByName(unmatched, allowMissingColumns=True)

    def _match(self, text_source: DataFrame, json_source: DataFrame) -> DataFrame:
        """Join on reference and time bucket, so only rows in the same or adjacent buckets are compared."""
        bucket_duration = f"{int(self.within.total_seconds())} seconds"
        tolerance = lit(self.within)
        bucket_start = window("text_arrived_at", bucket_duration)["start"]
        text_rows = _select_feed_with_prefix(text_source, TEXT_FEED).withColumn(
            "slot", bucket_start
        )
        text_rows = text_rows.withColumn(
            "slot",
            explode(array(col("slot") - tolerance, "slot", col("slot") + tolerance)),
        )
        json_rows = _select_feed_with_prefix(json_source, JSON_FEED).withColumn(
            "slot", window("json_arrived_at", bucket_duration)["start"]
        )
        within_tolerance = (
            F.abs(col("text_arrived_at") - col("json_arrived_at")) <= tolerance
        )
        return pair_join(text_rows, json_rows, [*_REFERENCE_KEY, "slot"]).where(
            within_tolerance
        )


def stream_first_seen_refs(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate both feeds so that a stored or previously seen reference is never credited again."""
    first_seen = FirstSeenReferences(
        spark, resolve_output_folder(spark, folder, "stream_first_seen_refs")
    )
    stored_refs = stream_table(spark, tables_dir, "processed_txns").select(
        *_REFERENCE_KEY
    )
    return first_seen.follow(
        union_by_name([parse_feeds(stream_feeds(spark, tables_dir)), stored_refs]),
        every,
    )


def stream_cross_feed_match(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each text transaction to JSON transactions with the same reference that arrive within two days."""
    matches = CrossFeedMatches(
        spark, resolve_output_folder(spark, folder, "stream_cross_feed_match")
    )
    return matches.follow(parse_feeds(stream_feeds(spark, tables_dir)), every)


def _select_feed_with_prefix(occurrences: DataFrame, feed: str) -> DataFrame:
    """Select one feed's rows, prefixing every column except the reference with the feed name."""
    prefixed_columns = [
        col(name).alias(f"{feed}_{name}")
        for name in ("arrived_at", "file_id", "record_no", "points")
    ]
    return occurrences.where(col("source_type") == feed).select(
        *_REFERENCE_KEY, *prefixed_columns
    )
