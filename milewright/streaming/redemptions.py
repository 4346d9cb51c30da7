"""Approve or decline streaming redemption requests based on each member's available points at request time."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from milewright.functions.values import (
    has_customer_id,
    is_spendable,
    all_not_null,
    total,
)
from milewright.operators.aggregates import get_last_row_per_key
from milewright.operators.joins import lookup_join, build_pushdown_filter
from milewright.operators.ordered import OrderedScan
from milewright.plans.curation.current import get_version_order
from milewright.plans.members.redemptions import is_valid_request
from milewright.plans.parsing.feeds import union_by_name
from milewright.sources.outputs import AppendTable, UpsertTable
from milewright.sources.scratch import materialize, resolve_output_folder
from milewright.sources.tables import stream_table
from milewright.streaming.live import StreamingTable

_REFERENCE_KEY = ["transaction_ref"]
_MEMBER_KEY = ["customer_id"]
_VERSION_ORDER = get_version_order(["customer_id", "earned_points"])
_VERSION_SCHEMA = """
    transaction_ref string, loaded_at timestamp_ntz, customer_id string, flight_no string, departure string,
    arrival string, transaction_date date, earned_points int
"""
# An event is either an earnings delta or a redemption request. On equal timestamps, earnings sort first.
_EVENT_SCHEMA = "customer_id string, at timestamp_ntz, redemption_id bigint, earned bigint, points int"
_EVENT_ORDER = ["at", "redemption_id"]
_BALANCE_SCHEMA = "customer_id string, available bigint, last_event struct<at: timestamp_ntz, redemption_id: bigint>"
_DECISION_SCHEMA = "redemption_id bigint, customer_id string, points int, available bigint, decision string"


class RedemptionDecisions(StreamingTable):
    """Maintain the ``decisions`` table, and each member's available points in ``balances``.

    Consumes the union of the stored transaction and redemption streams. While events arrive in event-time order, each
    batch continues from the stored balances and each decision is written once. An out-of-order event causes that
    member's decisions to be recomputed from the stored ``events``, so results never depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = AppendTable(
            spark, f"{folder}/versions", _VERSION_SCHEMA, "transaction_ref"
        )
        self.events = AppendTable(
            spark, f"{folder}/events", _EVENT_SCHEMA, "customer_id"
        )
        self.balances = UpsertTable(
            spark, f"{folder}/balances", _BALANCE_SCHEMA, _MEMBER_KEY
        )
        self.decisions = UpsertTable(
            spark, f"{folder}/decisions", _DECISION_SCHEMA, ["redemption_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *_REFERENCE_KEY,
            *_VERSION_ORDER,
            "redemption_id",
            col("redeemed_at").alias("at"),
            "points",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        redemptions = batch_df.where(all_not_null("redemption_id")).select(
            *_MEMBER_KEY, *_EVENT_ORDER, "points"
        )
        earning_deltas = self._changes_in_earnings(
            batch_df.where(all_not_null(*_REFERENCE_KEY)), batch_id
        )
        events = self.events.append(
            union_by_name([earning_deltas, redemptions.where(is_valid_request())]),
            batch_id,
        )
        if batch_id:
            events = materialize(
                union_by_name([events, self._openings(events, batch_id)])
            )
        decisions = materialize(decide_redemptions(events))
        invalid_requests = redemptions.where(~is_valid_request()).withColumn(
            "decision", lit("invalid")
        )
        self.decisions.upsert(union_by_name([decisions, invalid_requests]), batch_id)

        debits = decisions.where(col("decision") == "approved").select(
            *_MEMBER_KEY, (-col("points")).alias("earned")
        )
        balance_aggs = [
            total("earned").alias("available"),
            F.max(struct(*_EVENT_ORDER)).alias("last_event"),
        ]
        self.balances.upsert(
            union_by_name([events, debits]).groupBy(*_MEMBER_KEY).agg(*balance_aggs),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.decisions.read()

    def _changes_in_earnings(self, transactions: DataFrame, batch_id: int) -> DataFrame:
        """Append the new transaction versions and return the net change in earnings per member and timestamp."""
        new_versions = self.versions.append(
            _get_latest_version_per_load(
                transactions.select(*_REFERENCE_KEY, *_VERSION_ORDER)
            ),
            batch_id,
        )
        if batch_id:
            old_versions = materialize(
                _get_latest_version_per_load(
                    build_pushdown_filter(new_versions, _REFERENCE_KEY)(
                        self.versions.read(before=batch_id)
                    )
                )
            )
            merged_versions = _get_latest_version_per_load(
                old_versions.unionByName(new_versions)
            )
            deltas = _compute_earning_deltas(merged_versions).union(
                _compute_earning_deltas(old_versions).withColumn(
                    "earned", -col("earned")
                )
            )
        else:
            deltas = _compute_earning_deltas(new_versions)
        return (
            deltas.groupBy(*_MEMBER_KEY, "at")
            .agg(F.sum("earned").alias("earned"))
            .where(col("earned") != 0)
        )

    def _openings(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return each member's opening balance as a null-timestamp event, or their history if they have late events."""
        first_events = events.groupBy(*_MEMBER_KEY).agg(
            F.min(struct(*_EVENT_ORDER)).alias("first_event")
        )
        stored_balances = self.balances.read(
            before=batch_id, narrow=build_pushdown_filter(events, _MEMBER_KEY)
        )
        existing = materialize(stored_balances.join(first_events, _MEMBER_KEY))
        is_late = col("first_event") < col("last_event")
        opening_balances = existing.where(~is_late).select(
            *_MEMBER_KEY, col("available").alias("earned")
        )
        late_members = existing.where(is_late).select(*_MEMBER_KEY)
        if late_members.isEmpty():
            return opening_balances
        history = build_pushdown_filter(late_members, _MEMBER_KEY)(
            self.events.read(before=batch_id)
        )
        return union_by_name(
            [
                opening_balances,
                lookup_join(history, late_members, _MEMBER_KEY, "left_semi"),
            ]
        )


def decide_redemptions(events: DataFrame) -> DataFrame:
    """Return the redemption requests in ``events`` with their ``available`` points and ``decision``.

    Running sums resolve any number of a member's requests up to the first decline. Each later request depends on all
    earlier decisions, so those are processed sequentially within a partition, with one running total as state.
    """
    scan = OrderedScan.over(events, _MEMBER_KEY, _EVENT_ORDER)
    scan = scan.with_running_sums(earnings=col("earned"), asked=col("points"))
    previously_requested = col("asked") - col("points")
    exceeds_earnings = all_not_null("points") & (col("asked") > col("earnings"))
    requests = scan.with_running_minima(
        spent=when(exceeds_earnings, previously_requested)
    ).rows.where(all_not_null("points"))
    available = (col("earnings") - coalesce("spent", previously_requested)).alias(
        "available"
    )
    requests = materialize(
        requests.select(*_MEMBER_KEY, *_EVENT_ORDER, "points", available, "spent")
    )

    def compute_available_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_member, approved_points = None, 0
        for batch in batches:
            remaining = []
            for member, points, balance in zip(
                *(
                    batch[name].to_pylist()
                    for name in (*_MEMBER_KEY, "points", "available")
                )
            ):
                current_member, approved_points = member, (
                    approved_points if member == current_member else 0
                )
                remaining.append(balance - approved_points)
                approved_points += points if points <= remaining[-1] else 0
            yield batch.set_column(
                batch.schema.get_field_index("available"),
                "available",
                pa.array(remaining, pa.int64()),
            )

    unresolved = (
        requests.where(all_not_null("spent"))
        .repartition(*_MEMBER_KEY)
        .sortWithinPartitions(*_MEMBER_KEY, *_EVENT_ORDER)
    )
    resolved = requests.where(~all_not_null("spent")).union(
        unresolved.mapInArrow(compute_available_points, requests.schema)
    )
    decision = when(col("points") <= col("available"), "approved").otherwise("declined")
    return resolved.withColumn("decision", decision).drop("spent")


def stream_redemption_decisions(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Approve or decline each incoming redemption so that no member spends more than was credited by request time."""
    decisions = RedemptionDecisions(
        spark, resolve_output_folder(spark, folder, "stream_redemption_decisions")
    )
    streams = (
        stream_table(spark, tables_dir, name)
        for name in ("processed_txns", "redemptions")
    )
    return decisions.follow(union_by_name(streams), every)


def _get_latest_version_per_load(versions: DataFrame) -> DataFrame:
    return get_last_row_per_key(
        versions, [*_REFERENCE_KEY, "loaded_at"], _VERSION_ORDER
    )


def _compute_earning_deltas(versions: DataFrame) -> DataFrame:
    """Return a credit for each version and a debit for the version it replaces, both at the newer one's load time."""
    credit = struct(
        "customer_id",
        when(is_spendable(), col("earned_points")).cast("bigint").alias("earned"),
    )
    with_previous = (
        OrderedScan.over(versions, _REFERENCE_KEY, ["loaded_at"])
        .with_previous("old", credit)
        .rows
    )
    debit = struct("old.customer_id", (-col("old.earned")).alias("earned"))
    deltas = with_previous.select(
        col("loaded_at").alias("at"), inline(array(credit, debit))
    )
    return deltas.where(has_customer_id() & all_not_null("earned"))
