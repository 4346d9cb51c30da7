"""Streaming tables for member balances and points milestones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from milewright.functions.values import has_customer_id, all_not_null, total
from milewright.operators.aggregates import get_last_row_per_key
from milewright.operators.joins import lookup_join, narrow_to, build_pushdown_filter
from milewright.operators.ordered import OrderedScan
from milewright.plans.parsing.json_documents import flatten_records
from milewright.sources.outputs import AppendTable, UpsertTable
from milewright.sources.scratch import materialize, resolve_output_folder
from milewright.sources.tables import stream_table
from milewright.streaming.live import StreamingTable

MILESTONES = (25_000, 50_000, 100_000)

_REFERENCE_KEY = ["transaction_ref"]
_MEMBER_KEY = ["customer_id"]
_VERSION_ORDER = ("received_at", "record_id")
_VERSION_SCHEMA = """
    transaction_ref string, received_at timestamp_ntz, record_id bigint, customer_id string, earned_points int
"""
_BALANCE_SCHEMA = "customer_id string, transactions bigint, balance bigint, last_received timestamp_ntz"
_LOAD_SCHEMA = "customer_id string, loaded_at timestamp_ntz, points bigint"
_STANDING_SCHEMA = (
    "customer_id string, balance bigint, peak bigint, last_loaded timestamp_ntz"
)
_ANNOUNCEMENT_SCHEMA = (
    "customer_id string, milestone int, reached_at timestamp_ntz, balance bigint"
)


class MemberBalances(StreamingTable):
    """Maintain the ``balances`` table from the latest version of each transaction reference.

    Consumes canonical rows with ``received_at`` and ``record_id``, in any order, and stores the current versions in
    ``versions``. Each batch credits the accepted versions and debits those they replace. A member's history is only
    read when their latest transaction is reassigned to another member and ``last_received`` must be recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = UpsertTable(
            spark, f"{folder}/versions", _VERSION_SCHEMA, _REFERENCE_KEY
        )
        self.balances = UpsertTable(
            spark, f"{folder}/balances", _BALANCE_SCHEMA, _MEMBER_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(all_not_null(*_REFERENCE_KEY)).select(
            *_REFERENCE_KEY, *_VERSION_ORDER, *_MEMBER_KEY, "earned_points"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            get_last_row_per_key(batch_df, _REFERENCE_KEY, _VERSION_ORDER)
        )
        existing = self.versions.read(
            before=batch_id, narrow=build_pushdown_filter(incoming, _REFERENCE_KEY)
        )
        old_versions = existing.select(
            *_REFERENCE_KEY,
            struct(*_VERSION_ORDER, *_MEMBER_KEY, "earned_points").alias("old"),
        )
        old = col("old")
        is_newer = old.isNull() | (
            struct(*_VERSION_ORDER)
            > struct(*[f"old.{name}" for name in _VERSION_ORDER])
        )
        accepted = materialize(
            incoming.join(old_versions, _REFERENCE_KEY, "left").where(is_newer)
        )
        self.versions.upsert(accepted, batch_id)

        deltas = _compute_balance_deltas(accepted)
        opening_balances = self.balances.read(
            before=batch_id, narrow=build_pushdown_filter(deltas, _MEMBER_KEY)
        )
        updated = materialize(
            deltas.withColumn("touched", lit(True))
            .unionByName(opening_balances, allowMissingColumns=True)
            .groupBy(*_MEMBER_KEY)
            .agg(
                *[total(name).alias(name) for name in ("transactions", "balance")],
                *[
                    F.max(name).alias(name)
                    for name in ("last_received", "last_lost", "touched")
                ],
            )
            .where("touched")
        )
        has_transactions = col("transactions") > 0
        active_balances = self._with_newest_kept(
            updated.where(has_transactions), batch_id
        )
        self.balances.upsert(
            active_balances, batch_id, removed_keys=updated.where(~has_transactions)
        )

    def read(self) -> DataFrame:
        return self.balances.read()

    def _with_newest_kept(self, balances: DataFrame, batch_id: int) -> DataFrame:
        """Recompute ``last_received`` for members whose latest transaction was superseded in this batch."""
        stale_members = balances.where(col("last_lost") == col("last_received"))
        if stale_members.isEmpty():
            return balances
        current_versions = narrow_to(
            self.versions.read(before=batch_id + 1), stale_members, _MEMBER_KEY
        )
        latest = current_versions.groupBy(*_MEMBER_KEY).agg(
            F.max("received_at").alias("newest")
        )
        return balances.join(latest, _MEMBER_KEY, "left").withColumn(
            "last_received", coalesce("newest", "last_received")
        )


class PointsMilestones(StreamingTable):
    """Maintain the ``announcements`` table, which records when a member's running balance first reached each milestone.

    Consumes stored transactions. The ``standings`` table tracks each member's current and peak balance, so each
    milestone is written once as long as rows arrive in load order. If a row's load time is at or before the member's
    last one, their running balance is recomputed from the stored ``loads`` and their announcements are corrected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, milestones: Sequence[int] = MILESTONES
    ):
        super().__init__(spark, folder)
        self.milestones = milestones
        self.loads = AppendTable(spark, f"{folder}/loads", _LOAD_SCHEMA, "customer_id")
        self.standings = UpsertTable(
            spark, f"{folder}/standings", _STANDING_SCHEMA, _MEMBER_KEY
        )
        self.announcements = UpsertTable(
            spark,
            f"{folder}/announcements",
            _ANNOUNCEMENT_SCHEMA,
            [*_MEMBER_KEY, "milestone"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(has_customer_id()).select(
            *_MEMBER_KEY, "loaded_at", col("earned_points").alias("points")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        loads = self.loads.append(_sum_points_by_load(batch_df), batch_id)
        entries = self._with_openings(loads, batch_id)
        running_balances = (
            OrderedScan.over(entries, _MEMBER_KEY, ["loaded_at"])
            .with_running_sums(balance=col("points"))
            .rows
        )
        standings = materialize(
            running_balances.groupBy(*_MEMBER_KEY).agg(
                F.max("peak").alias("old_peak"),
                F.max("voided_peak").alias("voided_peak"),
                array(*map(_first_milestone_crossing, self.milestones)).alias("firsts"),
                greatest(F.max("peak"), F.max("balance")).alias("peak"),
                F.sum("points").alias("balance"),
                F.max("loaded_at").alias("last_loaded"),
            )
        )
        crossings = standings.select(
            *_MEMBER_KEY, "old_peak", "voided_peak", inline("firsts")
        ).select("*", "first.*")
        needs_upsert = all_not_null("first") & (
            col("old_peak").isNull() | (col("old_peak") < col("milestone"))
        )
        needs_delete = ~all_not_null("first") & (col("voided_peak") >= col("milestone"))
        self.announcements.upsert(
            crossings.where(needs_upsert),
            batch_id,
            removed_keys=crossings.where(needs_delete),
        )
        self.standings.upsert(standings, batch_id)

    def read(self) -> DataFrame:
        return self.announcements.read()

    def _with_openings(self, loads: DataFrame, batch_id: int) -> DataFrame:
        """Add each member's opening balance, or their full load history if they have late data.

        Opening balances have a null load time, so they sort first.
        """
        earliest = loads.groupBy(*_MEMBER_KEY).agg(F.min("loaded_at").alias("earliest"))
        existing = self.standings.read(
            before=batch_id, narrow=build_pushdown_filter(loads, _MEMBER_KEY)
        ).join(earliest, _MEMBER_KEY)
        existing = materialize(existing) if batch_id else existing
        is_late = col("earliest") <= col("last_loaded")
        if not (late_members := existing.where(is_late).select(*_MEMBER_KEY)).isEmpty():
            history = build_pushdown_filter(late_members, _MEMBER_KEY)(
                self.loads.read(before=batch_id)
            )
            loads = _sum_points_by_load(
                loads.unionByName(
                    lookup_join(history, late_members, _MEMBER_KEY, "left_semi")
                )
            )
        opening_balances = existing.select(
            *_MEMBER_KEY,
            when(~is_late, col("balance")).alias("points"),
            when(~is_late, col("peak")).alias("peak"),
            when(is_late, col("peak")).alias("voided_peak"),
        )
        return loads.unionByName(opening_balances, allowMissingColumns=True)


def stream_member_balances(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a streaming table of member balances in which a corrected transaction replaces its earlier credit."""
    balances = MemberBalances(
        spark, resolve_output_folder(spark, folder, "stream_member_balances")
    )
    return balances.follow(
        flatten_records(stream_table(spark, tables_dir, "nested_records")), every
    )


def stream_points_milestones(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record one announcement when a member's running balance first reaches each of 25,000, 50,000 and 100,000."""
    milestones = PointsMilestones(
        spark, resolve_output_folder(spark, folder, "stream_points_milestones")
    )
    return milestones.follow(stream_table(spark, tables_dir, "processed_txns"), every)


def _compute_balance_deltas(accepted: DataFrame) -> DataFrame:
    """Return credits for the accepted versions and debits for the ``old`` versions they replace."""

    def build_deltas(versions: DataFrame, sign: int, timestamp_col: str) -> DataFrame:
        points = col("earned_points").cast("bigint") * sign
        deltas = versions.where(has_customer_id()).select(
            *_MEMBER_KEY, lit(sign), points, "received_at"
        )
        return deltas.toDF(*_MEMBER_KEY, "transactions", "balance", timestamp_col)

    debits = build_deltas(accepted.select("old.*"), -1, "last_lost")
    return build_deltas(accepted, 1, "last_received").unionByName(
        debits, allowMissingColumns=True
    )


def _sum_points_by_load(df: DataFrame) -> DataFrame:
    return df.groupBy(*_MEMBER_KEY, "loaded_at").agg(total("points").alias("points"))


def _first_milestone_crossing(milestone: int) -> Column:
    snapshot = struct(col("loaded_at").alias("reached_at"), "balance")
    first_crossing = F.min(when(col("balance") >= milestone, snapshot))
    return struct(lit(milestone).alias("milestone"), first_crossing.alias("first"))
