"""Streaming sessionization and inactivity gap detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lead, lit, when

from milewright.functions.values import has_customer_id, all_not_null, total
from milewright.operators.joins import narrow_to
from milewright.plans.parsing.feeds import union_by_name
from milewright.plans.parsing.json_documents import flatten_records
from milewright.schema import FEEDS
from milewright.sources.outputs import UpsertTable
from milewright.sources.scratch import materialize, resolve_output_folder
from milewright.sources.tables import stream_table
from milewright.streaming.live import StreamingTable


class StreamingSessions(StreamingTable):
    """Group each key's events into ``sessions`` and sum their amounts, splitting on gaps longer than ``gap``.

    ``prepare`` must return the key, the event time as ``at``, and the amounts. Events may arrive out of order, and a
    late event can merge two sessions. Unlike ``session_window``, which sorts all events for a key in one task, this
    pre-aggregates them into tumbling windows of length ``gap``. Events in one window always share a session, and the
    number of windows per key is bounded by the time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        gap: timedelta,
        amounts: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self.key = key
        self.gap = gap
        self.amounts = amounts
        columns = [
            f"{key} string",
            "session_start timestamp_ntz",
            "session_end timestamp_ntz",
        ]
        schema = ", ".join([*columns, *[f"{name} bigint" for name in amounts]])
        self.sessions = UpsertTable(
            spark, f"{folder}/sessions", schema, [key, "session_start"], "session_end"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sum_exprs = [total(name).alias(name) for name in self.amounts]
        windowed = batch.groupBy(
            self.key, F.window("at", f"{int(self.gap.total_seconds())} seconds")
        )
        batch_intervals = materialize(
            windowed.agg(
                F.min("at").alias("session_start"),
                F.max("at").alias("session_end"),
                *sum_exprs,
            ).drop("window")
        )
        existing = self.sessions.read(
            before=batch_id, narrow=lambda df: self._in_reach(df, batch_intervals)
        )
        intervals = batch_intervals.withColumn("is_new", lit(True)).unionByName(
            existing.withColumn("is_new", lit(False))
        )

        sessionized = materialize(self._with_opening(intervals))
        changed_sessions = (
            sessionized.groupBy(self.key, col("opening").alias("session_start"))
            .agg(
                F.max("session_end").alias("session_end"),
                *sum_exprs,
                bool_or("is_new").alias("changed"),
            )
            .where("changed")
        )
        superseded_sessions = sessionized.where(
            ~col("is_new") & (col("session_start") != col("opening"))
        )
        self.sessions.upsert(
            changed_sessions, batch_id, removed_keys=superseded_sessions
        )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _in_reach(self, sessions: DataFrame, batch_intervals: DataFrame) -> DataFrame:
        """Prune sessions that ended too early to merge with the batch.

        This is safe because ``session_end`` never decreases, and tombstones have a null end and are retained.
        """
        cutoff = batch_intervals.agg(F.min("session_start") - lit(self.gap)).scalar()
        recent_sessions = sessions.where(
            col("session_end").isNull() | (col("session_end") >= cutoff)
        )
        return narrow_to(recent_sessions, batch_intervals, [self.key])

    def _with_opening(self, intervals: DataFrame) -> DataFrame:
        """Add ``opening``, the start time of the session that each interval belongs to."""
        window = Window.partitionBy(self.key).orderBy("session_start", "is_new")
        session_expiry = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(self.gap)
        with_start_flag = intervals.withColumn(
            "opens", coalesce(col("session_start") > session_expiry, lit(True))
        )
        return with_start_flag.withColumn(
            "opening", F.max(when(col("opens"), col("session_start"))).over(window)
        )


class MemberSessions(StreamingSessions):
    """Sessionize transactions by member. Consumes canonical rows with ``received_at``."""

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=4)
    ):
        super().__init__(
            spark, folder, "customer_id", gap, amounts=("transactions", "points")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.where(has_customer_id()).select(
            "customer_id", "received_at", lit(1), "earned_points"
        )
        return events.toDF("customer_id", "at", "transactions", "points")


class SenderInactivityGaps(StreamingSessions):
    """Detect gaps longer than ``gap`` between a sender's files. Consumes files with ``sender`` and ``arrived_at``.

    An inactivity gap is the time between a sender's consecutive sessions. Ongoing gaps are measured against the
    latest arrival time across all files, so a replay produces the same result as the live run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder, "sender", gap)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("sender", col("arrived_at").alias("at"))

    def read(self) -> DataFrame:
        sessions = super().read()
        latest_arrival = sessions.agg(F.max("session_end")).scalar()
        next_session_start = lead("session_start").over(
            Window.partitionBy("sender").orderBy("session_start")
        )
        gaps = sessions.where(all_not_null("sender")).select(
            "sender",
            col("session_end").alias("silent_since"),
            next_session_start.alias("resumed_at"),
        )
        return gaps.where(
            coalesce("resumed_at", latest_arrival) > col("silent_since") + lit(self.gap)
        )


def stream_member_sessions(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each member's incoming transactions to support timely offers during a trip."""
    sessions = MemberSessions(
        spark, resolve_output_folder(spark, folder, "stream_member_sessions")
    )
    return sessions.follow(
        flatten_records(stream_table(spark, tables_dir, "nested_records")), every
    )


def stream_silent_senders(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect senders that deliver no files to either feed for more than a day."""
    inactivity_gaps = SenderInactivityGaps(
        spark, resolve_output_folder(spark, folder, "stream_silent_senders")
    )
    return inactivity_gaps.follow(
        union_by_name(
            stream_table(spark, tables_dir, f"{feed}_files") for feed in FEEDS
        ),
        every,
    )
