"""Streaming aggregations: load per minute, points per hour and day, and error rates per sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    size,
    when,
    window,
)

from milewright.functions.values import (
    normalize_channel,
    get_missing_required_fields,
    all_not_null,
    total,
)
from milewright.operators.joins import build_pushdown_filter
from milewright.plans.parsing.feeds import (
    extract_file_records,
    parse_feeds,
    union_by_name,
    stream_feeds,
)
from milewright.plans.parsing.messages import normalize_nested_messages
from milewright.plans.quality.timeliness import LATE_AFTER_DAYS, load_lag_days
from milewright.sources.outputs import AppendTable, UpsertTable
from milewright.sources.scratch import materialize, resolve_output_folder
from milewright.sources.tables import stream_table
from milewright.streaming.live import StreamingTable
from milewright.streaming.runner import QueryGroup

_MESSAGE_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, channel string, earned_points int"
)


class StreamingTotals(StreamingTable):
    """A streaming aggregation that upserts changed groups into the ``totals`` table after each batch."""

    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = UpsertTable(spark, f"{folder}/totals", self.schema, self.keys)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class MinuteLoad(StreamingTotals):
    """Count files, bytes and rows per minute and feed. Consumes files with ``source_type`` and a ``rows`` count."""

    keys = ("minute_start", "source_type")
    schema = "minute_start timestamp_ntz, source_type string, file_count bigint, size_bytes bigint, row_count bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        minute_totals = stream.groupBy(
            window("arrived_at", "1 minute"), "source_type"
        ).agg(
            count("*").alias("file_count"),
            total(octet_length("content")).alias("size_bytes"),
            total("rows").alias("row_count"),
        )
        return minute_totals.withColumn("minute_start", col("window.start"))


class SenderErrorRates(StreamingTotals):
    """Count invalid incoming transactions per sender in 24-hour windows sliding by six hours, and set ``alert``."""

    keys = ("sender", "window_start")
    schema = "sender string, window_start timestamp_ntz, row_count bigint, bad_rows bigint, alert boolean"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_rows: int = 10,
        max_error_rate: float = 0.25,
    ):
        super().__init__(spark, folder)
        self.min_rows = min_rows
        self.max_bad_share = max_error_rate

    def prepare(self, stream: DataFrame) -> DataFrame:
        flagged = stream.select(
            "sender", "arrived_at", (get_missing_required_fields() != "").alias("bad")
        )
        window_counts = flagged.groupBy(
            "sender", window("arrived_at", "24 hours", "6 hours")
        ).agg(count("*").alias("row_count"), count_if("bad").alias("bad_rows"))
        row_count = col("row_count")
        alert = (row_count >= self.min_rows) & (
            col("bad_rows") > row_count * self.max_bad_share
        )
        return window_counts.withColumns(
            {"window_start": col("window.start"), "alert": alert}
        )


class DailyPoints(StreamingTotals):
    """Sum on-time and late points per flight date, appending late rows to ``late_rows``. Consumes stored rows."""

    keys = ("transaction_date",)
    schema = "transaction_date date, on_time_rows bigint, on_time_points bigint, late_rows bigint, late_points bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = load_lag_days() > LATE_AFTER_DAYS
        points = col("earned_points")
        return (
            stream.where(all_not_null("transaction_date"))
            .groupBy("transaction_date")
            .agg(
                count_if(~is_late).alias("on_time_rows"),
                total(when(~is_late, points)).alias("on_time_points"),
                count_if(is_late).alias("late_rows"),
                total(when(is_late, points)).alias("late_points"),
            )
        )

    def start(self, stream: DataFrame, group: QueryGroup) -> None:
        super().start(stream, group)
        late_rows = stream.where(load_lag_days() > LATE_AFTER_DAYS)
        writer = late_rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/late_rows"
        )
        group.start("late rows", writer, f"{self.folder}/checkpoints/late_rows")


class HourlyChannelPoints(StreamingTotals):
    """Aggregate transactions and points per hour and channel from deduplicated JSON messages.

    Streaming ``dropDuplicates`` would send every duplicate of a message to one task. Instead, duplicates are merged
    before the shuffle, and accepted message IDs are tracked in the ``counted`` table.
    """

    keys = ("hour_start", "channel")
    schema = (
        "hour_start timestamp_ntz, channel string, transactions bigint, points bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counted = AppendTable(
            spark, f"{folder}/counted", _MESSAGE_SCHEMA, "message_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        accepted = normalize_nested_messages(stream).where("accepted")
        return accepted.select(
            "message_id", "received_at", normalize_channel(), "earned_points"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        messages = materialize(batch.distinct())
        seen_messages = build_pushdown_filter(messages, ["message_id"])(
            self.counted.read(before=batch_id)
        )
        new_messages = self.counted.append(
            messages.join(seen_messages, "message_id", "left_anti"), batch_id
        )
        hourly_groups = new_messages.groupBy(
            window("received_at", "1 hour")["start"].alias("hour_start"), "channel"
        )
        batch_totals = materialize(
            hourly_groups.agg(
                count("*").alias("transactions"), total("earned_points").alias("points")
            )
        )
        existing_totals = self.totals.read(
            before=batch_id, narrow=build_pushdown_filter(batch_totals, self.keys)
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("transactions", "points")]
        self.totals.upsert(
            existing_totals.unionByName(batch_totals)
            .groupBy(*self.keys)
            .agg(*sum_exprs),
            batch_id,
        )


def stream_minute_load(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the files, bytes and rows arriving each minute to measure the load on each ingest batch."""
    files = union_by_name(
        files.withColumns(
            {"source_type": lit(feed), "rows": size(extract_file_records(feed))}
        )
        for feed, files in stream_feeds(spark, tables_dir).items()
    )
    return MinuteLoad(
        spark, resolve_output_folder(spark, folder, "stream_minute_load")
    ).follow(files, every)


def stream_error_rate_alerts(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor each sender's error rate over a sliding 24-hour window and alert when it exceeds 25%."""
    error_rates = SenderErrorRates(
        spark, resolve_output_folder(spark, folder, "stream_error_rate_alerts")
    )
    return error_rates.follow(parse_feeds(stream_feeds(spark, tables_dir)), every)


def stream_daily_points_late_rows(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sum stored points by flight date and route transactions loaded over a week late to a side table."""
    daily_points = DailyPoints(
        spark, resolve_output_folder(spark, folder, "stream_daily_points_late_rows")
    )
    return daily_points.follow(stream_table(spark, tables_dir, "processed_txns"), every)


def stream_hourly_channel_points(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Report transactions and points per hour and channel from a message queue with at-least-once delivery."""
    hourly_points = HourlyChannelPoints(
        spark, resolve_output_folder(spark, folder, "stream_hourly_channel_points")
    )
    return hourly_points.follow(
        stream_table(spark, tables_dir, "json_messages", spread=True), every
    )
