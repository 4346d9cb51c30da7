"""Monitor data timeliness: transaction load lag and anomalies in each sender's file volume."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    when,
)

from milewright.functions.values import normalize_channel, all_not_null, total
from milewright.operators.aggregates import compute_exact_percentiles
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.parsing.feeds import read_feeds, union_by_name

# A transaction that is loaded more than this many days after its flight is late.
LATE_AFTER_DAYS = 7


def load_lag_days() -> Column:
    """Return the days from the flight date to the load date; negative for a future-dated flight."""
    return date_diff(col("loaded_at").cast("date"), "transaction_date")


def profile_load_lag(stored: DataFrame) -> DataFrame:
    """Compute exact load lag percentiles and counts of late and future-dated rows per feed and channel."""
    lag = col("lag")
    dated_rows = stored.where(all_not_null("transaction_date"))
    return compute_exact_percentiles(
        dated_rows.groupBy(
            "source_type", normalize_channel(), load_lag_days().alias("lag")
        ).count(),
        ["source_type", "channel"],
        "lag",
        {"median_lag": 50, "p95_lag": 95, "p99_lag": 99},
        F.max(lag).alias("max_lag"),
        total(when(lag > LATE_AFTER_DAYS, col("count"))).alias("late_rows"),
        total(when(lag < 0, col("count"))).alias("future_rows"),
    )


def detect_volume_anomalies(
    files: DataFrame, baseline_days: int = 14, z_threshold: float = 3
) -> DataFrame:
    """Return the days on which a sender's file count is a ``surge`` or a ``drop`` relative to its trailing mean.

    Days without files count as zero, up to the latest arrival of any file. Counts are compared after the Anscombe
    transform, which stabilizes the standard deviation of Poisson counts at about 1, so one threshold fits both
    low- and high-volume senders.
    """

    def anscombe_transform(count_column: str) -> Column:
        return 2 * sqrt(col(count_column) + 3 / 8)

    active_days = files.groupBy(
        "sender", col("arrived_at").cast("date").alias("day")
    ).count()
    next_active_day = lead("day").over(Window.partitionBy("sender").orderBy("day"))
    daily_counts = (
        active_days.where(all_not_null("sender"))
        .withColumn(
            "until",
            coalesce(
                date_sub(next_active_day, 1), active_days.agg(F.max("day")).scalar()
            ),
        )
        .withColumn("offset", explode(sequence(lit(0), date_diff("until", "day"))))
        .select(
            "sender",
            date_add("day", "offset").alias("arrival_date"),
            when(col("offset") == 0, col("count")).otherwise(0).alias("file_count"),
        )
    )
    baseline_window = (
        Window.partitionBy("sender")
        .orderBy("arrival_date")
        .rowsBetween(-baseline_days, -1)
    )
    baseline_mean = when(
        count("*").over(baseline_window) == baseline_days,
        avg("file_count").over(baseline_window),
    )
    z_score = anscombe_transform("file_count") - anscombe_transform("usual_files")
    anomaly = when(z_score > z_threshold, "surge").when(z_score < -z_threshold, "drop")
    return (
        daily_counts.withColumn("usual_files", baseline_mean)
        .withColumn("anomaly", anomaly)
        .where(all_not_null("anomaly"))
    )


def sender_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the days on which a sender delivered far more or far fewer files than its trailing two-week average."""
    return detect_volume_anomalies(
        union_by_name(read_feeds(spark, tables_dir).values())
    )


def load_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the lag in days between flight date and load date, by feed and channel."""
    return profile_load_lag(read_stored_transactions(spark, tables_dir))
