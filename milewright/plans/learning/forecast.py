"""Forecast daily transaction volume per channel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    date_add,
    date_diff,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from milewright.functions.values import normalize_channel, all_not_null, total
from milewright.plans.curation.current import read_stored_transactions

FORECAST_START = date(2024, 12, 1)

_DAYS_PER_WEEK = 7
_PROFILE_WEEKS = 52

# Moving average weights for the weekly level, most recent week first.
_LEVEL_WEIGHTS = (0.6, 0.3, 0.1)

# Pseudocount added to each weekday to smooth the seasonal profile of low-volume channels.
_PRIOR_ROWS = 50


def forecast_volume(
    transactions: DataFrame, start: date, horizon: int = 28
) -> DataFrame:
    """Return ``forecast_rows`` and ``actual_rows`` per previously seen channel for ``horizon`` days from ``start``.

    The forecast is a weighted average of recent weekly totals, multiplied by the channel's weekday shares over the
    past year. Whole weeks keep weekly seasonality out of the level, and a full year reduces noise in the shares.
    """
    day, row_count = col("day"), col("count")
    daily_counts = (
        transactions.where(all_not_null("channel"))
        .groupBy(
            normalize_channel(),
            date_diff(col("loaded_at").cast("date"), lit(start)).alias("day"),
        )
        .count()
    )
    weekly_level = sum(
        weight * total(when(floor(day / _DAYS_PER_WEEK) == -weeks_back, row_count))
        for weeks_back, weight in enumerate(_LEVEL_WEIGHTS, start=1)
    )
    in_profile_window = day.between(-_PROFILE_WEEKS * _DAYS_PER_WEEK, -1)
    weekday_shares = [
        (
            total(
                when(
                    in_profile_window & (pmod(day, _DAYS_PER_WEEK) == weekday),
                    row_count,
                )
            )
            + _PRIOR_ROWS
        )
        / (total(when(in_profile_window, row_count)) + _PRIOR_ROWS * _DAYS_PER_WEEK)
        for weekday in range(_DAYS_PER_WEEK)
    ]
    channel_stats = daily_counts.groupBy("channel").agg(
        bool_or(day < 0).alias("known"),
        weekly_level.alias("level"),
        array(*weekday_shares).alias("shares"),
        map_from_entries(
            collect_list(when(day.between(0, horizon - 1), struct(day, row_count)))
        ).alias("actuals"),
    )
    forecast_days = channel_stats.where("known").withColumn(
        "day", explode(sequence(lit(0), lit(horizon - 1)))
    )
    return forecast_days.select(
        "channel",
        date_add(lit(start), day).alias("load_date"),
        zeroifnull(try_element_at("actuals", day)).alias("actual_rows"),
        (col("level") * get("shares", pmod(day, _DAYS_PER_WEEK))).alias(
            "forecast_rows"
        ),
    )


def daily_volume_forecast(
    spark: SparkSession, tables_dir: str, as_of: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily transaction volume per channel for capacity planning."""
    return forecast_volume(read_stored_transactions(spark, tables_dir), as_of)
