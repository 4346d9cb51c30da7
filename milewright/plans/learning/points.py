"""Impute points for transactions whose value could not be parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    upper,
    when,
)

from milewright.functions import extras
from milewright.functions.values import normalize_route, all_not_null
from milewright.operators.aggregates import compute_exact_percentiles
from milewright.operators.joins import lookup_join
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.curation.enrichment import with_extras
from milewright.plans.learning.evaluation import is_held_out, report_evaluation
from milewright.sources.scratch import materialize

_OUTPUT_COLUMNS = ("transaction_ref", "customer_id", "flight_no", "earned_points")
_FACTOR_STEPS = 1000
_MIN_ROWS_PER_FACTOR = 20


def estimate_points(transactions_df: DataFrame) -> DataFrame:
    """Return the missing and held-out rows with ``estimated_points`` and the global median as ``baseline``.

    The base estimate is the city-pair median, falling back to the flight median and then the global median. It is
    scaled by the median points-to-base ratio for the cabin and tier. Medians are robust to inflated and truncated values.
    """
    role = (
        when(col("earned_points").isNull(), "missing")
        .when(is_held_out(), "held_out")
        .otherwise("training")
    )
    route_cols = normalize_route()
    features_df = materialize(
        with_extras(transactions_df, extras.cabin, extras.tier).select(
            *_OUTPUT_COLUMNS,
            role.alias("role"),
            when(
                all_not_null("departure", "arrival"),
                concat_ws("-", least(*route_cols), greatest(*route_cols)),
            ).alias("pair"),
            upper("flight_no").alias("flight"),
            format_string("%s/%s", "cabin", "tier").alias("fare_class"),
        )
    )
    is_training = col("role") == "training"
    points = col("earned_points")
    base = col("base")
    training_df = features_df.where(is_training)
    global_stats = _compute_medians(training_df, "role", points, "median").first()
    for key in ("pair", "flight"):
        features_df = lookup_join(
            features_df,
            _compute_medians(training_df, key, points, f"{key}_median"),
            [key],
        )
    features_df = features_df.withColumn(
        "baseline", lit(float(global_stats.median) if global_stats else 0.0)
    )
    features_df = features_df.withColumn(
        "base", coalesce("pair_median", "flight_median", "baseline")
    )

    scaled_ratio = F.round(try_divide(points, base) * _FACTOR_STEPS).cast("bigint")
    factors_df = _compute_medians(
        features_df.where(is_training & (base > 0)),
        "fare_class",
        scaled_ratio,
        "factor",
        _MIN_ROWS_PER_FACTOR,
    )
    estimate = base * coalesce(col("factor") / _FACTOR_STEPS, lit(1.0))
    return lookup_join(
        features_df.where(~is_training), factors_df, ["fare_class"]
    ).select(*_OUTPUT_COLUMNS, "role", estimate.alias("estimated_points"), "baseline")


def compute_median_absolute_errors(estimates_df: DataFrame) -> DataFrame:
    """Compute the median absolute error of the estimates and the baseline on held-out rows."""

    def median_absolute_error(prediction_col: str) -> Column:
        return percentile_approx(F.abs(col(prediction_col) - col("earned_points")), 0.5)

    return estimates_df.where(col("role") == "held_out").agg(
        count("*").alias("held_out_rows"),
        median_absolute_error("estimated_points").alias("median_absolute_error"),
        median_absolute_error("baseline").alias("baseline_error"),
    )


def estimate_missing_points(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Impute missing points from similar transactions and report the held-out error."""
    estimates_df = estimate_points(
        read_stored_transactions(spark, tables_dir, spread=True)
    )
    report_evaluation(
        compute_median_absolute_errors(estimates_df), "estimate_missing_points", folder
    )
    return estimates_df.drop("baseline")


def _compute_medians(
    df: DataFrame, key: str, value: Column, output_col: str, min_rows: int = 1
) -> DataFrame:
    counts_df = df.where(all_not_null(key)).groupBy(key, value.alias("value")).count()
    return (
        compute_exact_percentiles(counts_df, [key], "value", {output_col: 50})
        .where(col("row_count") >= min_rows)
        .select(key, output_col)
    )
