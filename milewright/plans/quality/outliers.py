"""Detect transactions whose earned points are outliers for their route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from milewright.functions.values import normalize_route, all_not_null
from milewright.operators.aggregates import compute_exact_percentiles
from milewright.operators.joins import lookup_join
from milewright.plans.curation.current import read_stored_transactions
from milewright.sources.scratch import materialize

_ROUTE_KEY = ["departure", "arrival"]


def find_points_outliers(
    transactions: DataFrame, mad_threshold: int = 6, min_rows: int = 10
) -> DataFrame:
    """Return rows with points more than ``mad_threshold`` median absolute deviations (MAD) from the route median.

    The exact median and the MAD both come from one histogram of points per route, so the rows themselves are never
    sorted or shuffled. Routes with fewer than ``min_rows`` rows are skipped.
    """
    credits = transactions.where(all_not_null(*_ROUTE_KEY, "earned_points")).select(
        "transaction_ref", "customer_id", *normalize_route(), "earned_points"
    )
    histogram = materialize(credits.groupBy(*_ROUTE_KEY, "earned_points").count())
    medians = compute_exact_percentiles(
        histogram, _ROUTE_KEY, "earned_points", {"route_median": 50}
    )
    eligible_routes = medians.where(col("row_count") >= min_rows).drop("row_count")

    abs_deviation = F.abs(col("earned_points").cast("bigint") - col("route_median"))
    deviation_histogram = (
        lookup_join(histogram, eligible_routes, _ROUTE_KEY, "inner")
        .groupBy(*eligible_routes.columns, abs_deviation.alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    route_stats = compute_exact_percentiles(
        deviation_histogram, eligible_routes.columns, "distance", {"route_spread": 50}
    ).drop("row_count")
    return (
        lookup_join(credits, route_stats, _ROUTE_KEY, "inner")
        .where(abs_deviation > mad_threshold * greatest("route_spread", lit(1)))
        .select(*credits.columns, "route_median", "route_spread")
    )


def points_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag points that are outliers for their route, such as inflated, negative or comma-truncated values."""
    return find_points_outliers(read_stored_transactions(spark, tables_dir))
