"""Estimates from mergeable sketches whose size does not grow with the number of input rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    upper,
)

from milewright.functions.values import (
    normalize_channel,
    normalize_route,
    has_customer_id,
    truncate_to_month,
    all_not_null,
)
from milewright.operators.bloom import build_bloom_filter, probe_bloom_filter
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.parsing.feeds import parse_feeds, read_feeds
from milewright.sources.outputs import OverwriteTable
from milewright.sources.scratch import resolve_output_folder

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_GROUPS = 1024


def build_member_sketches(
    transactions: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of members per channel and month: by default at most 16 KB, with 0.8% error."""
    member_transactions = transactions.where(
        has_customer_id() & all_not_null("transaction_date")
    )
    return member_transactions.groupBy(
        normalize_channel(), truncate_to_month("transaction_date").alias("month")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("customer_id", log2_registers).alias("sketch"),
    )


def estimate_members_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct member estimates for each month, each year and all time."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("channel", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_members"),
        )
    )


def estimate_points_quantiles(
    transactions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of points per route, within a relative ``rank_error``."""
    quantiles = percentile_approx(
        "earned_points", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    route_stats = (
        transactions.where(all_not_null("departure", "arrival", "earned_points"))
        .groupBy(*normalize_route())
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
    )
    return route_stats.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)}
    ).drop("quantiles")


def find_heavy_hitters(
    transactions: DataFrame, min_share: float = 0.005, count_error: float = 0.0005
) -> DataFrame:
    """Find members, flights and routes with more than ``min_share`` of all rows, in one pass with no shuffle by item.

    A frequent-items sketch with k counters overestimates a count by at most 3.5 / k of the rows and never
    underestimates it. So there are no false negatives, and false positives are within ``count_error`` of the threshold.
    """
    departure, arrival = normalize_route()
    dimensions = {
        "member": col("customer_id"),
        "flight": upper("flight_no"),
        "route": concat(departure, lit("-"), arrival),
    }
    max_heavy_hitters = math.ceil(1 / (min_share - count_error))
    num_counters = math.ceil(3.5 / count_error)
    # Merge sketches in two stages, so that no task receives one from every input partition.
    merge_group = (spark_partition_id() % _MERGE_GROUPS).alias("merger")
    sketches = [
        call_function("approx_top_k_accumulate", col(name), lit(num_counters)).alias(
            name
        )
        for name in dimensions
    ]
    merged_sketches = {
        name: call_function("approx_top_k_combine", col(name), lit(num_counters))
        for name in dimensions
    }
    top_k_estimates = [
        call_function(
            "approx_top_k_estimate", merged_sketches[name], lit(max_heavy_hitters)
        ).alias(name)
        for name in dimensions
    ]
    return (
        transactions.select(
            merge_group, *[column.alias(name) for name, column in dimensions.items()]
        )
        .groupBy("merger")
        .agg(count("*").alias("rows"), *sketches)
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("all_rows"), *top_k_estimates)
        .unpivot("all_rows", list(dimensions), "dimension", "top")
        .select("all_rows", "dimension", inline("top"))
        .where((col("item") != "") & (col("count") > col("all_rows") * min_share))
        .select("dimension", "item", col("count").alias("approx_count"))
    )


def screen_references(landed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each landed reference with its row count and ``maybe_stored``, using only the given Bloom filter."""
    reference_counts = landed.groupBy("transaction_ref").agg(
        count("transaction_ref").alias("landed_rows")
    )
    return probe_bloom_filter(
        reference_counts.where(col("landed_rows") > 0),
        "transaction_ref",
        bloom_filter,
        "maybe_stored",
    )


def approx_active_members(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct active members per channel by month, year and all time from stored monthly sketches.

    The sketches are written to the ``member_sketches`` table under ``folder``.
    """
    table = OverwriteTable(
        spark,
        f"{resolve_output_folder(spark, folder, 'approx_active_members')}/member_sketches",
    )
    return estimate_members_by_period(
        table.replace(
            build_member_sketches(read_stored_transactions(spark, tables_dir))
        )
    )


def approx_points_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of earned points on every route."""
    return estimate_points_quantiles(read_stored_transactions(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the members, flights and routes that account for more than 0.5% of all rows."""
    return find_heavy_hitters(read_stored_transactions(spark, tables_dir))


def approx_known_refs(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Check landed references against a Bloom filter of all stored ones, to flag replays with no false negatives.

    The filter is written to the ``reference_filter`` table under ``folder``, at about two bytes per reference.
    """
    table = OverwriteTable(
        spark,
        f"{resolve_output_folder(spark, folder, 'approx_known_refs')}/reference_filter",
    )
    bloom_filter = table.replace(
        build_bloom_filter(
            read_stored_transactions(spark, tables_dir), "transaction_ref"
        )
    )
    return screen_references(parse_feeds(read_feeds(spark, tables_dir)), bloom_filter)
