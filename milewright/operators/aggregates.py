"""Per-key aggregations that use map-side partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, struct, when

_BLOCK_BITS = 16


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order`` with nulls first, plus any extra aggregates."""
    first_row = F.min(_build_ordering_struct(df, keys, order)).alias("_row")
    return _flatten_row_struct(df.groupBy(*keys).agg(first_row, *extra_aggs))


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order`` with nulls first, plus any extra aggregates."""
    last_row = F.max(_build_ordering_struct(df, keys, order)).alias("_row")
    return _flatten_row_struct(df.groupBy(*keys).agg(last_row, *extra_aggs))


def get_most_frequent(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's mode as ``top_value``, along with ``top_count``, ``row_count`` and ``distinct_values``.

    ``counts_df`` is a histogram produced by ``groupBy(*keys, value_col).count()``. Ties resolve to the smallest value.
    """
    count_aggs = (
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_values"),
    )
    return get_first_row_per_key(
        counts_df.withColumn("rarity", -col("count")),
        keys,
        ["rarity", value_col],
        *count_aggs
    ).select(
        *keys,
        "row_count",
        "distinct_values",
        col(value_col).alias("top_value"),
        col("count").alias("top_count")
    )


def compute_exact_percentiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per key, along with ``row_count``.

    ``percentiles`` maps each output column name to a percentile, which selects the value at rank
    ceil(percentile * n / 100). ``counts_df`` is a histogram produced by ``groupBy(*keys, value_col).count()``, and
    ``extra_aggs`` are additional aggregates over it.

    Cumulative counts are computed within blocks of 65,536 consecutive values and then across blocks, so for 32-bit
    values no window partition exceeds 65,536 rows, regardless of key skew.
    """
    blocked_df = counts_df.withColumn(
        "_block", struct(*keys, shiftright(value_col, _BLOCK_BITS).alias("_number"))
    )
    key_window = Window.partitionBy(*[col("_block")[name] for name in keys])
    offsets_df = (
        blocked_df.groupBy("_block")
        .agg(F.sum("count").alias("size"))
        .select(
            "_block",
            (F.sum("size").over(key_window.orderBy("_block")) - col("size")).alias(
                "_before"
            ),
            F.sum("size").over(key_window).alias("_total"),
        )
    )
    rank_in_block = F.sum("count").over(Window.partitionBy("_block").orderBy(value_col))
    ranked_df = blocked_df.join(offsets_df, "_block").withColumn(
        "_position", col("_before") + rank_in_block
    )
    percentile_aggs = [
        F.min(
            when(col("_position") * 100 >= col("_total") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked_df.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), *percentile_aggs, *extra_aggs
    )


def _build_ordering_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Build a sortable struct of the non-key columns: ``order`` first, then the rest as deterministic tie-breakers."""
    return struct(
        *[name for name in dict.fromkeys([*order, *df.columns]) if name not in keys]
    )


def _flatten_row_struct(df: DataFrame) -> DataFrame:
    return df.select(*["_row.*" if name == "_row" else name for name in df.columns])
