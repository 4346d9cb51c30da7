"""A split-block Bloom filter stored as a table, so it can scale beyond a single machine.

Each value hashes to one block of eight 64-bit words and sets one bit in each word (Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters", 2007). The filter is built with an aggregation and probed with a join on the
block index.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from milewright.functions.values import all_of

_WORDS = tuple(f"word_{number}" for number in range(8))
_WORD_BITS = 64


def build_bloom_filter(
    df: DataFrame, value_col: str, bits_per_value: int = 14
) -> DataFrame:
    """Build a Bloom filter of a column's non-null values. The default size gives a false positive rate near 0.2%."""
    values_df = df.select(value_col).where(col(value_col).isNotNull())
    distinct_count = values_df.agg(approx_count_distinct(value_col)).first()[0]
    block_count = max(
        1, math.ceil(distinct_count * bits_per_value / (len(_WORDS) * _WORD_BITS))
    )
    return (
        values_df.groupBy(_block_index(value_col, block_count).alias("block"))
        .agg(*[bit_or(_bit_mask(value_col, word)).alias(word) for word in _WORDS])
        .withColumn("block_count", lit(block_count).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, value_col: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the membership flag ``output_col`` to rows with distinct values. False means definitely not in the filter."""
    first_block = bloom_df.select("block_count").first()
    block_count = first_block.block_count if first_block else 1
    all_bits_set = all_of(
        col(word).bitwiseAND(_bit_mask(value_col, word)) != 0 for word in _WORDS
    )
    joined_df = df.join(
        bloom_df, _block_index(value_col, block_count) == col("block"), "left"
    )
    return joined_df.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def _block_index(value_col: str, block_count: int) -> Column:
    return pmod(xxhash64(value_col), lit(block_count))


def _bit_mask(value_col: str, word: str) -> Column:
    bit_index = pmod(xxhash64(lit(word), value_col), lit(_WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
