"""Frequent itemset mining of services and perks that co-occur in a transaction."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    json_object_keys,
    size,
    sort_array,
    when,
)

from milewright.functions.json_text import is_json_object
from milewright.plans.curation.current import get_current_transactions, read_current
from milewright.schema import TEXT_FEED
from milewright.sources.scratch import materialize


def find_frequent_attribute_sets(
    transactions: DataFrame, min_support_pct: int = 1
) -> DataFrame:
    """Find attribute key sets in at least ``min_support_pct`` percent of current text transactions, with exact counts."""
    attributes = col("additional_data")
    keys = when(
        is_json_object(attributes), array_distinct(json_object_keys(attributes))
    ).otherwise(array())
    current = get_current_transactions(transactions, ["additional_data", "source_type"])
    baskets = materialize(
        current.where(col("source_type") == TEXT_FEED).select(keys.alias("items"))
    )
    basket_count = baskets.count()
    # FPGrowth rounds its threshold in floating point, so lower minSupport slightly and apply the exact filter after.
    fp_growth = FPGrowth(itemsCol="items", minSupport=min_support_pct / 100 * 0.999)
    itemsets = fp_growth.fit(baskets).freqItemsets.where(
        col("freq") * 100 >= basket_count * min_support_pct
    )
    return itemsets.select(
        array_join(sort_array("items"), ",").alias("attributes"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )


def frequent_attribute_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find services and perks that frequently co-occur in a transaction, to inform bundle design."""
    return find_frequent_attribute_sets(read_current(spark, tables_dir))
