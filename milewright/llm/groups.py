"""Operations on skewed groups, where a single group may contain a third of the table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, when, zeroifnull

from milewright.functions.values import total
from milewright.operators.joins import lookup_join
from milewright.operators.ordered import OrderedScan
from milewright.session import get_task_rows

_MAX_SKEWED_GROUPS = 10_000
_PRIORITY_BANDS = 256


def join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, size_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized table with one narrow row per ``join_key`` and its row count in ``size_col``.

    At most 10,000 groups can each contain 1/10,000 of all rows. These skewed groups are broadcast, so their rows are
    never shuffled and the remaining shuffle is balanced. ``how`` is ``inner`` or ``left``.
    """
    max_broadcast_groups = min(_MAX_SKEWED_GROUPS, get_task_rows(df.sparkSession))
    group_count, row_count = groups.agg(count("*"), total(col(size_col))).first()
    if group_count <= max_broadcast_groups:
        return df.join(broadcast(groups), join_key, how)
    is_skewed = col(size_col) >= row_count / max_broadcast_groups
    skewed_groups = groups.where(is_skewed)
    unskewed_rows = df.join(
        broadcast(skewed_groups.select(join_key)), join_key, "left_anti"
    )
    return df.join(broadcast(skewed_groups), join_key).unionByName(
        unskewed_rows.join(groups.where(~is_skewed), join_key, how)
    )


def compute_budget_cutoffs(df: DataFrame) -> DataFrame:
    """Compute the priority ``cutoff`` that brings each ``group`` closest to its ``budget``.

    ``df`` is a materialized table of ``group``, ``budget``, ``amount`` and a ``priority`` from 0 to 1. Rows are
    selected in ascending priority, with ties taken together, while at least half of the next amount fits. ``first``
    is the minimum priority in the last band reached. Groups without a positive budget are omitted.

    Amounts are summed by priority band to find the band where the budget runs out, so only that band needs sorting.
    """
    banded = df.withColumn("band", floor(col("priority") * _PRIORITY_BANDS))
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff_bands = (
        banded.groupBy("group", "budget", "band")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "left", col("budget") - zeroifnull(F.sum("amount").over(preceding_window))
        )
        .where(col("left") > 0)
        .groupBy("group")
        .agg(F.max("band").alias("band"), F.min("left").alias("left"))
    )
    cutoff_band_rows = lookup_join(banded, cutoff_bands, ["group", "band"], "inner")
    priority_totals = cutoff_band_rows.groupBy("group", "band", "left", "priority").agg(
        F.sum("amount").alias("amount")
    )
    running_totals = (
        OrderedScan.over(priority_totals, ["group"], ["priority"])
        .with_running_sums(spent=col("amount"))
        .rows
    )
    fits_budget = col("spent") - col("amount") / 2 <= col("left")
    below_band = col("band") / _PRIORITY_BANDS - 2.0**-53
    return running_totals.groupBy("group").agg(
        F.max(when(fits_budget, col("priority")).otherwise(below_band)).alias("cutoff"),
        F.min("priority").alias("first"),
    )
