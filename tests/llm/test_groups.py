"""Test joins and budget cutoffs for skewed groups."""

from pyspark.sql.functions import col, spark_partition_id, when

from milewright.llm.groups import join_groups, compute_budget_cutoffs
from tests.support import make_df, collect_sorted_tuples


def test_join_groups_matches_standard_join(spark, either_limits):
    df = spark.range(300).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 40).otherwise(-1)
    )
    groups = df.where("key != 7").groupBy("key").count()
    for how in ("inner", "left"):
        assert collect_sorted_tuples(
            join_groups(df, groups, "key", "count", how)
        ) == collect_sorted_tuples(df.join(groups, "key", how))


def test_hot_key_rows_stay_distributed_across_partitions(spark, tight_limits):
    df = spark.range(3000, numPartitions=4).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(-1)
    )
    joined = join_groups(df, df.groupBy("key").count(), "key", "count")
    assert (
        joined.withColumn("task", spark_partition_id())
        .where("key = -1")
        .select("task")
        .distinct()
        .count()
        == 4
    )


def test_cutoff_selects_rows_while_half_of_next_amount_fits_budget(spark):
    budgets = {"none": 0, "under_half": 4, "one": 14, "ties": 20, "all": 999}
    rows = [
        (group, budget, 10, priority)
        for group, budget in budgets.items()
        for priority in (0.1, 0.5, 0.5, 0.5001)
    ]
    candidates = make_df(
        spark, rows, "group string, budget long, amount long, priority double"
    )
    selected_counts = (
        candidates.join(compute_budget_cutoffs(candidates), "group")
        .where("priority <= cutoff")
        .groupBy("group")
        .count()
    )
    assert collect_sorted_tuples(selected_counts) == [
        ("all", 4),
        ("one", 1),
        ("ties", 3),
    ]
