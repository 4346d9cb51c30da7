"""Find pairs of people who co-occur on several days, avoiding a quadratic self-join on large groups.

Only small groups are self-joined. A large group is split repeatedly by its members' later visits, until each subgroup
is small or has met on enough days for all of its pairs to qualify. Meetings in large groups are then looked up for
those candidate pairs only. Nothing is capped or sampled, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_distinct,
    element_at,
    greatest,
    least,
    lit,
    struct,
)

from milewright.operators.joins import lookup_join, pair_join
from milewright.sources.scratch import materialize

_EVENT_KEYS = ["day", "place"]


def find_repeated_meetings(
    visits: DataFrame, min_days: int, size_threshold: int = 16
) -> DataFrame:
    """Return the pairs ``a`` < ``b`` that were at the same place on at least ``min_days`` days.

    ``visits`` has the non-null columns ``person``, ``day`` and ``place``. Each output row has the pair's number of
    ``meetings`` and of distinct ``days``, plus its ``first_day`` and ``last_day``.
    """
    visits = _drop_singleton_groups(
        visits.select("person", *_EVENT_KEYS).distinct(), _EVENT_KEYS
    )
    is_small = col("size") <= size_threshold
    left, right = (
        visits.where(is_small).select(col("person").alias(side), *_EVENT_KEYS)
        for side in "ab"
    )
    meetings = (
        left.join(right, _EVENT_KEYS).where(col("a") < col("b")).select("a", "b", "day")
    )
    if not (large_groups := visits.where(~is_small)).isEmpty():
        meetings = meetings.unionByName(
            _find_large_group_meetings(
                large_groups, meetings.select("a", "b"), min_days, size_threshold
            )
        )
    pairs = meetings.groupBy("a", "b").agg(
        count("*").alias("meetings"),
        count_distinct("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return pairs.where(col("days") >= min_days)


def _drop_singleton_groups(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Drop single-row groups and add the group ``size`` to the remaining rows."""
    df = materialize(df)
    group_sizes = (
        df.groupBy(*group_keys).agg(count("*").alias("size")).where(col("size") > 1)
    )
    return materialize(lookup_join(df, group_sizes, group_keys, "inner"))


def _find_large_group_meetings(
    visits: DataFrame, known_pairs: DataFrame, min_days: int, size_threshold: int
) -> DataFrame:
    """Return all large-group meetings of ``known_pairs`` and of pairs that may qualify through large groups alone.

    For each pair, the visits of the person with fewer visits are used to probe those of the other.
    """
    counts = visits.groupBy("person").agg(count("*").alias("visit_count"))
    eligible_visits = lookup_join(
        visits, counts.where(col("visit_count") >= min_days), ["person"], "inner"
    )
    candidates = _iter_large_group_candidates(eligible_visits, min_days, size_threshold)
    pairs = materialize(
        reduce(DataFrame.unionByName, candidates, known_pairs).distinct()
    )
    for side in "ab":
        ranks = counts.select(
            col("person").alias(side),
            struct("visit_count", "person").alias(f"rank_{side}"),
        )
        pairs = lookup_join(pairs, ranks, [side], "inner")
    less_active, more_active = (
        func("rank_a", "rank_b")["person"].alias("person") for func in (least, greatest)
    )
    probes = pair_join(pairs.select("*", less_active), visits, ["person"]).select(
        "a", "b", more_active, *_EVENT_KEYS
    )
    return lookup_join(probes, visits, ["person", *_EVENT_KEYS], "left_semi").select(
        "a", "b", "day"
    )


def _iter_large_group_candidates(
    visits: DataFrame, min_days: int, size_threshold: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate pairs that cover every pair sharing a large group on ``min_days`` days.

    A person whose visit count far exceeds the group size is paired with the whole group, which is cheaper than
    joining to each of that person's later visits.
    """
    next_visits = visits.select("person", struct(*_EVENT_KEYS).alias("next"))
    groups = visits.select(
        "person", "visit_count", "size", array(struct(*_EVENT_KEYS)).alias("shared")
    )
    should_pair = col("size") <= greatest(
        lit(size_threshold), col("visit_count") / size_threshold
    )
    for _ in range(min_days - 1):
        if groups.isEmpty():
            return
        yield _pair_by_shared_events(groups.where(should_pair), groups)
        expanded = pair_join(
            groups.where(~should_pair).drop("size"), next_visits, ["person"]
        )
        later_visits = expanded.where(col("next.day") > element_at("shared", -1)["day"])
        subgroups = later_visits.withColumn(
            "shared", array_append("shared", col("next"))
        ).drop("next")
        groups = _drop_singleton_groups(subgroups, ["shared"])
    yield _pair_by_shared_events(groups, groups)


def _pair_by_shared_events(subset: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each person in ``subset`` with everyone else in ``groups`` who has the same ``shared`` events."""
    others = groups.select("shared", col("person").alias("other"))
    pairs = pair_join(subset.select("shared", "person"), others, ["shared"]).where(
        col("person") != col("other")
    )
    return pairs.select(
        least("person", "other").alias("a"), greatest("person", "other").alias("b")
    )
