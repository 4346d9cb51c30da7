"""Compare the generic operators with brute-force implementations on skewed inputs."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    posexplode,
    repeat,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from milewright.operators.aggregates import (
    compute_exact_percentiles,
    get_first_row_per_key,
    get_last_row_per_key,
)
from milewright.operators.bloom import build_bloom_filter, probe_bloom_filter
from milewright.operators.cooccurrence import count_cooccurrences
from milewright.operators.graphs import (
    connected_components,
    compute_hop_counts,
    page_rank,
)
from milewright.operators.joins import has_skewed_key, lookup_join, narrow_to, pair_join
from milewright.operators.meetings import find_repeated_meetings
from milewright.operators.ordered import OrderedScan, as_of_join
from milewright.plans.programme import airport_hub_rank
from milewright.session import BROADCAST_BYTES, TASK_ROWS
from tests.support import (
    LOW_THRESHOLD_SETTINGS,
    configured,
    make_df,
    get_physical_plan,
    get_sample_dir,
    read_table_rows,
    collect_sorted_tuples,
)

HIGH_PARALLELISM_SETTINGS = {
    TASK_ROWS: "500",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


def make_skewed_rows(num_rows: int, seed: int = 0) -> list[tuple]:
    """Generate (key, position, value) rows that include nulls, with about half having the key ``hot``."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + [None, "", *"abcdef"]
    return [
        (rng.choice(keys), position, rng.choice([None, None, -3, 5, 2**31 - 1]))
        for position in range(num_rows)
    ]


def make_skewed_df(spark, num_rows: int):
    """Create a DataFrame in which a third of the rows have the key 0."""
    return spark.range(num_rows, numPartitions=4).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


def largest_task_share(df) -> float:
    tasks_df = df.select(
        spark_partition_id().alias("task"), xxhash64(*df.columns).alias("all_columns")
    )
    partition_sizes = [
        row.size
        for row in tasks_df.groupBy("task")
        .agg(F.count("*").alias("size"), F.max("all_columns"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def exact_page_rank(weights: dict[tuple, int]) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T,
                [0.15 / len(nodes)] * len(nodes),
            ),
        )
    )


def test_first_and_last_row_per_key_return_whole_rows_and_sort_nulls_first(spark):
    df = make_df(
        spark,
        [("k", None, "z"), ("k", 2, None), ("k", 1, "a")],
        "key string, time int, value string",
    )
    assert collect_sorted_tuples(get_first_row_per_key(df, ["key"], ["time"])) == [
        ("k", None, "z")
    ]
    assert collect_sorted_tuples(get_last_row_per_key(df, ["key"], ["time"])) == [
        ("k", 2, None)
    ]


@pytest.mark.parametrize("hot", [0, None])
def test_only_the_hot_key_is_flagged_as_skewed(spark, hot):
    df = make_skewed_df(spark, 30_000).replace(0, hot, "key")
    is_skewed = has_skewed_key(df, ["key"], 8)
    assert collect_sorted_tuples(df.where(is_skewed).groupBy("key").count()) == [
        (hot, 10_000)
    ]
    assert df.where(~is_skewed).count() == 20_000


def test_percentiles_are_exact_across_blocks(spark):
    rng = random.Random(1)
    keys = [key for key, _, _ in make_skewed_rows(500)]
    rows = [
        (key, rng.choice([7, rng.randint(-9, 9), rng.randrange(-(2**31), 2**31)]))
        for key in keys
    ]
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    counts_df = (
        make_df(spark, rows, "key string, value int").groupBy("key", "value").count()
    )
    actual = compute_exact_percentiles(
        counts_df, ["key"], "value", percentiles
    ).collect()
    assert {row.key for row in actual} == {key for key, _ in rows}
    for row in actual:
        values = sorted(value for key, value in rows if key == row.key)
        assert row[1:] == (
            len(values),
            *[
                values[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ],
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_limits, how):
    df = make_df(
        spark, make_skewed_rows(100) * 2, "key string, position int, value int"
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_pair_join_matches_plain_join(spark, either_limits):
    left_df = make_df(spark, make_skewed_rows(30) * 2, "key string, a int, b int")
    right_df = make_df(spark, make_skewed_rows(50, seed=1), "key string, c int, d int")
    assert collect_sorted_tuples(
        pair_join(left_df, right_df, ["key"])
    ) == collect_sorted_tuples(left_df.join(right_df, "key"))


def test_joins_match_int_keys_to_long_keys(spark, either_limits):
    int_key_df = make_skewed_df(spark, 90).withColumn("key", col("key").cast("int"))
    long_key_df = spark.range(90).toDF("key")
    assert [
        join(int_key_df, long_key_df, ["key"]).count()
        for join in (pair_join, narrow_to)
    ] == [90, 90]
    assert lookup_join(int_key_df, long_key_df, ["key"], "inner").count() == 90


def test_broadcast_decision_uses_uncompressed_lookup_size(spark, tight_limits):
    def uses_broadcast_join(text_length: int) -> bool:
        lookup_df = spark.range(100).withColumn(
            "text", struct(repeat(lit("x"), text_length))
        )
        return "BroadcastHashJoin" in get_physical_plan(
            lookup_join(spark.range(5), lookup_df, ["id"])
        )

    with configured(spark, {BROADCAST_BYTES: "100000"}):
        assert uses_broadcast_join(10) and not uses_broadcast_join(10_000)


def test_key_prefilter_is_skipped_when_keys_exceed_broadcast_threshold(spark):
    with configured(spark, {BROADCAST_BYTES: "100"}):
        assert collect_sorted_tuples(
            narrow_to(spark.range(99), spark.range(2), ["id"])
        ) == [(0,), (1,)]
        assert narrow_to(spark.range(99), spark.range(50), ["id"]).count() == 99


def test_hot_key_rows_are_spread_across_partitions(spark, tight_limits):
    df = make_skewed_df(spark, 30_000)
    with configured(spark, HIGH_PARALLELISM_SETTINGS):
        counts_df = df.groupBy("key").count()
        assert largest_task_share(df.join(counts_df, "key")) > 0.33
        assert largest_task_share(lookup_join(df, counts_df, ["key"])) < 0.15
        assert (
            largest_task_share(
                OrderedScan.over(df, ["key"], ["id"]).with_running_sums(n=lit(1)).rows
            )
            < 0.15
        )
        small_df = make_skewed_df(spark, 900)
        assert (
            largest_task_share(
                pair_join(small_df, small_df.withColumnRenamed("id", "other"), ["key"])
            )
            < 0.2
        )


def test_ordered_scan_carries_sums_and_values_across_slices(spark, either_limits):
    rows = make_skewed_rows(300)
    running_sums = Counter()
    latest_by_key = {}
    expected = []
    for key, position, value in rows:
        running_sums[key] += value or 0
        expected.append((position, running_sums[key], latest_by_key.get(key)))
        if position % 40 == 0:
            latest_by_key[key] = position
    scan = OrderedScan.over(
        make_df(spark, rows[::-1], "key string, position int, value int"),
        ["key"],
        ["position"],
    )
    sparse_col = when(col("position") % 40 == 0, col("position"))
    result_df = (
        scan.with_running_sums(total=col("value"))
        .with_previous("previous", sparse_col)
        .rows
    )
    assert collect_sorted_tuples(result_df, "position", "total", "previous") == expected


def test_task_retries_do_not_change_results(spark, tight_limits):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("the executor is gone")

    def run_join_and_scan(df):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        return collect_sorted_tuples(
            OrderedScan.over(joined_df, ["key"], ["id"])
            .with_running_sums(number=lit(1))
            .rows
        )

    input_df = make_skewed_df(spark, 300)
    assert run_join_and_scan(
        input_df.mapInArrow(fail_first_attempt, input_df.schema)
    ) == run_join_and_scan(input_df)


def test_as_of_join_returns_latest_change_at_or_before_row_time(spark, either_limits):
    left_rows = [
        (key, position // 4 if value else None)
        for key, position, value in make_skewed_rows(200)
    ]
    changes = [
        (key, time, f"{key}@{time:02}") for key in ("hot", "a") for time in (5, 6, 30)
    ]

    def get_latest_state(key, time):
        return max(
            (
                state
                for k, t, state in changes
                if k == key and time is not None and t <= time
            ),
            default=None,
        )

    left_df = make_df(spark, left_rows, "key string, time int")
    joined_df = as_of_join(
        left_df,
        make_df(spark, changes, "key string, time int, state string"),
        ["key"],
        "time",
    )
    assert Counter(collect_sorted_tuples(joined_df)) == Counter(
        (key, time, get_latest_state(key, time)) for key, time in left_rows
    )


def test_connected_components_handle_long_chains_and_hubs_across_partitions(
    spark, either_limits
):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1500, n) for n in range(1000, 1200)]
        + [(2000, 2001), (2001, 2000)]
    )
    result_df = connected_components(
        make_df(spark, edges, "src int, dst int").repartition(7)
    )
    components = [list(range(301)), [*range(1000, 1200), 1500], [2000, 2001]]
    assert collect_sorted_tuples(result_df) == [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


def test_hop_counts_match_floyd_warshall(spark, either_limits):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(9)] + [
        (rng.randrange(9, 16), rng.randrange(9, 16)) for _ in range(25)
    ]
    hops = np.full((16, 16), np.inf)
    hops[tuple(zip(*edges))] = 1
    for via in range(16):
        hops = np.minimum(hops, hops[:, [via]] + hops[[via], :])
    expected = [
        (src, dst, count)
        for (src, dst), count in np.ndenumerate(hops)
        if src != dst and count < np.inf
    ]
    assert (
        collect_sorted_tuples(
            compute_hop_counts(make_df(spark, edges, "src int, dst int"))
        )
        == expected
    )


def test_page_rank_matches_exact_solution_with_one_or_many_blocks(spark, either_limits):
    rng = random.Random(3)
    weights = {
        (rng.randrange(6), rng.randrange(8)): rng.randint(1, 9) for _ in range(30)
    }
    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "src int, dst int, weight int",
    )
    assert dict(page_rank(edges_df, tolerance=1e-4).collect()) == pytest.approx(
        exact_page_rank(weights), abs=1e-4
    )


def test_airport_hub_rank_is_weighted_by_leg_count(spark, odd_dir):
    for tables_dir in (odd_dir, get_sample_dir("sf0.001")):
        airport_pairs = [
            (row["departure"], row["arrival"])
            for row in read_table_rows(tables_dir, "processed_txns")
        ]
        legs = [
            (a.upper(), b.upper())
            for a, b in airport_pairs
            if None not in (a, b) and a.upper() != b.upper()
        ]
        departures, arrivals = map(Counter, zip(*legs))
        assert collect_sorted_tuples(airport_hub_rank(spark, tables_dir)) == [
            (
                airport,
                departures[airport],
                arrivals[airport],
                pytest.approx(rank, rel=1e-8),
            )
            for airport, rank in exact_page_rank(Counter(legs)).items()
        ]


@pytest.mark.parametrize("band_width", [3, 256])
def test_cooccurrences_are_counted_within_and_across_bands(spark, band_width):
    rng = random.Random(4)
    baskets = [rng.sample("abcdefghijZé", rng.randrange(7)) for _ in range(200)]
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    counts_df = count_cooccurrences(
        make_df(spark, zip(baskets), "items array<string>"), "items", band_width
    )
    assert {(a, b): count for a, b, count in counts_df.collect()} == expected


@pytest.mark.parametrize(
    "small_group, limits", [(3, {}), (3, LOW_THRESHOLD_SETTINGS), (100, {})]
)
def test_repeated_meetings_match_brute_force(spark, small_group, limits):
    rng = random.Random(5)
    events = [(day, place) for day in range(12) for place in "wxyz"]
    events_by_person = {
        person: set(rng.choices(events, [8, 3, 1, 1] * 12, k=rng.randrange(9)))
        for person in range(60)
    }
    events_by_person |= {20: set(events), 40: set(events[::2])}
    expected = []
    for a, b in combinations(events_by_person, 2):
        days = [day for day, _ in events_by_person[a] & events_by_person[b]]
        if len(set(days)) >= 3:
            expected.append((a, b, len(days), len(set(days)), min(days), max(days)))
    rows = [
        (person, *event)
        for person in events_by_person
        for event in events_by_person[person]
    ]
    with configured(spark, limits):
        pairs_df = find_repeated_meetings(
            make_df(spark, rows * 2, "person int, day int, place string"),
            3,
            small_group,
        )
        assert collect_sorted_tuples(pairs_df) == expected


def test_repeated_meetings_avoid_pair_explosion_in_large_groups(spark):
    people_df = spark.range(40_001).select(
        col("id").alias("person"), (col("id") % 40_000).alias("ticket")
    )
    places = array(lit(0), col("ticket") % 200, floor(col("ticket") / 200))
    visits_df = people_df.select("person", posexplode(places).alias("day", "place"))
    assert collect_sorted_tuples(
        find_repeated_meetings(visits_df, 3), "a", "b", "days"
    ) == [(0, 40_000, 3)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = probe_bloom_filter(
        spark.range(40_000),
        "id",
        build_bloom_filter(spark.range(20_000), "id"),
        "maybe",
    )
    positive_counts = dict(
        probed_df.where("maybe").groupBy(col("id") < 20_000).count().collect()
    )
    assert positive_counts[True] == 20_000 and positive_counts[False] < 100
