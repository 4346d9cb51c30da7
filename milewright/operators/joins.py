"""Skew-aware equi-joins that broadcast only after checking table size, and salt skewed keys across many tasks.

Adaptive query execution cannot split a skewed join whose other side is an aggregate on the join key, nor one whose
inputs are small while its output is huge. These are the usual cases here, so the joins inspect their input eagerly
and choose a join strategy from the resulting statistics.
"""

import math
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from milewright.functions.values import any_of, total
from milewright.session import (
    get_broadcast_bytes,
    get_shuffle_partitions,
    get_task_rows,
)
from milewright.sources.scratch import materialize_with_size

_SAMPLES_PER_TASK = 50
_BYTES_PER_HASH = 32
_MAX_IN_LIST_KEYS = 64


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows, whose keys may be skewed, to a table with few rows per key. ``how`` is ``inner`` or a left join.

    The lookup table is materialized, then broadcast if it is small enough. Otherwise skewed keys are detected from a
    sample of ``rows``. Their rows are salted and the matching lookup rows are replicated for every salt value.
    """
    spark = rows.sparkSession
    lookup, stored_bytes = materialize_with_size(lookup)
    if stored_bytes <= get_broadcast_bytes(spark) and _estimate_size_bytes(
        lookup
    ) <= get_broadcast_bytes(spark):
        return rows.join(broadcast(lookup), list(keys), how)
    rows_per_task = get_task_rows(spark)
    num_tasks = get_shuffle_partitions(spark)
    key_hash = _hash_join_keys(rows, lookup, keys)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_counts = _count_rows_per_key(
        rows.select(*keys).sample(fraction, seed=0), key_hash, "sampled"
    )
    skewed_keys = _get_top_skewed_keys(
        sample_counts.withColumn("work", col("sampled") / fraction)
    )
    grid = [
        (key["_hash"], min(num_tasks, math.ceil(key.work / rows_per_task)), 1)
        for key in skewed_keys.collect()
    ]
    return _grid_join(rows, lookup, keys, grid, how)


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join in which a key may be skewed on either or both sides.

    The cross product of each skewed key is split into a grid of cells that are as close to square as its row counts
    allow. Both inputs are read twice, so pass materialized DataFrames.
    """
    rows_per_task = get_task_rows(left.sparkSession)
    num_tasks = get_shuffle_partitions(left.sparkSession)
    key_hash = _hash_join_keys(left, right, keys)
    counts = _count_rows_per_key(left, key_hash, "height").join(
        _count_rows_per_key(right, key_hash, "width"), "_hash"
    )
    grid = []
    for key in _get_top_skewed_keys(
        counts.withColumn("work", col("height").cast("double") * col("width"))
    ).collect():
        num_cells = min(num_tasks, math.ceil(key.work / rows_per_task))
        left_buckets = min(
            num_cells, max(1, round(math.sqrt(num_cells * key.height / key.width)))
        )
        grid.append((key["_hash"], left_buckets, math.ceil(num_cells / left_buckets)))
    return _grid_join(left, right, keys, grid, "inner")


def narrow_to(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    wanted_count: int | None = None,
) -> DataFrame:
    """Drop, without a shuffle, rows whose key is definitely absent from the materialized DataFrame ``wanted``.

    Only the key hashes are broadcast, and only if they fit the broadcast threshold. Otherwise all rows are returned,
    so this is a prefilter for an exact join, not a replacement for one.
    """
    if (wanted_count or wanted.count()) * _BYTES_PER_HASH > get_broadcast_bytes(
        rows.sparkSession
    ):
        return rows
    key_hash = _hash_join_keys(rows, wanted, keys)
    return rows.join(
        broadcast(wanted.select(key_hash.alias("_hash"))),
        key_hash == col("_hash"),
        "left_semi",
    )


def build_pushdown_filter(
    wanted: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``narrow_to`` filter with predicate pushdown, so scans of files sorted by the first key can skip pages.

    The predicate lists that key's values in ``wanted`` if there are few, and uses their min/max range otherwise.
    """
    first_key = col(keys[0])
    key_type = wanted.schema[keys[0]].dataType

    @cache
    def get_count_and_predicate() -> tuple[int, Column]:
        # Collect values as strings to avoid time zone conversion.
        count, *bounds = wanted.agg(
            F.count("*"),
            F.min(first_key).cast("string"),
            F.max(first_key).cast("string"),
        ).first()
        if count > _MAX_IN_LIST_KEYS:
            return count, first_key.isNull() | first_key.between(
                *[lit(bound).cast(key_type) for bound in bounds]
            )
        values = {
            value for (value,) in wanted.select(first_key.cast("string")).collect()
        }
        return count, any_of(
            [
                first_key.isNull(),
                *(first_key == lit(value).cast(key_type) for value in values),
            ]
        )

    def apply_filter(rows: DataFrame) -> DataFrame:
        count, predicate = get_count_and_predicate()
        return narrow_to(rows.where(predicate), wanted, keys, count)

    return apply_filter


def has_skewed_key(
    rows: DataFrame, keys: Sequence[Column | str], num_tasks: int
) -> Column:
    """Return a non-null flag that is true where the key has more than half the average number of rows per task.

    Skewed keys, at most about two per task, are detected by sampling. False positives and negatives are possible, so
    use this only to choose between equivalent plans. The rows are counted first, so pass a materialized DataFrame.
    """
    key_hash = xxhash64(*keys)
    sample_size = _SAMPLES_PER_TASK * num_tasks
    counts = _count_rows_per_key(
        rows.sample(sample_size / max(sample_size, rows.count()), seed=0),
        key_hash,
        "sampled",
    )
    skewed_keys = counts.where(col("sampled") * 2 > _SAMPLES_PER_TASK)
    return key_hash.isin([key["_hash"] for key in skewed_keys.collect()])


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size from the JSON-serialized rows, which is independent of file compression."""
    return df.agg(total(octet_length(to_json(struct("*"))))).first()[0]


def _hash_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys consistently on both sides. Hashes depend on the type, so cast to the wider one."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return xxhash64(*[col(field.name).cast(field.dataType) for field in common_schema])


def _count_rows_per_key(rows: DataFrame, key_hash: Column, count_col: str) -> DataFrame:
    return rows.groupBy(key_hash.alias("_hash")).agg(F.count("*").alias(count_col))


def _get_top_skewed_keys(keys: DataFrame) -> DataFrame:
    """Return at most one skewed key per shuffle partition; any further key is smaller than the average partition."""
    spark = keys.sparkSession
    return (
        keys.where(col("work") > get_task_rows(spark))
        .orderBy(desc("work"))
        .limit(get_shuffle_partitions(spark))
    )


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grid: list[tuple[int, int, int]],
    how: str,
) -> DataFrame:
    """Join two DataFrames, salting the keys that ``grid`` lists as (key hash, left buckets, right buckets)."""
    if not grid:
        return left.join(right, list(keys), how)
    bucket_counts = broadcast(
        left.sparkSession.createDataFrame(grid, "_hash bigint, _left int, _right int")
    )
    key_hash = _hash_join_keys(left, right, keys)

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # The partition ID spreads out duplicate rows and, unlike a random salt, is stable across task retries.
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salt = xxhash64(spark_partition_id(), *hashable_cols)
        return df.join(bucket_counts, key_hash == col("_hash"), "left").select(
            *df.columns,
            coalesce(pmod(salt, col(salt_col)).cast("int"), lit(0)).alias(salt_col),
            explode(sequence(lit(0), coalesce(col(replica_col) - 1, lit(0)))).alias(
                replica_col
            ),
        )

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), [*keys, "_left", "_right"], how
    )
    return joined.drop("_left", "_right")
