"""Running aggregates and previous-value lookups for keys too skewed to fit one window partition.

A skewed key is range-partitioned into slices using bounds sampled from its rows. Each slice is its own window
partition, and the state it needs from earlier slices is carried over in a table with one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from milewright.session import get_shuffle_partitions, get_task_rows
from milewright.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class OrderedScan:
    """Skew-aware window operations per key. Create with ``OrderedScan.over`` and read the result from ``rows``."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedScan":
        """Materialize ``df`` and slice skewed keys. ``order`` is ascending, nulls first, and must be unique per key."""
        spark = df.sparkSession
        df = materialize(df)
        row_count = df.count()
        if row_count <= get_task_rows(spark):
            return cls(df, tuple(keys), tuple(order), False)
        max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        rows_per_slice = max(get_task_rows(spark), row_count // max_slices)
        bounds = _sample_range_bounds(df, keys, order, rows_per_slice, max_slices)
        if bounds.isEmpty():
            return cls(df, tuple(keys), tuple(order), False)
        sliced = df.join(
            broadcast(bounds), struct(*keys) == col("_key"), "left"
        ).select(
            *df.columns,
            _count_bounds_before(col("_cuts"), struct(*order), max_slices).alias(
                _SLICE_COLUMN
            ),
        )
        return cls(sliced, tuple(keys), tuple(order), True)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def with_running_sums(self, **amounts: Column) -> "OrderedScan":
        """Add the running sum of each amount per key, including the current row. Nulls count as 0."""
        return self._with_running(
            amounts, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
        )

    def with_running_minima(self, **values: Column) -> "OrderedScan":
        """Add the running minimum of each value per key, including the current row. Nulls are ignored."""
        return self._with_running(values, F.min, least)

    def with_previous(self, name: str, value: Column) -> "OrderedScan":
        """Add the last non-null ``value`` among the key's earlier rows. Pass a struct to always get the prior row."""
        frame = self._window().rowsBetween(Window.unboundedPreceding, -1)
        local = last(value, ignorenulls=True).over(frame)
        if not self._sliced:
            return replace(self, _rows=self._rows.withColumn(name, local))
        df = self._with_carry(
            per_slice={
                name: max_by(value, when(value.isNotNull(), struct(*self._order)))
            },
            across_slices={name: last(name, ignorenulls=True)},
        )
        return replace(
            self,
            _rows=df.withColumn(name, coalesce(local, col("_carry")[name])).drop(
                "_carry"
            ),
        )

    def _with_running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[..., Column],
        combine: Callable[..., Column],
    ) -> "OrderedScan":
        frame = self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        df, carry = self._rows, dict.fromkeys(values, lit(None))
        if self._sliced:
            per_slice = {name: aggregate(value) for name, value in values.items()}
            df, carry = self._with_carry(
                per_slice, {name: aggregate(name) for name in values}
            ), col("_carry")
        local = df.withColumns(
            {
                f"_own_{name}": aggregate(value).over(frame)
                for name, value in values.items()
            }
        )
        combined = local.withColumns(
            {name: combine(col(f"_own_{name}"), carry[name]) for name in values}
        )
        return replace(
            self, _rows=combined.drop("_carry", *[f"_own_{name}" for name in values])
        )

    def _window(self) -> WindowSpec:
        partition_cols = (*self._keys, _SLICE_COLUMN) if self._sliced else self._keys
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _with_carry(
        self, per_slice: Mapping[str, Column], across_slices: Mapping[str, Column]
    ) -> DataFrame:
        """Add a ``_carry`` struct to each row of a skewed key, aggregating that key's earlier slices.

        There are at most two slices per range bound, which limits the broadcast size.
        """
        frame = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_id = struct(*self._keys, _SLICE_COLUMN)
        carry_df = (
            self._rows.where(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(*[expr.alias(name) for name, expr in per_slice.items()])
            .select(
                slice_id.alias("_slice_id"),
                struct(
                    *[
                        expr.over(frame).alias(name)
                        for name, expr in across_slices.items()
                    ]
                ).alias("_carry"),
            )
        )
        return self._rows.join(
            broadcast(carry_df), slice_id == col("_slice_id"), "left"
        ).drop("_slice_id")


def as_of_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add to each row the value columns of its key's latest change at or before ``time_col``, or nulls if none.

    ``changes`` must have one row per key and time, with no nulls in either. Both inputs are unioned into one ordered
    scan, which avoids joining each row to the full history of its key.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, time_col)]
    events = changes.select(
        *keys, time_col, struct(*value_cols).alias("_change"), lit(-1).alias("_turn")
    )
    # The generated IDs only break ties, and the scan materializes them before they affect partitioning.
    probes = df.withColumn("_turn", monotonically_increasing_id())
    scan = OrderedScan.over(
        probes.unionByName(events, allowMissingColumns=True), keys, [time_col, "_turn"]
    )
    filled = scan.with_previous("_latest", col("_change")).rows
    return filled.where(col("_change").isNull()).select(*df.columns, "_latest.*")


def _sample_range_bounds(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_slice: int,
    max_bounds: int,
) -> DataFrame:
    """Return sorted range bounds for each key above roughly ``rows_per_slice`` rows, at most ``max_bounds`` in total.

    The bounds affect only load balancing, never the results.
    """
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(struct(*keys).alias("_key"), struct(*order).alias("_at")).sample(
        step / rows_per_slice, seed=0
    )
    numbered = sample.withColumn(
        "_number", row_number().over(Window.partitionBy("_key").orderBy("_at"))
    )
    bounds = (
        numbered.where(col("_number") % step == 0)
        .orderBy(xxhash64("_key", "_at"))
        .limit(max_bounds)
    )
    return materialize(
        bounds.groupBy("_key").agg(sort_array(collect_list("_at")).alias("_cuts"))
    )


def _count_bounds_before(bounds: Column, sort_key: Column, max_bounds: int) -> Column:
    """Count the sorted bounds below ``sort_key`` by binary search. Return null for a key without bounds."""

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(bounds, count + stride - 1) < sort_key, count + stride
        ).otherwise(count)

    strides = lit([2**power for power in reversed(range(max_bounds.bit_length()))])
    return when(bounds.isNotNull(), F.aggregate(strides, lit(0), advance))
