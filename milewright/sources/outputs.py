"""Parquet output tables with overwrite, append and upsert semantics.

Every write goes to a new directory and is committed by an empty marker file that names it. Readers never see a partial
write, a job can retry its last write after a failure without duplicating rows, and stored data is never deleted.
"""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from milewright.sources import filesystem
from milewright.sources.tables import write_table

Validator = Callable[[DataFrame], None]

# The number of batches per directory at each compaction level.
GENERATIONS = (10_000, 1000, 100, 10, 1)

_BATCH = "batch"
_REMOVED = "removed"


class OverwriteTable:
    """A table that every run fully overwrites. Readers see the previous version until the new one is committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Validator | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back. If ``check`` raises, the write is not committed."""
        version = (
            max(_list_numeric_suffixes(self.spark, self.path, "version-"), default=-1)
            + 1
        )
        written_df = write_table(rows, f"{self.path}/version-{version}", partition_by)
        if check:
            check(written_df)
        filesystem.touch(self.spark, f"{self.path}/_finished-{version}")
        return written_df

    def location(self) -> str:
        """Return the current version's path, a plain Parquet directory that any engine can read."""
        if not (
            versions := _list_numeric_suffixes(self.spark, self.path, "_finished-")
        ):
            raise FileNotFoundError(f"No table at {self.path}")
        return f"{self.path}/version-{versions[-1]}"

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.spark.read.parquet(self.location())


class AppendTable:
    """An append-only table whose writes are idempotent per batch ID.

    Every ten directories at one level are compacted into one at the next, so readers list and open only a few dozen
    regardless of the batch count, and no write rewrites the whole table. Files are sorted by ``sorted_by``, which lets
    a filter on that column skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sorted_by: str = _BATCH,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._sorted_by = sorted_by

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, run any compactions that are due, and read the batch back."""
        typed_cols = [col(field.name).cast(field.dataType) for field in self.schema]
        batch_df = rows.select(*typed_cols, lit(batch_id).cast("long").alias(_BATCH))
        *parent_dirs, batch_dir = self._folders_around(batch_id)
        written_df = OverwriteTable(self.spark, batch_dir).replace(
            batch_df.sortWithinPartitions(self._sorted_by)
        )
        for depth, folder in reversed(list(enumerate(parent_dirs))):
            if (batch_id + 1) % GENERATIONS[depth] == 0:
                compacted_df = self._fold(
                    self._read_folders([*self._cover(folder, depth + 1, batch_id + 1)])
                )
                OverwriteTable(self.spark, folder).replace(
                    compacted_df.orderBy(self._sorted_by)
                )
        return written_df.drop(_BATCH)

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max((end_id for _, end_id in self._cover(self.path, 0, None)), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self._read_folders([*self._cover(self.path, 0, before)]).drop(_BATCH)

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows

    def _folders_around(self, batch_id: int) -> Iterator[str]:
        folder = self.path
        for size in GENERATIONS:
            folder = f"{folder}/{size}-from-{batch_id - batch_id % size}"
            yield folder

    def _cover(
        self, parent: str, depth: int, before: int | None
    ) -> Iterator[tuple[str, int]]:
        """Yield the fewest segments covering the committed batches under ``parent``, as (path, exclusive end ID)."""
        if depth == len(GENERATIONS):
            return
        size = GENERATIONS[depth]
        limit = math.inf if before is None else before
        for start_id in (
            start_id
            for start_id in _list_numeric_suffixes(self.spark, parent, f"{size}-from-")
            if start_id < limit
        ):
            folder = f"{parent}/{size}-from-{start_id}"
            if start_id + size <= limit and (
                versions := _list_numeric_suffixes(self.spark, folder, "_finished-")
            ):
                yield f"{folder}/version-{versions[-1]}", start_id + size
            else:
                yield from self._cover(folder, depth + 1, before)

    def _read_folders(self, segments: Sequence[tuple[str, int]]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH, LongType())])
        df = self.spark.read.schema(schema).parquet(
            *[location for location, _ in segments]
        )
        return df if segments else df.limit(0)


class UpsertTable(AppendTable):
    """A merge-on-read table with one current row per key. Keys are compared with null-safe equality.

    Each batch appends only its changed rows, and compaction keeps the latest row per key. Files are sorted by the first
    key column unless ``sorted_by`` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        sorted_by: str = "",
    ):
        super().__init__(spark, path, schema, sorted_by or keys[0])
        self.schema = StructType([*self.schema, StructField(_REMOVED, BooleanType())])
        self.keys = list(keys)

    def upsert(
        self, rows: DataFrame, batch_id: int, removed_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and write tombstones for ``removed_keys``. Keys must be unique across both inputs."""
        changes_df = rows.withColumn(_REMOVED, lit(False))
        if removed_keys is not None:
            tombstones_df = removed_keys.select(*self.keys, lit(True).alias(_REMOVED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(changes_df, batch_id)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to batch ``before``.

        ``narrow`` filters rows before the merge. It must not drop a key's latest version while keeping an earlier one;
        filtering only on key columns is always safe.
        """
        segments = [*self._cover(self.path, 0, before)]
        base_df, changes_df = self._read_folders(segments[:1]), self._read_folders(
            segments[1:]
        )
        if narrow and segments:
            base_df = narrow(base_df)
        if narrow and len(segments) > 1:
            changes_df = narrow(changes_df)
        if len(segments) > 2:
            changes_df = self._fold(changes_df)
        unchanged_df = base_df.join(
            changes_df,
            [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys],
            "left_anti",
        )
        return (
            unchanged_df.unionByName(changes_df)
            .where(~col(_REMOVED))
            .drop(_BATCH, _REMOVED)
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        values = struct(*[name for name in rows.columns if name not in self.keys])
        return (
            rows.groupBy(*self.keys)
            .agg(max_by(values, _BATCH).alias("row"))
            .select(*self.keys, "row.*")
        )


def _list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    names = filesystem.names_in(spark, folder)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )
