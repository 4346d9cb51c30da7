"""Upsert newly landed files into a table with one row per transaction reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from milewright.operators.aggregates import get_last_row_per_key
from milewright.operators.joins import build_pushdown_filter
from milewright.plans.curation.current import (
    get_latest_versions,
    read_stored_transactions,
)
from milewright.plans.parsing.feeds import (
    ARRIVAL_ORDER,
    parse_feeds_balanced,
    read_feeds,
)
from milewright.schema import CANONICAL_SCHEMA, struct_of
from milewright.sources.outputs import UpsertTable
from milewright.sources.scratch import materialize, resolve_output_folder, scratch_scope

_MERGE_KEYS = ["transaction_ref"]
_LEDGER_SCHEMA = StructType(
    [*CANONICAL_SCHEMA, *struct_of(updated_at=TimestampNTZType(), action=StringType())]
)
_LANDED_SCHEMA = StructType(
    [
        *struct_of(
            file_id=LongType(), record_no=IntegerType(), arrived_at=TimestampNTZType()
        ),
        *CANONICAL_SCHEMA,
    ]
)


class Ledger:
    """The ``ledger`` table and its quarantine table ``set_aside``, stored under one folder.

    A merge writes only the changed rows and commits atomically. It is idempotent, so it can be interrupted at any
    point and rerun, and merging the same rows twice has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.transactions = UpsertTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, _MERGE_KEYS
        )
        self.set_aside = UpsertTable(
            spark,
            f"{folder}/set_aside",
            _LANDED_SCHEMA,
            ["source_type", "file_id", "record_no"],
        )

    def seed(self, history: DataFrame) -> None:
        """Initialize the ledger from the append-only table. Does nothing if it is already initialized."""
        if self.transactions.next_batch_id() == 0:
            snapshot = get_latest_versions(history).withColumns(
                {"updated_at": col("loaded_at"), "action": lit("kept")}
            )
            self.transactions.upsert(snapshot, 0)

    def merge(self, landed: DataFrame) -> None:
        """Upsert the latest landed row for each reference, unless the existing ledger row is newer.

        ``action`` records how a row changed relative to the seeded ledger. Rows without a reference are quarantined.
        """
        with scratch_scope(self.spark):
            landed = materialize(landed.select(*_LANDED_SCHEMA.fieldNames()))
            has_ref = col("transaction_ref").isNotNull()
            self.set_aside.upsert(
                landed.where(~has_ref), self.set_aside.next_batch_id()
            )

            existing = self.transactions.read(
                narrow=build_pushdown_filter(landed, _MERGE_KEYS)
            )
            incoming = get_last_row_per_key(
                landed.where(has_ref), _MERGE_KEYS, ARRIVAL_ORDER
            )
            upserts = incoming.join(
                existing.select(*_MERGE_KEYS, "updated_at", "action"),
                _MERGE_KEYS,
                "left",
            ).where(
                col("updated_at").isNull() | (col("updated_at") <= col("arrived_at"))
            )
            action = when(col("action").isin("kept", "replaced"), "replaced").otherwise(
                "inserted"
            )
            changes = upserts.withColumns(
                {"updated_at": col("arrived_at"), "action": action}
            )
            self.transactions.upsert(changes, self.transactions.next_batch_id())


def upsert_landed_files(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the landed files of both feeds into a ledger with one row per transaction reference."""
    ledger = Ledger(spark, resolve_output_folder(spark, folder, "upsert_landed_files"))
    ledger.seed(read_stored_transactions(spark, tables_dir))
    ledger.merge(parse_feeds_balanced(read_feeds(spark, tables_dir)))
    return ledger.transactions.read()
