"""Helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milewright.schema import TABLE_SCHEMAS
from milewright.session import BROADCAST_BYTES, TASK_ROWS, build_session

# Thresholds low enough for small tables to hit the large-table code paths: hot keys are split and nothing is broadcast.
LOW_THRESHOLD_SETTINGS = {
    TASK_ROWS: "10",
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

FIRST_DAY = date(2023, 1, 1)

# Defaults for non-nullable columns. IDs default to the row number.
_ID_COLUMNS = ("file_id", "record_id", "message_id", "redemption_id")
_DEFAULTS = {
    "file_name": "upload",
    "arrived_at": datetime(2025, 1, 1),
    "received_at": datetime(2025, 1, 1),
    "loaded_at": datetime(2024, 12, 31),
    "redeemed_at": datetime(2024, 12, 31),
    "additional_data": "{}",
    "source_type": "text",
}


def build_local_session(scratch_dir: Path) -> SparkSession:
    """Build a local session that retries failed tasks like a cluster and uses ``scratch_dir`` as shared storage."""
    settings = {
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("milewright tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def evaluate_columns(
    spark: SparkSession, texts: Iterable[str | None], *columns: Column
) -> list[dict]:
    """Evaluate column expressions for each value of the ``text`` column, preserving input order."""
    indexed_df = make_df(spark, enumerate(texts), "position int, text string")
    return collect_rows(indexed_df.orderBy("position").select(*columns))


def make_transaction(
    day_offset: int,
    route: str = "OSL-LIS",
    member: str = "a",
    points: int = 1,
    flight: str = "ZZ1",
    **overrides,
) -> dict:
    """Build a processed transaction row whose reference is derived from its member, day, flight and route."""
    departure, arrival = route.split("-")
    return {
        "customer_id": member,
        "flight_no": flight,
        "departure": departure,
        "arrival": arrival,
        "transaction_date": FIRST_DAY + timedelta(day_offset),
        "earned_points": points,
        "transaction_ref": f"{member}/{day_offset}/{flight}/{route}",
        **overrides,
    }


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named input table under ``folder``. Omitted columns get a default or null."""
    for name, rows in tables.items():
        rows_with_defaults = [
            {**_DEFAULTS, **dict.fromkeys(_ID_COLUMNS, n), **row}
            for n, row in enumerate(rows, 1)
        ]
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                rows_with_defaults, to_arrow_schema(TABLE_SCHEMAS[name])
            ),
            part_file,
        )
    return str(folder)


def read_table_rows(tables_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffles(df: DataFrame, metric: str = "shuffleRecordsWritten") -> list[int]:
    """Execute a DataFrame and return a metric (records written by default) for each shuffle, last shuffle first."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    while nodes:
        node = nodes.pop(0)
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
    return metric_values


def run_sql(statement: str, tables_dir: str) -> list[dict]:
    """Run a DuckDB SQL statement against the input tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.register(path.stem, pq.read_table(path))
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and float rounding error."""

    def sort_key(row: dict) -> tuple[str, list[float]]:
        floats = [value for value in row.values() if isinstance(value, float)]
        return (
            repr([value for value in row.values() if not isinstance(value, float)]),
            floats,
        )

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-7) if both_floats else left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
