"""Detect input drift: changes in the keys of messages and ``additional_data``, and in value distributions."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    inline,
    least,
    lit,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructType

from milewright.functions.json_text import (
    parse_distinct_members,
    is_json_object,
    get_json_shape,
)
from milewright.functions.json_walks import extract_typed_paths
from milewright.functions.values import normalize_channel, normalize_route
from milewright.operators.aggregates import get_last_row_per_key, get_most_frequent
from milewright.operators.joins import lookup_join
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.parsing.feeds import parse_feeds, read_feeds, union_by_name
from milewright.schema import NESTED_SCHEMA
from milewright.sources.scratch import materialize
from milewright.sources.tables import read_table

_JSON_TYPES = {
    StructType: "object",
    ArrayType: "array",
    NumericType: "number",
    BooleanType: "boolean",
}


def detect_schema_drift(
    messages: DataFrame, declared_schema: StructType = NESTED_SCHEMA
) -> DataFrame:
    """Return one row per key path and JSON type found at any depth, with a ``verdict`` against the declared schema.

    Messages are grouped by JSON shape first, so paths are extracted only from the few distinct shapes.
    """
    payload = col("payload")
    shapes = messages.select(
        "message_id",
        "received_at",
        when(is_json_object(payload), get_json_shape(payload)).alias("shape"),
    )
    agg_exprs = (count("*").alias("messages"), F.min("received_at").alias("first_seen"))
    observed_paths = (
        shapes.distinct()
        .groupBy("shape")
        .agg(*agg_exprs)
        .select("*", inline(extract_typed_paths(col("shape"))))
    )
    declared_types = create_map(
        *[
            lit(part)
            for entry in _iter_declared_types(declared_schema)
            for part in entry
        ]
    )
    expected_type = try_element_at(declared_types, col("path"))
    verdict = (
        when(expected_type.isNull(), "undeclared")
        .when((col("json_type") == expected_type) | (col("json_type") == "null"), "ok")
        .otherwise("mismatch")
    )
    return (
        observed_paths.groupBy("path", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn("verdict", verdict)
    )


def profile_attributes(transactions: DataFrame) -> DataFrame:
    """Profile how often each ``additional_data`` attribute is populated per feed, and with which values.

    Covers top-level attributes and those nested one level deep. Most ``additional_data`` values repeat, so identical
    ones are counted first and each is parsed once.
    """
    additional_data = col("additional_data")
    top_entry = col("top")
    json_counts = transactions.groupBy("source_type", additional_data).count()
    top_entries = json_counts.select(
        "source_type",
        "count",
        explode(
            when(
                is_json_object(additional_data), parse_distinct_members(additional_data)
            )
        ).alias("top"),
    )
    is_nested = top_entry["json_type"] == "object"
    entries = top_entries.select(
        "source_type",
        "count",
        when(is_nested, top_entry["key"]).alias("parent"),
        inline(
            when(is_nested, parse_distinct_members(top_entry["value"])).otherwise(
                array(top_entry)
            )
        ),
    )
    counts = (
        entries.where(col("json_type").isin("string", "number", "boolean"))
        .groupBy(
            "source_type", concat_ws(".", "parent", "key").alias("attribute"), "value"
        )
        .agg(F.sum("count").alias("count"))
    )
    return get_most_frequent(counts, ["source_type", "attribute"], "value")


def compute_value_drift(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Measure the drift between the stored and landed value distributions for each feed and ``aspect``.

    ``distance`` is the total variation distance: the share of rows that would have to change for the distributions
    to match. ``top_value`` is the value whose share changed most, and ``top_shift`` is that change. Null counts as a
    value, and points are bucketed by sign and number of digits.
    """
    departure, arrival = normalize_route()
    dimensions = {
        "channel": normalize_channel(),
        "departure": departure,
        "arrival": arrival,
        "points_digits": translate(
            col("earned_points").cast("string"), "012345678", "999999999"
        ),
    }
    group_keys = ["source_type", "aspect"]
    is_landed = col("is_landed")
    counts = materialize(
        union_by_name(
            [
                stored.withColumn("is_landed", lit(False)),
                landed.withColumn("is_landed", lit(True)),
            ]
        )
        .withColumns(dimensions)
        .unpivot(["source_type", "is_landed"], list(dimensions), "aspect", "top_value")
        .groupBy(*group_keys, "top_value")
        .agg(count_if(~is_landed).alias("earlier"), count_if(is_landed).alias("later"))
    )
    group_totals = counts.groupBy(*group_keys).agg(
        F.sum("earlier").alias("stored_rows"), F.sum("later").alias("landed_rows")
    )
    comparable_groups = group_totals.where(least("stored_rows", "landed_rows") > 0)
    shift = col("later") / col("landed_rows") - col("earlier") / col("stored_rows")
    shifts = lookup_join(counts, comparable_groups, group_keys, "inner").withColumns(
        {"top_shift": shift, "size": F.abs(shift)}
    )
    agg_exprs = (
        (F.sum("size") / 2).alias("distance"),
        count_if(col("earlier") == 0).alias("new_values"),
    )
    drift_metrics = get_last_row_per_key(
        shifts, group_totals.columns, ["size", "top_value"], *agg_exprs
    )
    return drift_metrics.select(
        *group_totals.columns, "distance", "new_values", "top_value", "top_shift"
    )


def landed_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the distributions of channels, airports and points in the landed files with the stored history."""
    return compute_value_drift(
        read_stored_transactions(spark, tables_dir),
        parse_feeds(read_feeds(spark, tables_dir)),
    )


def json_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the keys and types observed in JSON messages with the declared schema."""
    return detect_schema_drift(
        read_table(spark, tables_dir, "json_messages", spread=True)
    )


def extras_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile ``additional_data``: which keys each feed populates, how often, and with which values."""
    return profile_attributes(read_stored_transactions(spark, tables_dir))


def _iter_declared_types(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, str]]:
    for field in schema:
        json_types = (
            name
            for spark_type, name in _JSON_TYPES.items()
            if isinstance(field.dataType, spark_type)
        )
        yield prefix + field.name, next(json_types, "string")
        if isinstance(field.dataType, StructType):
            yield from _iter_declared_types(field.dataType, f"{prefix}{field.name}.")
