"""Detect misparsed values in landed rows, and fill missing fields from other rows with the same reference."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    regexp_extract_all,
    rtrim,
    struct,
    when,
)

from milewright.functions.grammar import (
    PHRASE,
    PHRASE_BEFORE_PIPE,
    STANDARD_GRAMMAR,
    LogGrammar,
    Rule,
)
from milewright.functions.text import extract_rule_value, strip
from milewright.functions.values import (
    REQUIRED_FIELDS,
    get_missing_required_fields,
    concat_matching_names,
    null_if_empty,
    all_not_null,
)
from milewright.operators.joins import lookup_join, narrow_to
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.parsing.feeds import parse_feeds, read_feeds, union_by_name
from milewright.plans.parsing.text_logs import split_log_records
from milewright.sources.scratch import materialize

_REFERENCE_KEY = ["transaction_ref"]
_REPAIRABLE_FIELDS = [name for name in REQUIRED_FIELDS if name not in _REFERENCE_KEY]

# Match up to whitespace or a separator, treating a comma followed by a digit as part of the number.
_FULL_VALUE_PATTERN = r"(?:[^\s|,;]|,\d)*+"
# A phrase ends at the end of its line, or at a comma followed by another label.
_PHRASE_END_PATTERN = r",\h*[A-Za-z][A-Za-z_ -]*[:=|]|,?\r?(?:\n|\z)"
_FULL_PHRASE_PATTERNS = {
    PHRASE: rf"[^\n]*?(?={_PHRASE_END_PATTERN})",
    PHRASE_BEFORE_PIPE: rf"[^\n]*?(?=\||{_PHRASE_END_PATTERN})",
}


def find_misparsed_values(
    records: DataFrame, grammar: LogGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Return one row per ``field`` or attribute whose parsed value differs from the raw value after its label.

    ``read_value`` is the parsed value and ``written_value`` is the raw one. ``problem`` is ``cut_short`` for a
    truncated value (``4,500`` parsed as 4) and ``taken_from_elsewhere`` otherwise (an empty channel that captured
    the next line's first word). Dates are skipped, since their time of day is dropped on purpose.
    """
    record = col("record")
    parsed_value = col("read_value")
    raw_value = col("written_value")

    def extract_raw_value(rule: Rule) -> Column:
        value_pattern = _FULL_PHRASE_PATTERNS.get(rule.form, _FULL_VALUE_PATTERN)
        pattern = rf"{re.escape(rule.label)}\s*[{re.escape(rule.separators)}]\h*({value_pattern})"
        first_match = get(
            regexp_extract_all(
                record, lit(Rule(pattern, ignore_case=rule.ignore_case).regex)
            ),
            0,
        )
        return (
            strip(first_match)
            if rule.form in _FULL_PHRASE_PATTERNS
            else rtrim(first_match, lit("."))
        )

    def build_comparison(name: str, rules: Sequence[Rule]) -> Column:
        return struct(
            lit(name).alias("field"),
            strip(
                coalesce(*[extract_rule_value(record, rule) for rule in rules])
            ).alias("read_value"),
            coalesce(
                *[extract_raw_value(rule) for rule in rules if rule.label], lit(None)
            ).alias("written_value"),
        )

    all_rules = {**grammar.fields, **grammar.attributes}
    comparison_exprs = [
        build_comparison(name, rules)
        for name, rules in all_rules.items()
        if name != "transaction_date"
    ]
    comparisons = records.select("*", inline(array(*comparison_exprs)))
    problem = when(raw_value.startswith(parsed_value), "cut_short").otherwise(
        "taken_from_elsewhere"
    )
    return (
        comparisons.where(parsed_value != raw_value)
        .withColumn("problem", problem)
        .drop("record")
    )


def repair_missing_fields(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Fill a landed row's missing member, date or points when all non-null values for its reference agree.

    Only repaired rows are returned. ``repaired_fields`` lists the filled fields, and ``usable`` indicates whether
    the row now has all required fields.
    """

    def select_rows_with_ref(df: DataFrame, *extra_columns: str) -> DataFrame:
        selected = df.where(col("transaction_ref") != "").select(
            *extra_columns, *_REFERENCE_KEY, *_REPAIRABLE_FIELDS
        )
        return selected.withColumn("customer_id", null_if_empty(col("customer_id")))

    landed = materialize(
        select_rows_with_ref(landed, "source_type", "file_id", "record_no")
    )
    incomplete_rows = landed.where(~all_not_null(*_REPAIRABLE_FIELDS))
    matching_rows = narrow_to(
        union_by_name([landed, select_rows_with_ref(stored)]),
        incomplete_rows,
        _REFERENCE_KEY,
    )
    consensus_exprs = [
        when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in _REPAIRABLE_FIELDS
    ]
    fill_lookup = matching_rows.groupBy(*_REFERENCE_KEY).agg(
        struct(*consensus_exprs).alias("agreed")
    )

    fill_values = col("agreed")
    repaired_fields = concat_matching_names(
        {
            name: col(name).isNull() & fill_values[name].isNotNull()
            for name in _REPAIRABLE_FIELDS
        }
    )
    return (
        lookup_join(incomplete_rows, fill_lookup, _REFERENCE_KEY, "inner")
        .withColumn("repaired_fields", repaired_fields)
        .where(col("repaired_fields") != "")
        .withColumns(
            {name: coalesce(name, fill_values[name]) for name in _REPAIRABLE_FIELDS}
        )
        .select(
            *incomplete_rows.columns,
            "repaired_fields",
            (get_missing_required_fields() == "").alias("usable"),
        )
    )


def misread_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find values that the text extraction rules silently truncate or capture from the wrong position."""
    return find_misparsed_values(split_log_records(spark, tables_dir))


def repair_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the missing required fields of quarantined rows from landed and stored rows with the same reference."""
    return repair_missing_fields(
        parse_feeds(read_feeds(spark, tables_dir)),
        read_stored_transactions(spark, tables_dir),
    )
