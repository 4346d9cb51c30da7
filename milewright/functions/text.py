"""Read free-text logs with built-in expressions.

Each output column is an expression of its own, so a job that needs two fields pays for two fields' patterns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import DateType

from milewright.functions.grammar import STANDARD_GRAMMAR, LogGrammar, Rule
from milewright.functions.values import loose_date, null_if_empty
from milewright.schema import CANONICAL_SCHEMA, FIELDS, TEXT_FEED


def strip(text: Column) -> Column:
    """Remove Unicode white space, line ends included, from both ends."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def split_records(document: Column, grammar: LogGrammar = STANDARD_GRAMMAR) -> Column:
    """The stripped, non-empty pieces between a document's markers, as an array.

    A document of nothing but markers and white space is its own single record, so that it shows up as unreadable
    instead of vanishing. A null or empty document gives an empty array.
    """
    no_records = array().cast("array<string>")
    pieces = array_remove(transform(split(document, grammar.marker_regex), strip), "")
    return coalesce(
        nullif(pieces, no_records), when(document != "", array(document)), no_records
    )


def has_records(document: Column, grammar: LogGrammar = STANDARD_GRAMMAR) -> Column:
    """Whether a document has anything besides markers and white space."""
    return ~document.rlike(rf"\A(?:(?U:\s)|{grammar.marker_regex})*+\z")


def extract_rule_value(record: Column, rule: Rule) -> Column:
    """The value at a rule's leftmost match, or null."""
    return null_if_empty(regexp_extract(record, rule.regex, 1))


def extract_field(record: Column, name: str, rules: Sequence[Rule]) -> Column:
    """One canonical field in its own type, read by the first rule that matches.

    An impossible date passes on to the next rule. Points that do not fit 32 bits do not: they are null, because a
    smaller figure elsewhere in the record would be a wrong credit.
    """
    data_type = CANONICAL_SCHEMA[name].dataType
    captures = [extract_rule_value(record, rule) for rule in rules]
    if isinstance(data_type, DateType):
        return coalesce(*map(loose_date, captures))
    return coalesce(*captures).try_cast(data_type)


def text_fields(
    record: Column,
    names: Sequence[str] = FIELDS,
    grammar: LogGrammar = STANDARD_GRAMMAR,
) -> list[Column]:
    """The named canonical fields of a record."""
    return [
        extract_field(record, name, grammar.fields[name]).alias(name) for name in names
    ]


def attribute_bag(record: Column, grammar: LogGrammar = STANDARD_GRAMMAR) -> Column:
    """The attributes and flags that a record mentions, as a JSON object of strings.

    The bag is built as a map, so only the few values that are found get stripped and written. A struct with a field
    per rule would also make the generated code of a whole transaction too long for the JVM to compile.
    """
    found = {
        key: coalesce(
            *[extract_rule_value(record, rule) for rule in earlier],
            regexp_extract(record, last.regex, 1),
        )
        for key, (*earlier, last) in grammar.attributes.items()
    }
    for key, rule in grammar.flags.items():
        found[key] = when(record.rlike(rule.regex), "Yes").otherwise(found.get(key))
    by_key = map_from_arrays(lit(list(found)), array(*found.values()))
    mentioned = map_filter(by_key, lambda _, value: value != "")
    return to_json(transform_values(mentioned, lambda _, value: strip(value)))


def text_transaction(
    record: Column, grammar: LogGrammar = STANDARD_GRAMMAR
) -> list[Column]:
    """The ten canonical columns of a record."""
    return [
        *text_fields(record, FIELDS, grammar),
        attribute_bag(record, grammar).alias("additional_data"),
        lit(TEXT_FEED).alias("source_type"),
    ]


def to_transaction_json(
    record: Column, grammar: LogGrammar = STANDARD_GRAMMAR
) -> Column:
    """A record as one flat JSON object without null keys; null for a null or empty record.

    JSON numbers have no upper limit, so the points travel as digits and lose their quotes at the end.
    """
    written = coalesce(
        *[extract_rule_value(record, rule) for rule in grammar.fields["earned_points"]]
    )
    digits = null_if_empty(regexp_extract(written, r"\A(?>0*(?=[0-9]))([0-9]++)\z", 1))
    row = struct(*text_transaction(record, grammar)).withField("earned_points", digits)
    unquoted = regexp_replace(
        to_json(row, {"ignoreNullFields": "true"}), r'("earned_points":)"(\d+)"', "$1$2"
    )
    return when(record != "", unquoted)


def get_rule_outcome(
    record: Column, name: str, grammar: LogGrammar = STANDARD_GRAMMAR
) -> Column:
    """How a field was decided: by its ``first_rule``, a later ``second_rule``, as ``invalid``, or with ``no_match``."""
    rules = grammar.fields[name]
    return (
        when(extract_field(record, name, rules[:1]).isNotNull(), "first_rule")
        .when(extract_field(record, name, rules).isNotNull(), "second_rule")
        .when(
            coalesce(*[extract_rule_value(record, rule) for rule in rules]).isNotNull(),
            "invalid",
        )
        .otherwise("no_match")
    )
