"""Shared column helpers for validating, normalizing and converting values."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    timestamp_add,
    trim,
    trunc,
    unix_micros,
    upper,
    when,
)

from milewright.schema import FIELDS

# Fields required to credit a transaction.
REQUIRED_FIELDS = (
    "customer_id",
    "transaction_date",
    "earned_points",
    "transaction_ref",
)

# The value a sender reports when its counter overflows. It is not a valid credit.
OVERFLOWED_POINTS = 2**31 - 1

# Matches a year, a year and month, or a full date optionally followed by a time.
_LOOSE_DATE = (
    r"\A\s*+(?!0000)(\d{4}-\d\d?-\d\d?(?=[ T]|\s*+\z)|\d{4}(?:-\d\d?)?(?=\s*+\z))"
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*names: str) -> Column:
    """Check that none of the named columns is null."""
    return all_of(col(name).isNotNull() for name in names)


def get_nested_field(struct: Column, path: str) -> Column:
    """Return the nested struct field at a dotted path."""
    return reduce(Column.getField, path.split("."), struct)


def add_optimizer_barrier(value: Column) -> Column:
    """Wrap a value to block predicate pushdown through its ``select`` or ``withColumn``. The value is unchanged.

    Without this, a filter on an expensive column is pushed below the projection, and the column is computed twice.
    """
    return explode(array(value))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order, as a comma-separated string."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def total(amount: Column | str) -> Column:
    """Return a 64-bit sum, defaulting to 0 when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def loose_date(text: Column) -> Column:
    """Parse a date leniently, returning null if invalid. A missing month or day defaults to 1; any time is ignored."""
    return regexp_extract(text, _LOOSE_DATE, 1).try_cast("date")


def truncate_to_month(column_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(col(column_name).cast("date"), "month")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("microsecond", unix_micros(timestamp), epoch)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to a later ``end``, regardless of the session time zone."""
    return (end - start).cast("bigint")


def has_customer_id() -> Column:
    """Check that ``customer_id`` is neither null nor empty."""
    return col("customer_id") != ""


def is_spendable() -> Column:
    """Check that ``earned_points`` is redeemable: positive and not overflowed."""
    return col("earned_points").between(1, OVERFLOWED_POINTS - 1)


def normalize_channel() -> Column:
    """Trim and lowercase ``channel``."""
    return lower(trim("channel")).alias("channel")


def normalize_route() -> list[Column]:
    """Uppercase ``departure`` and ``arrival``."""
    return [upper(name).alias(name) for name in ("departure", "arrival")]


def is_unreadable(row: Column | None = None) -> Column:
    """Check whether all canonical fields are null, in the current row or in the struct ``row`` if given."""
    return all_of((col(name) if row is None else row[name]).isNull() for name in FIELDS)


def get_missing_required_fields() -> Column:
    """Return the comma-separated names of null or empty required fields, or an empty string if there are none."""
    return concat_matching_names(
        {
            name: null_if_empty(col(name).cast("string")).isNull()
            for name in REQUIRED_FIELDS
        }
    )
