"""Strict JSON parsing: only well-formed input is decoded, and a type mismatch nulls only the affected value.

``from_json`` alone is more permissive. It stops after the first value and returns partial results for some syntax
errors, so these functions validate syntax with a schema that no value can violate. It also reformats floating-point
numbers, treats null as missing and skips a duplicate key whose value has the wrong type. Where that matters,
sentinels are inserted before parsing and stripped from the result.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from operator import getitem, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    exists,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_values,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_MAP_TYPE = "map<string,string>"

# A Unicode noncharacter, reserved for internal use and so not expected in input text.
_SENTINEL = "\ufdd0"
_MAY_HAVE_FRACTION = r"\d[.eE][-+.\deE]*+\s*+[,\]}]"
_NEXT_FRACTION = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++|-?\d++(?![.eE]))*+)([-+.\deE]++)'
_NEXT_NUMBER_OR_NULL = rf'\G((?:"{_STRING_BODY}"|[^"\dn-]++)*+)(null|[-+.\deE]++)'
_NEXT_KEY = rf'\G((?:"{_STRING_BODY}"(?!\s*+:)|[^"]++)*+)("{_STRING_BODY}")'
_SENTINEL_REPLACEMENT = f'$1"{_SENTINEL}$2{_SENTINEL}"'
_NULL_RESET_REPLACEMENT = f'$1"{_SENTINEL}<":0,$2:null,"{_SENTINEL}>":0,$2'


def decode(text: Column, schema: DataType | str) -> Column:
    """Decode the first JSON value in text that is known to be well formed.

    For duplicate keys in a struct, the last value that is null or matches the field type is used.
    """
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null.

    The text is wrapped in an array, followed by its own hash. The hash parses as the second element only in that case.
    """
    text_hash = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), text_hash.cast("string"), lit("}]")
    )
    second_element = get(decode(wrapped, "array<struct<_seal: bigint>>"), 1)
    return text.rlike(r"\A\s*\{") & second_element["_seal"].eqNullSafe(text_hash)


def decode_message(text: Column, schema: StructType) -> Column:
    """Decode a well-formed object, preserving the original formatting of numbers in string fields.

    For duplicate keys the last value is used, even if a type mismatch makes it null.
    """
    marked = regexp_replace(_mark_fractions(text), _NEXT_KEY, _NULL_RESET_REPLACEMENT)
    needs_sentinels = text.rlike(_MAY_HAVE_FRACTION) | _may_have_duplicate_typed_key(
        text, schema
    )
    return when(needs_sentinels, _decode_with_sentinels(marked, schema)).otherwise(
        decode(text, schema)
    )


def decode_object(text: Column, schema: StructType) -> Column:
    """Like ``decode_message``, but return null unless the text is exactly one JSON object."""
    return when(is_json_object(text), decode_message(text, schema))


def decode_records(text: Column, schema: DataType) -> Column:
    """Like ``decode``, but preserve the original formatting of numbers in string fields."""
    with_exact_numbers = _decode_with_sentinels(_mark_fractions(text), schema)
    return when(text.rlike(_MAY_HAVE_FRACTION), with_exact_numbers).otherwise(
        decode(text, schema)
    )


def strip_byte_order_mark(document: Column) -> Column:
    """Remove the leading byte-order mark (BOM) that some editors add."""
    return when(
        document.startswith(_BYTE_ORDER_MARK), substr(document, lit(2))
    ).otherwise(document)


def parse_document_records(document: Column, schema: StructType) -> Column:
    """Parse the records of a file whose first JSON value is an object or an array of objects.

    Any other content yields a single null record, so malformed files are not silently dropped. A null or blank file
    yields an empty array.
    """
    text = strip_byte_order_mark(document)
    is_parseable = forall(
        decode(text, ArrayType(StructType())), lambda element: element.isNotNull()
    )
    return (
        when(is_parseable, decode_records(text, ArrayType(schema)))
        .when(text.rlike(r"\S"), array(lit(None).cast(schema)))
        .otherwise(array())
    )


def get_document_error(document: Column) -> Column:
    """Return a file's parse error (``not_a_document``, ``impure_array`` or ``broken_syntax``), or null if it parses."""
    text = strip_byte_order_mark(document)
    error_type = (
        when(~text.rlike(r"\A\s*[\[{]"), "not_a_document")
        .when(decode(text, "array<string>").isNotNull(), "impure_array")
        .otherwise("broken_syntax")
    )
    return when(
        exists(
            parse_document_records(document, StructType()),
            lambda record: record.isNull(),
        ),
        error_type,
    )


def may_have_trailing_content(document: Column) -> Column:
    """Check for possible content after a document's first value, which must be a well-formed object or array.

    Outside strings, a nested closing bracket is followed by a comma or closing bracket. Only false positives can occur.
    """
    return document.rlike(r"[\]}]\s*+[^,\]}]")


def parse_object_members(text: Column) -> Column:
    """Parse a well-formed JSON object into an array of ``(key, json_type, value)``, in source order.

    ``value`` is the decoded text of a string, null for a JSON null, and compact JSON for anything else. That makes
    the string ``"12"`` look like the number 12, so types are inferred from a copy with a space after every quote.
    """

    def build_member(entry: Column, padded_value: Column) -> Column:
        json_type = (
            when(padded_value.isNull(), "null")
            .when(padded_value.startswith(" "), "string")
            .when(padded_value.startswith("{"), "object")
            .when(padded_value.startswith("["), "array")
            .when(padded_value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            entry["key"].alias("key"),
            json_type.alias("json_type"),
            entry["value"].alias("value"),
        )

    padded_values = map_values(
        decode(replace(text, lit('"'), lit('" ')), _STRING_MAP_TYPE)
    )
    return zip_with(
        map_entries(decode(text, _STRING_MAP_TYPE)), padded_values, build_member
    )


def parse_distinct_members(text: Column) -> Column:
    """Like ``parse_object_members``, but deduplicate by key, keeping the last occurrence."""

    def deduplicate_keys(members: Column) -> Column:
        keys = members["key"]
        deduplicated = F.filter(
            members,
            lambda member, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), member["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), members).otherwise(
            deduplicated
        )

    return _let(parse_object_members(text), deduplicate_keys)


def get_object_member(members: Column, key: str) -> Column:
    """Return the last object member with the given key, or null if there is none."""
    return try_element_at(
        F.filter(members, lambda member: member["key"] == key), lit(-1)
    )


def select_json_keys(text: Column, keys: Sequence[str]) -> Column:
    """Project a well-formed JSON object onto ``keys``, leaving values unchanged. Missing keys are set to ``null``."""

    def serialize_value(member: Column) -> Column:
        quoted = regexp_extract(to_json(array(member["value"])), r"(?s)\[(.*)\]", 1)
        return when(member["json_type"] == "string", quoted).otherwise(
            coalesce(member["value"], lit("null"))
        )

    def serialize_members(members: Column) -> Column:
        return concat_ws(
            ",",
            *[
                concat(
                    lit(f'"{key}":'),
                    _let(get_object_member(members, key), serialize_value),
                )
                for key in keys
            ],
        )

    marked = when(text.rlike(_MAY_HAVE_FRACTION), _mark_fractions(text)).otherwise(text)
    return _strip_sentinels(
        concat(
            lit("{"), _let(parse_object_members(marked), serialize_members), lit("}")
        )
    )


def extract_json_paths(
    text: Column, paths: Mapping[str, str], default: str | None = None
) -> Column:
    """Extract each named dotted path into a struct field: strings as is, other values as compact JSON.

    Each path segment is an object key; arrays are not indexed. For duplicate keys the last value is used. A missing
    path, or text that is not exactly one JSON object, yields ``default``, while an explicit JSON null yields null. All
    paths share one parse, except that a path is parsed separately from the paths it is a prefix of.
    """
    segments = {name: path.split(".") for name, path in paths.items()}
    layer_ids = {
        name: sum(keys[: len(other)] == other for other in segments.values())
        for name, keys in segments.items()
    }
    schemas = {
        n: _build_schema_from_paths(
            [segments[name] for name in paths if layer_ids[name] == n]
        )
        for n in layer_ids.values()
    }

    def parse_layer(schema: StructType) -> Column:
        marked = regexp_replace(text, _NEXT_NUMBER_OR_NULL, _SENTINEL_REPLACEMENT)
        with_null_resets = regexp_replace(marked, _NEXT_KEY, _NULL_RESET_REPLACEMENT)
        return decode(
            when(
                _may_have_duplicate_typed_key(text, schema), with_null_resets
            ).otherwise(marked),
            schema,
        )

    def extract_values(layers: Column) -> Column:
        values = {
            name: reduce(getitem, keys, layers[str(layer_ids[name])])
            for name, keys in segments.items()
        }
        return F.struct(
            *[value_or_default(value).alias(name) for name, value in values.items()]
        )

    def value_or_default(value: Column) -> Column:
        is_json_null = value == f"{_SENTINEL}null{_SENTINEL}"
        return when(value.isNull(), lit(default)).when(
            ~is_json_null, _strip_sentinels(value)
        )

    layers = F.struct(
        *[parse_layer(schema).alias(str(layer)) for layer, schema in schemas.items()]
    )
    return _let(when(is_json_object(text), layers), extract_values)


def get_json_shape(text: Column) -> Column:
    """Reduce well-formed JSON to its keys and types by emptying string values and setting numbers to 0."""
    strings_masked = regexp_replace(
        text, rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")', "$1$2$3"
    )
    return regexp_replace(
        strings_masked,
        rf'\G(?<kept>(?:"{_STRING_BODY}"|[^"\d-]++)*+)[-+.\deE]++',
        "${kept}0",
    )


def _build_schema_from_paths(paths: Sequence[Sequence[str]]) -> DataType:
    """Build a nested schema with a string leaf for each path. No path may be a prefix of another."""
    if not paths[0]:
        return StringType()
    keys = dict.fromkeys(path[0] for path in paths)
    return StructType(
        [
            StructField(
                key,
                _build_schema_from_paths(
                    [path[1:] for path in paths if path[0] == key]
                ),
            )
            for key in keys
        ]
    )


def _may_have_duplicate_typed_key(text: Column, schema: StructType) -> Column:
    """Conservatively check for duplicate keys of non-string fields. An escape sequence could encode any key."""

    def iter_typed_keys(struct: StructType) -> Iterator[str]:
        for field in struct:
            if not isinstance(field.dataType, StringType):
                yield field.name
            if isinstance(field.dataType, StructType):
                yield from iter_typed_keys(field.dataType)

    duplicate_checks = (
        substring_index(text, f'"{key}"', 2) != text for key in iter_typed_keys(schema)
    )
    return reduce(or_, duplicate_checks, text.contains("\\u") | text.contains("\\/"))


def _mark_fractions(text: Column) -> Column:
    return regexp_replace(text, _NEXT_FRACTION, _SENTINEL_REPLACEMENT)


def _strip_sentinels(text: Column, quote: str = '"') -> Column:
    """Remove sentinels from the text. ``quote`` is the pattern for the quotes that enclose them."""
    pattern = rf"(?s){quote}{_SENTINEL}<.*?{_SENTINEL}>{quote}:0,|(?:{quote})?{_SENTINEL}([-+.\w]++){_SENTINEL}(?:{quote})?"
    return regexp_replace(text, pattern, "$1")


def _decode_with_sentinels(text: Column, schema: DataType) -> Column:
    """Decode text containing sentinels. After reserialization, those nested in strings are in escaped quotes."""
    return decode(_strip_sentinels(to_json(decode(text, schema)), quote=r'\\"'), schema)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]
