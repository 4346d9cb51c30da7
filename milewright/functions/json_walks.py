"""Arrow UDFs for two cases Spark's JSON parser cannot handle: malformed text and arbitrarily deep nesting.

Helpers are nested functions so they are serialized with the task and executors do not need this package installed.
"""

import json
import re
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}


def extract_complete_objects(document: Column) -> Column:
    """Extract the text of every complete object up to the end of the document or its first syntax error.

    Only top-level objects and elements of a top-level array are included. The array may be unterminated.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def iter_values(text: str) -> Iterator[str]:
        decoder = json.JSONDecoder(parse_int=str, parse_constant=reject_constant)
        position = 0
        in_array = False
        after_element = False
        while (position := _WHITESPACE.match(text, position).end()) < len(text):
            if text[position] == ("]" if in_array else "["):
                position = position + 1
                in_array = not in_array
                after_element = False
                continue
            if after_element:
                if text[position] != ",":
                    return
                position = _WHITESPACE.match(text, position + 1).end()
            start = position
            position = decoder.raw_decode(text, position)[1]
            after_element = in_array
            yield text[start:position]

    def iter_objects(text: str | None) -> Iterator[str]:
        with suppress(ValueError, RecursionError):
            yield from (
                value for value in iter_values(text or "") if value.startswith("{")
            )

    @arrow_udf("array<string>")
    def extract_objects_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_objects(text)) for text in documents.to_pylist()],
            pa.list_(pa.string()),
        )

    return extract_objects_udf(document)


def extract_typed_paths(text: Column) -> Column:
    """Extract the distinct dotted ``path`` and ``json_type`` of keys at any depth in a well-formed JSON object.

    Arrays are not traversed, and for duplicate keys the last value is used. Null input yields an empty array.
    """

    def iter_paths(document: str | None) -> Iterator[tuple[str, str]]:
        stack = [("", json.loads(document or "{}", parse_int=float))]
        while stack:
            prefix, members = stack.pop()
            for key, value in members.items():
                # An escape sequence can produce an unpaired surrogate, which a string column cannot store.
                path = prefix + key.encode(errors="replace").decode()
                yield path, _JSON_TYPES.get(type(value), "null")
                if isinstance(value, dict):
                    stack.append((f"{path}.", value))

    @arrow_udf("array<struct<path: string, json_type: string>>")
    def extract_paths_udf(documents: pa.Array) -> pa.Array:
        entry_type = pa.struct({"path": pa.string(), "json_type": pa.string()})
        return pa.array(
            [sorted(set(iter_paths(document))) for document in documents.to_pylist()],
            pa.list_(entry_type),
        )

    return extract_paths_udf(text)
