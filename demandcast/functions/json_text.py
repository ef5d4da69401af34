"""Strict JSON parsing and null-preserving JSON serialization.

``from_json`` stops after the first value and ignores trailing content. The parsers here read
``[<text>, <sentinel>]`` instead, where the sentinel contains a hash of the text. The sentinel is
parsed as the second of exactly two elements only if the text is a single complete JSON value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START_PATTERN = r"\A\s*\{"
_ARRAY_START_PATTERN = r"\A\s*\["
_QUOTED_BRACE_PATTERN = r'"(\{|\\u007[bB])'


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array to single-line JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def parse_object(text: Column, fields: str) -> Column:
    """Parse a JSON object with the DDL schema ``fields``; null unless ``text`` is exactly one object.

    Missing fields and type mismatches become null. For duplicate keys, the last value is used.
    Non-string values in string fields are returned as compact JSON.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":'), sentinel, lit("}]"))
    parsed = from_json(
        wrapped, f"array<struct<{fields}, _seal string>>", _STRICT_JSON_OPTIONS
    )
    value = _unwrap_if_sentinel(parsed, lambda last: last["_seal"] == sentinel)
    return when(text.rlike(_OBJECT_START_PATTERN), value)


def parse_objects(text: Column, fields: str) -> Column:
    """Parse the numeric ``fields`` of each object in a JSON array.

    Returns null unless ``text`` is exactly one array. Non-object elements are dropped.
    """
    # Elements are parsed as strings. Prefix JSON-like strings with a space so they are not
    # mistaken for objects.
    escaped = regexp_replace(text, _QUOTED_BRACE_PATTERN, '" $1')
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), escaped, lit(",["), sentinel, lit("]]"))
    parsed = from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
    elements = when(
        text.rlike(_ARRAY_START_PATTERN),
        _unwrap_if_sentinel(parsed, lambda last: get(last, 0) == sentinel),
    )
    objects = F.filter(elements, lambda element: element.startswith("{"))
    return transform(
        objects, lambda element: from_json(element, fields, _STRICT_JSON_OPTIONS)
    )


def _unwrap_if_sentinel(
    parsed: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return the first of exactly two elements if the second is the sentinel, otherwise null.

    Binding the array to a lambda variable ensures the JSON is parsed only once.
    """

    def extract_payload(items: Column) -> Column:
        return when((size(items) == 2) & is_sentinel(get(items, 1)), get(items, 0))

    return transform(array(parsed), extract_payload)[0]
