"""Type-safe parsing of JSON documents that may be truncated or contain values of the wrong type.

Spark's JSON parser coerces any value to a string on request and returns partial results for malformed
documents. These helpers parse fields as variants, which preserve the JSON type, then convert each one.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    forall,
    format_string,
    from_json,
    get,
    is_variant_null,
    lit,
    map_filter,
    nullif,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from skyquilt.functions.expressions import bind

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The random suffix prevents collisions with keys in the input.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def _parse_strict(json_col: Column, schema: str) -> Column:
    """Parse ``json_col`` with a struct or map schema that admits the sentinel key; null unless it is one JSON object.

    The input is wrapped in an array and followed by a sentinel, which only parses second if the input is well-formed.
    """
    wrapped = concat(lit("["), json_col, lit(f',{{"{_SENTINEL_KEY}":true}}]'))
    parsed = from_json(wrapped, f"array<{schema}>", {"allowSingleQuotes": "false"})
    return bind(
        parsed,
        lambda objects: when(
            get(objects, 1)[_SENTINEL_KEY].isNotNull(), get(objects, 0)
        ),
    )


def parse_fields(json_col: Column, fields: str) -> Column:
    """Parse ``json_col`` into a struct with the given DDL ``fields``, or null if it is not a JSON object."""
    return _parse_strict(json_col, f"struct<{fields}, {_SENTINEL_KEY} boolean>")


def parse_object(json_col: Column, keys: Iterable[str]) -> Column:
    """Parse like ``parse_fields``, with one variant field per key."""
    return _parse_strict(
        json_col,
        f"struct<{', '.join(f'`{key}` variant' for key in [*keys, _SENTINEL_KEY])}>",
    )


def drop_json_keys(json_col: Column, keys: Iterable[str]) -> Column:
    """Remove ``keys`` from a JSON object and return the result as a JSON string."""
    keys_to_drop = list(keys)
    members = _parse_strict(json_col, "map<string, variant>")
    return to_json(map_filter(members, lambda key, _: ~key.isin(keys_to_drop)))


def merge_json_objects(left: Column, right: Column) -> Column:
    """Merge two compact JSON objects with disjoint keys, treating null as an empty object."""
    members = [
        nullif(regexp_extract(text, r"(?s)^\{(.*)\}\z", 1), lit(""))
        for text in (left, right)
    ]
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def get_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "variant")


def is_present(value: Column) -> Column:
    """Check that a field is neither missing nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Return null for anything else, including numeric strings."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_loose_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to double."""
    text = value.try_cast("string")
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def as_exact_int(number: Column) -> Column:
    """Cast ``number`` to int, or return null if it has a fractional part or overflows."""
    return when(number % 1 == 0, number.try_cast("int"))


def as_utc_time(value: Column) -> Column:
    """A time written as '2025-03-01 11:14' or '2025-03-01T11:14:09Z', whatever the session's time zone."""
    text = regexp_replace(
        as_text(value), r"^(\d{4}-\d\d-\d\d) (\d\d:\d\d)\z", "$1T$2:00Z"
    )
    return when(
        text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), text.try_cast("timestamp")
    )


def as_variant_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Return null for any other value."""
    return value.try_cast("array<variant>")


def as_double_array(value: Column) -> Column:
    """Cast a JSON array to an array of doubles, replacing non-numeric elements with null."""
    return transform(as_variant_array(value), as_number)


def as_string_array(value: Column) -> Column:
    """Cast a JSON array to an array of strings. Return null for a non-array or if any element is not a string."""
    strings = transform(as_variant_array(value), as_text)
    return bind(
        strings, lambda items: when(forall(items, lambda item: item.isNotNull()), items)
    )


def to_ndarray_json(data: Column, shape: Column, dtype: str) -> Column:
    """Serialize a possibly nested array of finite numbers to JSON with ``data``, ``shape`` and ``dtype`` fields."""
    template = '{"data": %s, "shape": %s, "dtype": "%s"}'
    return format_string(
        template, data.cast("string"), shape.cast("string"), lit(dtype)
    )
