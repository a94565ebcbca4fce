"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
)


def literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal without building an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def isin_strings(column: str, values: Collection[str]) -> Column:
    """Build an ``isin`` predicate for many strings in one JVM call. Values are hex-encoded to avoid escaping."""
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in sorted(values)
    )
    return expr(f"`{column}` IN ({literals})") if values else lit(False)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def explode_records(*records: dict[str, object]) -> Column:
    """Explode each input row into one row per record. Record values may be columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
