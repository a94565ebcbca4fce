"""Lossless CSV I/O: nested columns are serialised as JSON, and empty strings stay distinct from nulls."""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import from_csv, from_json, to_csv, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Unquoted empty fields are always null. Setting a different null marker preserves quoted ones as empty strings.
_READ_OPTIONS = {"multiLine": True, "nullValue": "\uffff"}


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a CSV reader for non-nested columns, which are matched to ``schema`` by position."""
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(header=True, **_DIALECT_OPTIONS, **_READ_OPTIONS)
    )


def parse_line(line: Column, schema: str) -> Column:
    """Parse a CSV line into a struct."""
    return from_csv(
        line,
        schema,
        {
            name: str(value)
            for name, value in {**_DIALECT_OPTIONS, **_READ_OPTIONS}.items()
        },
    )


def format_line(fields: Column) -> Column:
    """Serialise a struct as a CSV line."""
    return to_csv(
        fields, {name: str(value) for name, value in _DIALECT_OPTIONS.items()}
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    json_cols = {
        field.name: to_json(field.name) for field in df.schema if _is_nested(field)
    }
    return (
        df.withColumns(json_cols)
        .write.format("csv")
        .options(header=True, **_DIALECT_OPTIONS)
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files with headers into one DataFrame. Columns declared as nested in ``schema`` are parsed from JSON."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if _is_nested(field) else field
            for field in target_schema
        ]
    )
    parsed_cols = {
        field.name: from_json(field.name, field.dataType)
        for field in target_schema
        if _is_nested(field)
    }
    return (
        csv_reader(spark, csv_schema)
        .option("mode", "FAILFAST")
        .load(paths)
        .withColumns(parsed_cols)
    )
