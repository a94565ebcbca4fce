"""Table schemas for a text corpus, and column expressions shared by several operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    length,
    lit,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from skyquilt.operators.joins import join_wide
from skyquilt.sources.tables import DataLocation, resolve_table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}


def load(spark: SparkSession, location: DataLocation, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(resolve_table_path(location, table))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\v\f\r", text
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def text_hash() -> Column:
    """Hash the text. Combined with ``doc_id``, this identifies documents even when ids are null or duplicated."""
    return xxhash64("text").alias("text_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_join_key(
    docs: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame, str]:
    """Add a composite (``doc_id``, ``text_hash``) join key to both DataFrames and return them with the key's name.

    The key is null-safe: null ids compare equal.
    """
    key_col = unique_column_name(docs, "document")
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    keyed_decisions = decisions.withColumn(key_col, struct(doc_id, "text_hash")).drop(
        "doc_id", "text_hash"
    )
    return (
        docs.withColumn(key_col, struct(doc_id, text_hash())),
        keyed_decisions,
        key_col,
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents with a narrow table of per-document decisions. Text read from Parquet files is not shuffled."""
    keyed_docs, keyed_decisions, key_col = add_join_key(docs, decisions)
    return join_wide(keyed_docs, keyed_decisions, key_col, how).drop(key_col)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars``, if present, for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    temp_col = unique_column_name(docs, "new_text")
    n_chars = when(col(temp_col) != col("text"), length(temp_col)).otherwise(
        col("n_chars")
    )
    return (
        docs.withColumn(temp_col, text)
        .withColumns({"text": col(temp_col), "n_chars": n_chars})
        .drop(temp_col)
    )
