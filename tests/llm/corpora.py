"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyquilt.llm.corpus import TABLES

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept component_id document text_hash language quality copies new_text words features domain rate row count "
    "lines rank payload content original"
).split()


def random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def alter_words(text: str, positions) -> str:
    return " ".join(
        f"{word}x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


LONG_TEXT = random_text("long", 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "12 + 34",
    "one",
    "É é x y \U0001f600",
    "a\0b",
    "w" * 5000,
    LONG_TEXT,
]


def _to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows, table_name: str = "documents"
) -> DataFrame:
    """Build a three-partition DataFrame with all CONFLICTING_COLUMNS added. Rows may omit trailing columns."""
    base_df = spark.createDataFrame(
        _to_arrow_table(table_name, list(rows))
    ).repartition(3)
    return base_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def write_corpus(output_dir: Path, **tables) -> str:
    """Write all corpus tables, leaving unspecified ones empty."""
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, list(tables.get(name, []))),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def assert_columns_untouched(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that the input schema and CONFLICTING_COLUMNS values are preserved, and return the collected rows."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes and all(
        row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows
