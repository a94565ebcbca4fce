"""Data quality checks that a job runs on its output before passing it downstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)


class ExpectationError(RuntimeError):
    """Raised when a result violates an invariant that must hold for any input."""


def require(condition: bool, description: str) -> None:
    if not condition:
        raise ExpectationError(f"Check failed: {description}.")


def _hash_rows(df: DataFrame, sign: int) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *[col(name).isNull() for name in df.columns])
    return df.select(
        lit(sign).alias("sign"), row_hash.cast("decimal(20, 0)").alias("value")
    )


def require_same_rows(
    left_df: DataFrame, right_df: DataFrame, description: str
) -> None:
    """Require two DataFrames to match by row count and sum of 64-bit row hashes, which avoids a join."""
    hashes_df = _hash_rows(left_df, 1).unionByName(
        _hash_rows(right_df.select(*left_df.columns), -1)
    )
    require(
        not any(
            hashes_df.agg(F.sum("sign"), F.sum(col("sign") * col("value"))).first()
        ),
        description,
    )


def require_unique_non_null_rows(df: DataFrame, expected_count: int) -> None:
    """Require exactly ``expected_count`` rows, with no nulls or duplicates."""
    row_counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    has_null = array_contains(array(*[col(name).isNull() for name in df.columns]), True)
    total_count, distinct_count, null_row_count = row_counts_df.agg(
        F.sum("_copies"), count("*"), count_if(has_null)
    ).first()
    require(
        (total_count or 0) == expected_count,
        f"there are {expected_count} rows (found {total_count or 0})",
    )
    require(distinct_count == expected_count, "no row repeats")
    require(null_row_count == 0, f"none of {', '.join(df.columns)} is null")
