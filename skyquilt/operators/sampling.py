"""Reproducible sampling, splitting and shuffling. ``key`` must always name a column that is unique in ``df``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from skyquilt.functions.draws import weighted_choice, uniform
from skyquilt.functions.expressions import integer_divide, explode_records
from skyquilt.operators.ordering import with_row_numbers
from skyquilt.schemas import TEST, TRAIN, VALIDATION
from skyquilt.workspace import checkpoint_rows

SPLIT_FRACTIONS = {TRAIN: 0.8, VALIDATION: 0.1, TEST: 0.1}
# Samples up to this size use a top-k query, which merges the top rows of every partition in a single task.
_SMALL_SAMPLE_THRESHOLD = 2_000


def assign_random_split(
    key: str, seed: int, fractions: Mapping[str, float] = SPLIT_FRACTIONS
) -> Column:
    """Assign each row to a split independently, so every class and scene has the same expected proportions."""
    return weighted_choice(uniform("set", seed, key), fractions)


def with_random_ordinal(
    df: DataFrame, key: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``ordinal``, a uniformly random permutation of 0..n-1 within each group, and ``group_size``."""
    return with_row_numbers(
        df, "ordinal", by=by, order=[uniform("shuffle", seed, *by, key), key]
    )


def exact_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    if size <= _SMALL_SAMPLE_THRESHOLD:
        return df.orderBy(uniform("shuffle", seed, key), key).limit(size)
    return (
        with_random_ordinal(df, key, seed)
        .filter(col("ordinal") < size)
        .select(*df.columns)
    )


def sample_by_expected_size(
    df: DataFrame, key: str, target_sizes: Sequence[int], seed: int
) -> DataFrame:
    """Take one Bernoulli sample per ``target_size``, using the ``fraction`` that gives that expected size."""
    df = checkpoint_rows(df)
    n_rows = max(df.count(), 1)
    targets = explode_records(
        *[
            {"target_size": size, "fraction": min(1.0, size / n_rows)}
            for size in target_sizes
        ]
    )
    return df.select("*", targets).filter(
        uniform("sample", seed, "target_size", key) < col("fraction")
    )


def sample_with_replacement(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly with replacement, numbered by a 1-based ``pick_no``."""
    df = checkpoint_rows(df)
    sampled_indices = df.sparkSession.range(1, size + 1).select(
        col("id").cast("int").alias("pick_no"),
        floor(uniform("pick", seed, "id") * df.count()).alias("place"),
    )
    return (
        with_row_numbers(df, "place", order=[key])
        .join(sampled_indices, "place")
        .select("pick_no", *df.columns)
    )


def assign_holdout_split(
    df: DataFrame,
    key: str,
    seed: int,
    test_divisor: int = 5,
    validation_divisor: int = 4,
) -> DataFrame:
    """Add ``set_name`` with exact split sizes: a fraction of all rows for test, then of the rest for validation."""
    size = col("group_size")
    ordinal = col("ordinal")
    n_test = integer_divide(size + (test_divisor - 1), test_divisor)
    n_validation = integer_divide(
        size - n_test + (validation_divisor - 1), validation_divisor
    )
    set_name = (
        when(ordinal < n_test, TEST)
        .when(ordinal < n_test + n_validation, VALIDATION)
        .otherwise(TRAIN)
    )
    return with_random_ordinal(df, key, seed).select(
        *df.columns, set_name.alias("set_name")
    )
