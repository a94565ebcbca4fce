"""Deterministic sampling based on a hash of the row key.

Unlike ``rand()``, the values do not depend on row order or partitioning, so they are reproducible across
reruns and task retries. Different ``salt`` strings produce independent draws.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key_cols), 11) / float(
        2**53
    )


def uniform_choice(draw: Column, options: Sequence[str]) -> Column:
    """Map a ``uniform`` draw to one of ``options`` with equal probability."""
    return lit(list(options))[(draw * len(options)).cast("int")]


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a ``uniform`` draw to a key of ``weights`` with probability proportional to its weight."""
    cum_weights = list(accumulate(weights.values()))
    return coalesce(
        *[
            when(draw < bound / cum_weights[-1], name)
            for name, bound in zip(weights, cum_weights)
        ]
    )
