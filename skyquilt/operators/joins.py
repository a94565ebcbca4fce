"""Joins that avoid shuffling the large side when it is safe to, with fallback strategies otherwise.

The small side is checkpointed and measured first. It is broadcast only if its size is within
``spark.skyquilt.broadcastBytes``; this decision does not rely on the planner's size estimate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from skyquilt.operators.stored_joins import join_in_place, with_row_ranges
from skyquilt.sources.storage import tasks_can_open
from skyquilt.workspace import (
    compact_partitions,
    checkpoint_rows,
    checkpoint_as_parquet,
    checkpoint_with_aggregates,
    shared_root,
    get_shuffle_partitions,
)

BROADCAST_LIMIT_SETTING = "spark.skyquilt.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
# Maximum number of hot keys to salt. Any other key accounts for less than 1/1000 of the rows.
_MAX_HOT_KEYS = 1000
# Splits are hash-partitioned, so they must be small to balance rows across tasks.
_SPLITS_PER_TASK = 8
# Bloom filter limits, in 64-bit words. With more keys per word, most rows would pass as false positives.
_MAX_FILTER_WORDS = 1 << 22
_MAX_KEYS_PER_WORD = 24


def _checkpoint_and_measure(df: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the checkpointed DataFrame, its row count, and whether its JSON size is within the broadcast limit."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    checkpointed_df, (row_count, size_bytes) = checkpoint_with_aggregates(
        df, count("*"), F.sum(octet_length(to_json(struct("*"))))
    )
    can_broadcast = (size_bytes or 0) <= limit_bytes
    return (
        (
            compact_partitions(checkpointed_df, row_count)
            if can_broadcast
            else checkpointed_df
        ),
        row_count,
        can_broadcast,
    )


def _build_bloom_filter(
    keys_df: DataFrame, join_key: str, key_count: int
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter with three bits per key. Return its table of words and the membership join condition."""
    word_index = pmod(
        xxhash64(join_key), lit(min(key_count // 4 + 1, _MAX_FILTER_WORDS))
    )
    # shiftleft uses only the lowest six bits of the shift amount.
    shifts = [shiftright(F.hash(join_key), offset) for offset in (0, 6, 12)]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    words_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return broadcast(compact_partitions(words_df, key_count)), might_contain


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. A later join must drop false positives."""
    return df.join(
        *_build_bloom_filter(keys_df, join_key, keys_df.count()), "left_semi"
    )


def join_wide(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    store: bool = False,
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti join on wide rows that are expensive to shuffle, such as cubes.

    If ``narrow_df`` is too large to broadcast, Parquet-backed wide rows are joined in place by shuffling only their
    keys. With ``store``, other inputs are first written to Parquet. Otherwise, or if only Spark itself can access the
    shared storage, a bounded-size Bloom filter is broadcast, and only the wide rows that pass it are shuffled into
    the exact join.
    """
    narrow_df, row_count, can_broadcast = _checkpoint_and_measure(narrow_df)
    if can_broadcast:
        return wide_df.join(broadcast(narrow_df), join_key, how)
    if tasks_can_open(wide_df.sparkSession, shared_root(wide_df.sparkSession)):
        if (row_ranges_df := with_row_ranges(wide_df)) is not None:
            return join_in_place(row_ranges_df, narrow_df, join_key, how)
        if store:
            return join_in_place(
                with_row_ranges(checkpoint_as_parquet(wide_df)),
                narrow_df,
                join_key,
                how,
            )
    if row_count > _MAX_KEYS_PER_WORD * _MAX_FILTER_WORDS:
        return wide_df.join(narrow_df, join_key, how)

    bloom_filter_df, might_contain = _build_bloom_filter(narrow_df, join_key, row_count)
    joined_df = wide_df.join(bloom_filter_df, might_contain, "left_semi").join(
        narrow_df, join_key, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        wide_df.join(bloom_filter_df, might_contain, "left_anti"),
        allowMissingColumns=True,
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a possibly skewed ``df`` to ``lookup_df``, which must have one row per key.

    A lookup too large to broadcast is shuffled, and each hot key is salted in proportion to its row count.
    """
    join_keys = list(join_keys)
    lookup_df, _, can_broadcast = _checkpoint_and_measure(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), join_keys, how)

    rows_per_split = (
        df.count() // (_SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)) + 1
    )
    split_counts_df = df.groupBy(*join_keys).agg(
        ceil(count("*") / rows_per_split).cast("int").alias("_pieces")
    )
    hot_keys_df = broadcast(
        checkpoint_rows(
            split_counts_df.filter("_pieces > 1")
            .orderBy(desc("_pieces"))
            .limit(_MAX_HOT_KEYS)
        )
    )
    n_splits = coalesce("_pieces", lit(1))
    # The input partition ID spreads even exact duplicates. Unlike a random salt, this is deterministic across retries.
    hashed_df = df.withColumn("_spread", xxhash64(spark_partition_id(), *df.columns))
    salt = pmod("_spread", n_splits).cast("int")
    salted_df = (
        hashed_df.join(hot_keys_df, join_keys, "left")
        .withColumn("_salt", salt)
        .drop("_spread", "_pieces")
    )
    replicated_lookup_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_splits - 1))
    )
    return salted_df.join(
        replicated_lookup_df.drop("_pieces"), [*join_keys, "_salt"], how
    ).drop("_salt")
