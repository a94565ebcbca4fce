"""Flags derived from key lists. The lists grow with the data, so they are joined like any other table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from skyquilt.functions.expressions import literal
from skyquilt.functions.labels import cloud_label
from skyquilt.operators.joins import join_wide
from skyquilt.schemas import CLOUD_LIST, SNOW_LIST

QUALITY_FLAGS = {"has_snow": SNOW_LIST, "has_cloud_and_shadow": CLOUD_LIST}


def get_list_keys(key_lists_df: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct non-null keys in the named list."""
    return (
        key_lists_df.filter(col("list_name") == list_name)
        .select("image_prefix")
        .dropna()
        .distinct()
    )


def with_flags(
    patches_df: DataFrame,
    key_lists_df: DataFrame,
    flags: Mapping[str, str] = QUALITY_FLAGS,
) -> DataFrame:
    """Add one 0/1 column per entry in ``flags``, indicating whether ``image_prefix`` is in the named list."""
    list_name = col("list_name")
    flags_df = (
        key_lists_df.filter(list_name.isin(*flags.values()))
        .groupBy("image_prefix")
        .agg(
            *[
                F.max((list_name == name).cast("int")).alias(flag)
                for flag, name in flags.items()
            ]
        )
    )
    return (
        patches_df.join(flags_df, "image_prefix", "left")
        .fillna(0, list(flags))
        .select(*patches_df.columns, *flags)
    )


def with_cloud_label(
    patches_df: DataFrame, key_lists_df: DataFrame, label_col: str = "class_label"
) -> DataFrame:
    """Add a binary class label based on membership in the cloud list."""
    return with_flags(patches_df, key_lists_df, {label_col: CLOUD_LIST}).withColumn(
        label_col, cloud_label(col(label_col))
    )


def with_cloud_flag_on_cubes(
    cubes_df: DataFrame, key_lists_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add the cloud flag to cubes. Avoiding a shuffle of these wide rows is worth measuring the list first."""
    cloud_keys_df = get_list_keys(key_lists_df, CLOUD_LIST).withColumn(flag_col, lit(1))
    return (
        join_wide(cubes_df, cloud_keys_df, "image_prefix", "left", store=True)
        .fillna(0, [flag_col])
        .select(*cubes_df.columns, flag_col)
    )


def audit_key_lists(key_lists_df: DataFrame, patches_df: DataFrame) -> DataFrame:
    """Count each list's blank lines, duplicates, keys found in ``patches_df`` and unmatched keys."""
    key_counts_df = key_lists_df.groupBy("list_name", "image_prefix").agg(
        count("*").alias("lines")
    )
    joined_df = key_counts_df.join(
        patches_df.select("image_prefix", lit(True).alias("known")),
        "image_prefix",
        "left",
    )
    n_lines = F.sum("lines")
    n_distinct = count("image_prefix")
    n_matched = count("known")
    n_blank = F.sum(when(col("image_prefix").isNull(), col("lines")).otherwise(0))
    return joined_df.groupBy("list_name").agg(
        n_lines.alias("n_lines"),
        n_blank.alias("n_blank"),
        (n_lines - n_blank - n_distinct).alias("n_repeats"),
        n_matched.alias("n_matched"),
        (n_distinct - n_matched).alias("n_unknown"),
        (n_matched == n_lines).alias("ok"),
    )


def filter_quality_lists(key_lists_df: DataFrame) -> DataFrame:
    return key_lists_df.filter(col("list_name").isin(*QUALITY_FLAGS.values()))


def flag_sum_exprs() -> list[Column]:
    """Return a sum expression for each quality flag, aliased to its list name."""
    return [
        count_if(col(flag) == 1).alias(name) for flag, name in QUALITY_FLAGS.items()
    ]


def find_flag_count_mismatches(
    key_lists_df: DataFrame, totals: Mapping[str, int]
) -> DataFrame:
    """Return the snow and cloud lists whose length differs from their total computed by ``flag_sum_exprs``."""
    lengths_df = (
        filter_quality_lists(key_lists_df)
        .groupBy("list_name")
        .agg(count("*").alias("list_length"))
    )
    comparison_df = lengths_df.withColumn(
        "flag_total", literal(dict(totals), "map<string, bigint>")[col("list_name")]
    )
    return comparison_df.withColumn(
        "difference", col("list_length") - col("flag_total")
    ).filter("difference != 0")
