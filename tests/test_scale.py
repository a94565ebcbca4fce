"""Tests for the properties that jobs need to handle large, skewed or empty tables."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from skyquilt.functions.expressions import isin_strings
from skyquilt.imaging.codecs import decode_tiff
from skyquilt.jobs import get_all_jobs, load_duckdb_statements
from skyquilt.operators.joins import join_wide, lookup_join, apply_bloom_filter
from skyquilt.operators.ordering import with_row_numbers, with_running_totals
from skyquilt.plans.cubes import cube_assembly
from skyquilt.session import SCAN_BATCH_SETTING
from skyquilt.sources.tables import load
from tests.helpers import assert_rows_equal, collect_rows, run_sql


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df: DataFrame) -> float:
    partition_counts = (
        df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
    )
    counts = partition_counts.field("counts").to_pylist()
    return max(counts) / sum(counts)


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that skew can be measured on small test data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark) -> DataFrame:
    """Build a DataFrame with a hot key on 60% of rows, null keys, and values skewed toward zero."""
    group = when(col("id") % 5 < 3, "hot").when(
        col("id") % 5 == 3, (col("id") % 997).cast("string")
    )
    value = F.pow(0.9999, "id")
    return spark.range(0, 60_000, numPartitions=16).select(
        "id", group.alias("group"), value.alias("value")
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals_match_window_sum_and_distribute_hot_key(
    spark, fixed_partitions, by
):
    df = make_skewed_df(spark)
    group_window = Window.partitionBy(*by)
    amount = col("id") % 7
    totals_df = with_running_totals(df, {"sum": amount}, by=by, order=["value"])
    windows = {"sum": group_window.orderBy("value"), "sum_overall": group_window}
    expected_df = df.withColumns(
        {name: F.sum(amount).over(window) for name, window in windows.items()}
    )
    assert (
        totals_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )
    assert largest_task_share(totals_df) < 0.3


def test_row_numbers_use_code_point_order(spark):
    keys = ["", "A", "a", "é", "～", "\U0001f600", 'quo"te', "nul\x00"]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    numbered_df = with_row_numbers(df, "place", order=["key"], start=1)
    assert sorted((row.place, row.key) for row in numbered_df.collect()) == list(
        enumerate(sorted(keys), start=1)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_key_without_broadcasts(
    spark, without_broadcasts, fixed_partitions, how
):
    df = make_skewed_df(spark)
    lookup_df = df.groupBy("group").count().filter(col("group") != "3")
    joined_df = lookup_join(df, lookup_df, ["group"], how)
    expected_df = df.join(lookup_df, "group", how)
    assert (
        joined_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )
    assert largest_task_share(joined_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_wide_join_with_bloom_filter_matches_standard_join(
    spark, without_broadcasts, capsys, how
):
    wide_df = spark.range(30_000).select(
        nullif("id", lit(7)).cast("string").alias("key"), "id"
    )
    narrow_df = spark.range(0, 40_000, 20).select(
        nullif("id", lit(0)).cast("string").alias("key"), lit(1)
    )
    joined_df = join_wide(wide_df, narrow_df, "key", how)
    expected_df = wide_df.join(narrow_df, "key", how)
    assert re.search(
        r"(?s)SortMergeJoin.*BroadcastHashJoin LeftSemi",
        get_query_plan(joined_df, capsys),
    )
    assert (
        joined_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(100_000), spark.range(0, 100_000, 50), "id"
        ).collect()
    }
    assert (
        retained_ids >= set(range(0, 100_000, 50))
        and len(retained_ids) < 2000 + 0.02 * 100_000
    )


def test_results_are_unchanged_by_task_retries(spark, supplied):
    def flaky_decode(payload: bytes | None):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure of a first attempt")
        return decode_tiff(payload)

    assert_rows_equal(
        cube_assembly(spark, supplied, decode=flaky_decode),
        collect_rows(cube_assembly(spark, supplied)),
    )


@pytest.mark.parametrize(
    "name",
    ["batch_moments", "pixel_quartiles", "score_histograms", "training_set_load"],
)
def test_results_match_duckdb_without_broadcasts(
    spark, awkward, without_broadcasts, name
):
    assert_rows_equal(
        get_all_jobs()[name](spark, awkward),
        run_sql(awkward, load_duckdb_statements()[name]),
    )


@pytest.mark.parametrize(
    "name",
    ["band_stats_long", "band_file_stats", "pixel_totals", "linear_batch_scoring"],
)
def test_pixels_are_reduced_before_any_shuffle(
    spark, supplied, without_broadcasts, capsys, name
):
    exchanges = re.findall(
        r"\) Exchange\nInput.*",
        get_query_plan(get_all_jobs()[name](spark, supplied), capsys),
    )
    assert exchanges and not any(
        re.search(r"\b(pixels|payload)#", exchange) for exchange in exchanges
    )


@pytest.mark.parametrize(
    "name",
    ["flip_variants", "image_band_stats", "lookup_8bit", "convnet_batch_scoring"],
)
def test_per_cube_jobs_do_not_shuffle(spark, supplied, capsys, name):
    assert "Exchange" not in get_query_plan(
        get_all_jobs()[name](spark, supplied), capsys
    )


def test_session_limits_scan_batch_size_and_load_does_not_set_it(spark, supplied):
    assert spark.conf.get(SCAN_BATCH_SETTING) == "256"
    new_session = spark.newSession()
    load(new_session, supplied, "patch_cubes")
    assert new_session.conf.get(SCAN_BATCH_SETTING, None) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_wide_join_on_parquet_source_does_not_shuffle(
    spark, without_broadcasts, tmp_path, capsys, how
):
    key = nullif(col("id") % 50_000, lit(7)).cast("string").alias("key")
    spark.range(0, 80_000, numPartitions=2).select(
        col("id").alias("pixels"), key
    ).write.parquet(f"{tmp_path}/wide")
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    narrow_df = spark.range(7, 60_000, 20).select(key, "id")
    joined_df = join_wide(wide_df, narrow_df, "key", how)
    expected_df = wide_df.join(narrow_df, "key", how)
    assert "Exchange" not in get_query_plan(joined_df, capsys)
    assert joined_df.columns == expected_df.columns and Counter(
        joined_df.collect()
    ) == Counter(expected_df.collect())


@pytest.mark.parametrize(
    "name",
    [
        "pixel_quartiles",
        "pixel_value_counts",
        "epoch_augmentation",
        "npz_member_table",
        "cube_store_merge",
    ],
)
def test_flag_joins_do_not_shuffle_or_rescan_cubes(
    spark, awkward, request, capsys, name
):
    expected = collect_rows(get_all_jobs()[name](spark, awkward))
    request.getfixturevalue("without_broadcasts")
    plan = get_query_plan(result_df := get_all_jobs()[name](spark, awkward), capsys)
    assert not re.search(r"\) Exchange\nInput.*\b(pixels|payload)#", plan)
    assert len(re.findall(r"ReadSchema.*\b(?:pixels|payload):", plan)) == 1
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "average_precision",
        "precision_recall_curves",
        "precision_recall_long",
        "experiment_results_table",
    ],
)
def test_curve_jobs_scan_predictions_once(spark, awkward, monkeypatch, name):
    rows_read = spark.sparkContext.accumulator(0)
    predictions_df = load(spark, awkward, "predictions")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        "skyquilt.plans.evaluation.load",
        lambda *_: predictions_df.mapInArrow(count_rows, predictions_df.schema),
    )
    assert (
        collect_rows(get_all_jobs()[name](spark, awkward))
        and rows_read.value == predictions_df.count()
    )


@pytest.mark.parametrize("name", ["png_export", "augmented_image_export"])
def test_export_results_do_not_recompute_images(spark, awkward, capsys, name):
    assert not re.search(
        "MapInArrow|Scan parquet",
        get_query_plan(get_all_jobs()[name](spark, awkward), capsys),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, supplied, capsys):
    plan = get_query_plan(get_all_jobs()["operating_points"](spark, supplied), capsys)
    assert "EqualTo(set_name,TEST)" in plan and "image_prefix" not in plan
    filtered_df = load(spark, supplied, "patch_cubes").filter(
        isin_strings("image_prefix", [f"it's {n}" for n in range(99)])
    )
    assert re.search(
        r"PushedFilters: \[In\(image_prefix, \[it's",
        get_query_plan(filtered_df, capsys),
    )
    assert "pixels" not in get_query_plan(
        get_all_jobs()["holdout_split"](spark, supplied), capsys
    )
    assert "body" not in get_query_plan(
        get_all_jobs()["split_audit"](spark, supplied), capsys
    )


@pytest.mark.parametrize(
    "name", ["optimizer_ranges", "label_set_counts", "best_epochs", "trial_table"]
)
def test_each_json_document_is_parsed_once(spark, supplied, capsys, name):
    assert (
        get_query_plan(get_all_jobs()[name](spark, supplied), capsys).count(
            "from_json("
        )
        == 1
    )
