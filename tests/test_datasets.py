import math
from collections import Counter

import numpy as np
import pytest

from skyquilt.operators.expectations import (
    ExpectationError,
    require_unique_non_null_rows,
)
from skyquilt.operators.manifests import require_complete_disjoint_split
from skyquilt.operators.sampling import exact_sample
from skyquilt.plans import datasets
from tests import brute_force
from tests.awkward import CLEAR, CLOUDY, metadata_path
from tests.brute_force import is_within_binomial_tolerance
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    read_csv_rows,
    write_reordered_tables,
    collect_rows,
    read_table_rows,
    write_tables,
)

EXPECTED_SPLIT_FRACTIONS = {"TRAIN": 0.8, "VALIDATION": 0.1, "TEST": 0.1}
RANDOM_JOBS = (
    datasets.stratified_split,
    datasets.holdout_split,
    datasets.fraction_sample,
    datasets.picks_with_replacement,
    datasets.balanced_dataset_build,
    datasets.balanced_dataset_extend,
    datasets.epoch_shuffle_batches,
)


def assert_split_stratified(rows: list[dict], cloudy_keys: set[str]) -> None:
    assert all(
        row["class_label"] == (CLOUDY if row["image_prefix"] in cloudy_keys else CLEAR)
        for row in rows
    )
    for label in (CLOUDY, CLEAR):
        split_counts = Counter(
            row["set_name"] for row in rows if row["class_label"] == label
        )
        assert set(split_counts) <= set(EXPECTED_SPLIT_FRACTIONS)
        assert all(
            is_within_binomial_tolerance(
                split_counts[name], split_counts.total(), fraction
            )
            for name, fraction in EXPECTED_SPLIT_FRACTIONS.items()
        )


def assert_manifest_written(manifest_dir, rows: list[dict]) -> None:
    expected = [
        {name: row[name] for name in ("set_name", "image_uri", "class_label")}
        for row in rows
    ]
    assert_rows_equal(read_csv_rows(manifest_dir), expected)


@pytest.mark.parametrize("job", RANDOM_JOBS)
def test_sampling_depends_on_seed_but_not_input_order(spark, supplied, tmp_path, job):
    reordered_dir = write_reordered_tables(
        supplied, tmp_path, "metadata_files", "key_lists", "split_rows", "patch_cubes"
    )
    rows = collect_rows(job(spark, supplied))
    assert_rows_equal(job(spark, reordered_dir), rows)
    with pytest.raises(AssertionError):
        assert_rows_equal(job(spark, supplied, seed=1), rows)


def test_stratified_split_covers_all_patches(spark, data):
    rows = collect_rows(datasets.stratified_split(spark, data))
    assert sorted(row["image_prefix"] for row in rows) == sorted(
        brute_force.get_patch_keys(data)
    )
    assert_split_stratified(rows, brute_force.get_list_keys(data, "cloud_and_shadow"))


def test_holdout_has_exact_sizes(spark, data):
    keys = sorted(row["image_prefix"] for row in read_table_rows(data, "patch_cubes"))
    rows = sorted(
        tuple(row.values()) for row in collect_rows(datasets.holdout_split(spark, data))
    )
    split_counts = Counter(name for _, name in rows)
    n_test = math.ceil(len(keys) / 5)
    assert [key for key, _ in rows] == keys
    assert (split_counts["TEST"], split_counts["VALIDATION"]) == (
        n_test,
        math.ceil((len(keys) - n_test) / 4),
    )
    first_half_counts = Counter(name for _, name in rows[: len(keys) // 2])
    assert all(
        is_within_binomial_tolerance(
            first_half_counts[name], len(keys) // 2, split_counts[name] / len(keys)
        )
        for name in EXPECTED_SPLIT_FRACTIONS
    )


def test_fraction_samples_have_their_expected_size(spark, data):
    patch_keys = brute_force.get_patch_keys(data)
    rows = collect_rows(datasets.fraction_sample(spark, data))
    for target_size in (20_000, 200):
        fraction, sample = min(1, target_size / len(patch_keys)), [
            row for row in rows if row["target_size"] == target_size
        ]
        assert {row["fraction"] for row in sample} == {fraction}
        assert len({row["image_prefix"] for row in sample} & patch_keys) == len(sample)
        assert (
            len(sample) == len(patch_keys)
            if fraction == 1
            else is_within_binomial_tolerance(len(sample), len(patch_keys), fraction)
        )


def test_samples_with_replacement_are_uniform_and_independent(spark, data):
    keys = sorted(brute_force.get_list_keys(data, "train"))
    rows = collect_rows(datasets.picks_with_replacement(spark, data))
    sample_counts = Counter(row["image_prefix"] for row in rows)
    assert sorted(row["pick_no"] for row in rows) == list(range(1, 1001)) and set(
        sample_counts
    ) <= set(keys)
    assert abs(len(sample_counts) - len(keys) * (1 - (1 - 1 / len(keys)) ** 1000)) <= 30
    first_half_keys = keys[: len(keys) // 2]
    assert is_within_binomial_tolerance(
        sum(sample_counts[key] for key in first_half_keys),
        1000,
        len(first_half_keys) / len(keys),
    )


@pytest.mark.parametrize("per_class", [1200, 5])
def test_balanced_dataset_has_equal_class_counts(spark, data, out, per_class):
    patch_keys = brute_force.get_patch_keys(data)
    cloudy_keys = brute_force.get_list_keys(data, "cloud_and_shadow")
    class_size = min(
        per_class, len(patch_keys & cloudy_keys), len(patch_keys - cloudy_keys)
    )
    rows = collect_rows(
        datasets.balanced_dataset_build(spark, data, out, per_class=per_class)
    )
    assert Counter(row["class_label"] for row in rows) == {
        CLOUDY: class_size,
        CLEAR: class_size,
    }
    assert len({row["image_prefix"] for row in rows} & patch_keys) == 2 * class_size
    assert all(
        row["image_uri"]
        == f"store://patch-images/png_image_files/{row['image_prefix']}.png"
        for row in rows
    )
    assert_split_stratified(rows, cloudy_keys)
    assert_manifest_written(out / "manifest", rows)


def test_extended_dataset_preserves_assignments_and_adds_balanced_classes(
    spark, data, out
):
    patch_keys = brute_force.get_patch_keys(data)
    cloudy_keys = brute_force.get_list_keys(data, "cloud_and_shadow")
    lines_by_key = brute_force.get_first_line_by_key(data, "small")
    rows = collect_rows(datasets.balanced_dataset_extend(spark, data, out))
    retained_rows = [
        (row["image_prefix"], row["set_name"], row["class_label"])
        for row in rows
        if row["origin"] == "kept"
    ]
    assert sorted(retained_rows) == sorted(
        (
            key,
            line["set_name"],
            line["class_label"] or (CLOUDY if key in cloudy_keys else CLEAR),
        )
        for key, line in lines_by_key.items()
    )
    added_rows = [row for row in rows if row["origin"] == "added"]
    added_keys = {row["image_prefix"] for row in added_rows}
    candidate_keys = patch_keys - lines_by_key.keys()
    assert candidate_keys & cloudy_keys <= added_keys <= candidate_keys and len(
        added_rows
    ) == len(added_keys) == 2 * len(candidate_keys & cloudy_keys)
    assert all(
        row["image_uri"] == f"store://patch-images/extended/{row['image_prefix']}.png"
        for row in rows
    )
    assert_split_stratified(added_rows, cloudy_keys)
    assert_manifest_written(out / "manifest", rows)
    assert {
        row["image_prefix"] or "" for row in read_csv_rows(out / "unknown_patches")
    } == lines_by_key.keys() - patch_keys


def test_extension_adds_all_clear_patches_when_clear_is_minority_class(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        metadata_files=[(metadata_path(key), timestamp_at(0), None) for key in "abcd"],
        key_lists=[("cloud_and_shadow", key) for key in "abc"],
        split_rows=[],
    )
    assert sorted(
        row["image_prefix"]
        for row in collect_rows(datasets.balanced_dataset_extend(spark, data_dir))
    ) == list("abcd")


def test_larger_exact_sample_is_superset_of_smaller_sample(spark):
    small_sample, large_sample = (
        {row["id"] for row in collect_rows(exact_sample(spark.range(9000), "id", n, 0))}
        for n in (2000, 2001)
    )
    assert (len(small_sample), len(large_sample)) == (
        2000,
        2001,
    ) and small_sample < large_sample


def test_augmented_manifest_is_written(spark, supplied, out):
    rows = collect_rows(datasets.augmented_dataset_manifest(spark, supplied, out))
    assert_manifest_written(out / "manifest", rows)


def test_each_epoch_is_an_independent_permutation(spark, data):
    train_lines = {
        line["line_no"]: (line["image_uri"], line["class_label"])
        for line in read_table_rows(data, "split_rows")
        if (line["dataset"], line["set_name"]) == ("large", "TRAIN")
    }
    rows = sorted(
        collect_rows(datasets.epoch_shuffle_batches(spark, data)),
        key=lambda row: (row["epoch"], row["line_no"]),
    )
    assert [(row["epoch"], row["line_no"]) for row in rows] == [
        (epoch, line_no) for epoch in (1, 2, 3) for line_no in sorted(train_lines)
    ]
    assert all(
        (row["image_uri"], row["class_label"]) == train_lines[row["line_no"]]
        for row in rows
    )
    assert all(row["batch_no"] == row["ordinal"] // 128 for row in rows)
    epoch_orders = np.reshape([row["ordinal"] for row in rows], (3, -1))
    original_order = np.arange(len(train_lines))
    assert (np.sort(epoch_orders) == original_order).all()
    assert (
        np.abs(np.corrcoef([original_order, *epoch_orders]) - np.eye(4)).max()
        <= 5 / len(train_lines) ** 0.5
    )


def test_loading_reports_unmatched_lines_and_incomplete_datasets(spark, awkward, out):
    loaded_counts = Counter(
        row["dataset"]
        for row in collect_rows(datasets.training_set_load(spark, awkward, out))
    )
    unmatched_counts = Counter(
        row["dataset"] for row in read_csv_rows(out / "unmatched_lines")
    )
    assert loaded_counts + unmatched_counts == {
        name: len(brute_force.get_valid_lines(awkward, name))
        for name in ("small", "large")
    }
    report_rows = read_csv_rows(out / "incomplete_datasets")
    incomplete_counts = {
        row["dataset"]: sum(int(row[name]) for name in EXPECTED_SPLIT_FRACTIONS)
        for row in report_rows
    }
    assert incomplete_counts == loaded_counts


@pytest.mark.parametrize(
    "second", ["('a', 'TEST')", "('a', 'TRAIN')", "('b', 'train')", "('b', NULL)"]
)
def test_split_validation_rejects_overlaps_duplicates_and_unknown_sets(spark, second):
    split_df = spark.sql(
        f"VALUES ('a', 'TRAIN'), {second} AS lines(image_prefix, set_name)"
    )
    with pytest.raises(ExpectationError):
        require_complete_disjoint_split(
            split_df, split_df.select("image_prefix").distinct().count()
        )


@pytest.mark.parametrize("values", ["(1)", "(1), (1)", "(1), (NULL)"])
def test_row_validation_rejects_missing_duplicate_and_null_rows(spark, values):
    with pytest.raises(ExpectationError):
        require_unique_non_null_rows(spark.sql(f"VALUES {values}"), 2)
