from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from skyquilt.imaging.codecs import decode_tiff
from skyquilt.imaging.radiometry import match_moments_to_8bit
from skyquilt.plans import images
from tests import brute_force
from tests.brute_force import BANDS, is_within_binomial_tolerance
from tests.helpers import (
    assert_rows_equal,
    read_csv_rows,
    make_cube_row,
    write_reordered_tables,
    collect_rows,
    make_tiff,
    write_tables,
)


def test_rotation_matches_brute_force(spark, awkward):
    cubes = brute_force.get_valid_cubes(awkward)
    rows = collect_rows(images.rotate_images(spark, awkward))
    rotations = sorted((row["image_prefix"], row["angle"]) for row in rows)
    assert rotations == [(key, angle) for key in sorted(cubes) for angle in (37, 200)]
    for row in rows:
        expected = brute_force.rotate(cubes[row["image_prefix"]], row["angle"])
        np.testing.assert_allclose(row["rotated"], expected.ravel(), atol=1e-8)


def test_resizing_matches_brute_force(spark, data):
    cubes = brute_force.get_valid_cubes(data)
    rows = collect_rows(images.resize_bicubic(spark, data))
    assert sorted(row["image_prefix"] for row in rows) == sorted(cubes)
    for row in rows:
        expected = brute_force.resize(cubes[row["image_prefix"]])
        assert (row["height"], row["width"]) == expected.shape[:2]
        assert np.abs(row["pixels"] - expected.ravel()).max() <= 0.500001


def test_plane_rescale_is_exact(spark, data):
    expected = [
        {
            "image_prefix": key,
            "band": band,
            "plane": brute_force.rescale_band(plane, Decimal(128), Decimal(64)).ravel(),
        }
        for key, cube in brute_force.get_valid_cubes(data).items()
        for band, plane in zip(BANDS, np.moveaxis(cube, -1, 0))
    ]
    assert_rows_equal(images.plane_rescale(spark, data), expected)


def test_calibration_is_exact(spark, data):
    cubes = brute_force.get_valid_cubes(data)
    all_pixels = np.concatenate([cube.reshape(-1, 3) for cube in cubes.values()])
    target_stats = [brute_force.mean_and_std(band) for band in all_pixels.T]

    def calibrate(cube: np.ndarray) -> np.ndarray:
        return np.dstack(
            [brute_force.rescale_band(cube[..., i], *target_stats[i]) for i in range(3)]
        ).ravel()

    expected = [
        {"image_prefix": key, "calibrated": calibrate(cube)}
        for key, cube in cubes.items()
    ]
    assert_rows_equal(images.calibrate_images(spark, data), expected)


def test_calibration_is_noop_for_single_cube(spark, tmp_path):
    image = np.random.default_rng(0).integers(0, 256, (7, 11, 3))
    data_dir = write_tables(tmp_path, patch_cubes=[make_cube_row("K", image)])
    assert (
        collect_rows(images.calibrate_images(spark, data_dir))[0]["calibrated"]
        == image.ravel().tolist()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    arrays(
        np.int64,
        st.integers(1, 12),
        elements=st.sampled_from([0, 1, 2, 3, 10, 65534, 65535]),
    )
)
def test_moment_matching_is_exact_at_integer_boundaries(plane):
    actual = match_moments_to_8bit(plane[None], Fraction(128), Fraction(64**2))[0]
    assert (
        actual.tolist()
        == brute_force.rescale_band(plane, Decimal(128), Decimal(64)).tolist()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.integers(0, 85), st.binary(max_size=6))
def test_decode_tiff_never_raises_on_corrupt_input(offset, corrupt_bytes):
    valid_tiff = make_tiff(np.arange(6).reshape(2, 3))
    assert decode_tiff(valid_tiff[:offset]) is None
    plane = decode_tiff(
        valid_tiff[:offset] + corrupt_bytes + valid_tiff[offset + len(corrupt_bytes) :]
    )
    assert plane is None or plane.ndim == 2


def test_normalization_returns_nulls_for_constant_band_and_no_rows_without_training_cubes(
    spark, tmp_path
):
    cubes = [make_cube_row("K", np.array([[[1, 5, 0], [3, 5, 8]]]))]
    with_train_dir = write_tables(
        tmp_path / "listed", patch_cubes=cubes, key_lists=[("train", "K")]
    )
    assert collect_rows(images.normalize_cubes(spark, with_train_dir))[0][
        "normalized"
    ] == [-1, None, -1, 1, None, 1]
    centered_df = images.normalize_cubes(
        spark, with_train_dir, processor=lambda stack, means, stds: stack - means
    )
    assert collect_rows(centered_df)[0]["normalized"] == [-1, 0, -4, 1, 0, 4]
    no_train_dir = write_tables(
        tmp_path / "unlisted", patch_cubes=cubes, key_lists=[("train", "k")]
    )
    assert images.normalize_cubes(spark, no_train_dir).isEmpty()


def test_display_window_requires_increasing_bounds(spark, awkward):
    with pytest.raises(ValueError, match="window"):
        images.display_window_8bit(spark, awkward, low=9, high=9)


def assert_augmented(row: dict, cube: np.ndarray) -> None:
    expected = brute_force.augment(cube, row["flip_mode"], row["angle"])
    assert np.abs(row["pixels"] - expected.ravel()).max() <= 0.500001


def test_epoch_augmentation_applies_sampled_transforms(spark, awkward):
    cubes = brute_force.get_valid_cubes(awkward)
    rows = collect_rows(images.epoch_augmentation(spark, awkward))
    keys = sorted(cubes.keys() & brute_force.get_list_keys(awkward, "train"))
    assert sorted((row["epoch"], row["image_prefix"]) for row in rows) == [
        (e, key) for e in (1, 2) for key in keys
    ]
    for row in rows:
        assert_augmented(row, cubes[row["image_prefix"]])


def test_epoch_augmentation_sampling_is_unbiased_and_deterministic(
    spark, supplied, tmp_path
):
    rows = collect_rows(images.epoch_augmentation(spark, supplied))
    outcomes = Counter((row["flip_mode"], row["angle"] is None) for row in rows)
    assert len(outcomes) == 8
    assert all(
        is_within_binomial_tolerance(count, len(rows), 1 / 12 if mode else 1 / 4)
        for (mode, _), count in outcomes.items()
    )
    angles = np.array([row["angle"] for row in rows if row["angle"] is not None])
    assert (
        1 <= angles.min()
        and angles.max() <= 360
        and is_within_binomial_tolerance((angles < 90.75).sum(), len(angles), 0.25)
    )
    assert_rows_equal(
        images.epoch_augmentation(
            spark,
            write_reordered_tables(supplied, tmp_path, "patch_cubes", "key_lists"),
        ),
        rows,
    )


def test_epoch_augmentation_accepts_custom_augmentation(spark, awkward):
    zeroed_df = images.epoch_augmentation(
        spark, awkward, augmentation=lambda stack, flip_modes, angles: stack * 0
    )
    assert {value for row in collect_rows(zeroed_df) for value in row["pixels"]} == {0}


def test_augmented_export_writes_each_variant_and_reports_missing_cubes(
    spark, awkward, out
):
    cubes = brute_force.get_valid_cubes(awkward)
    lines = brute_force.get_first_line_by_key(awkward, "large")
    rows = collect_rows(images.augmented_image_export(spark, awkward, out))
    assert sorted(
        (row["image_prefix"], row["suffix"], row["set_name"]) for row in rows
    ) == sorted(
        (key, suffix, lines[key]["set_name"])
        for key in lines.keys() & cubes.keys()
        for suffix in (
            [""]
            if lines[key]["set_name"] == "TEST"
            else ["", "_flip", "_rotate", "_flip_and_rotate"]
        )
    )
    for row in rows:
        assert (row["flip_mode"] is not None) == ("flip" in row["suffix"])
        assert (row["angle"] is not None) == ("rotate" in row["suffix"])
        assert_augmented(row, cubes[row["image_prefix"]])
        png_bytes = (
            out / f"augmented/{row['image_prefix']}{row['suffix']}.png"
        ).read_bytes()
        assert brute_force.read_png(png_bytes).ravel().tolist() == row["pixels"]
    assert {
        row["image_prefix"] or "" for row in read_csv_rows(out / "missing_cubes")
    } == lines.keys() - cubes.keys()
