import json
import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import raise_error, rand

from skyquilt.__main__ import main
from skyquilt.operators.band_stats import band_statistics, cube_moments
from skyquilt.plans.cubes import cube_assembly, cube_diff, cube_store_merge
from skyquilt.plans.datasets import training_set_load
from skyquilt.plans.deliveries import archive_extract, patch_folder_inventory
from skyquilt.plans.exports import flat_image_chunks, npy_export_reload
from skyquilt.plans.patches import (
    metadata_csv_reload,
    metadata_hash_table,
    patch_metadata_table,
)
from skyquilt.plans.statistics import image_band_stats, pixel_totals
from skyquilt.sources.keyed_table import KeyedTable
from skyquilt.sources.loose_files import read_key_lists, read_manifests, write_files
from skyquilt.sources.sinks import overwrite_csv, overwrite_parquet
from skyquilt.sources.tables import TableLocations
from skyquilt.sources.writes import list_current_folders
from skyquilt.streaming.totals import stream_band_totals
from skyquilt.workspace import resolve_output_folder, checkpoint_rows
from tests.awkward import CLASSES, make_band_members, metadata_path
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    read_csv_rows,
    get_file_mtimes,
    latest_write_folder,
    read_parquet_rows,
    read_rejected_rows,
    collect_rows,
    make_tar,
    write_tables,
)
from tests.synthetic import random_cubes


@pytest.fixture
def loose(tmp_path) -> TableLocations:
    """Write patch folders, key lists, a manifest and an archive as raw files and return their locations."""
    folder = tmp_path / "a delivery"
    files = {
        **{
            f"patches/{path}": content
            for path, content in make_band_members("A", np.ones((2, 2, 3), int))[:2]
        },
        f"patches/{metadata_path('A')}": json.dumps(
            {"labels": ["Dunes"]}, indent=2
        ).encode(),
        f"patches/{metadata_path('B')}": b'{"labels": []}',
        "lists/cloud_and_shadow.csv": b"B\n\nB\n A\n",
        "lists/seasonal_snow/part-0.csv": b"A\r\n",
        "manifests/small.csv": b"set,uri,label\nTRAIN,x/B.png,cloud\nTEST,x/A.png,clear\nTRAIN,x/A.png,\n",
        "archives/one.tar": make_tar([("a.txt", b"text")]),
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    subdirs = {
        "band_files": "patches",
        "metadata_files": "patches",
        "key_lists": "lists",
    }
    subdirs |= {"split_rows": "manifests", "archive_files": "archives"}
    return TableLocations(
        write_tables(tmp_path, land_classes=CLASSES),
        {name: folder / subdir for name, subdir in subdirs.items()},
    )


def test_jobs_read_raw_file_sources(spark, loose):
    columns = ("image_prefix", "labels", "has_snow", "has_cloud_and_shadow")
    patches = sorted(
        map(tuple, patch_metadata_table(spark, loose).select(*columns).collect())
    )
    assert patches == [("A", ["Sand, dunes"], 1, 0), ("B", [], 0, 1)]
    lines = sorted(
        map(
            tuple,
            training_set_load(spark, loose)
            .select("set_name", "ordinal", "image_prefix")
            .collect(),
        )
    )
    assert lines == [("TEST", 1, "A"), ("TRAIN", 1, "B"), ("TRAIN", 2, "A")]
    assert tuple(pixel_totals(spark, loose).first()) == (1, 2, 8, 1, 0)
    assert [
        row["pixel_sum"] for row in collect_rows(stream_band_totals(spark, loose))
    ] == [4, 4]
    assert tuple(archive_extract(spark, loose).first())[:4] == (
        "one.tar",
        1,
        "a.txt",
        4,
    )


def test_folder_with_empty_and_hidden_files_matches_table_source(spark, tmp_path):
    bands = dict(make_band_members("A", np.ones((2, 2, 3), int))) | {
        "A/A_B04.tif": b"",
        "B/._B_B02.tif": b"x",
        "C/d/e": b"",
    }
    for name, content in {**bands, metadata_path("A"): b""}.items():
        (path := tmp_path / "patches" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, timestamp_at(5).timestamp()))
    band_rows = [
        (name, None, timestamp_at(5), content) for name, content in bands.items()
    ]
    table_source = write_tables(
        tmp_path,
        band_files=band_rows,
        metadata_files=[(metadata_path("A"), timestamp_at(5), "")],
    )
    folder_source = TableLocations(
        table_source,
        dict.fromkeys(("band_files", "metadata_files"), tmp_path / "patches"),
    )
    assert tuple(pixel_totals(spark, folder_source).first()) == (3, 2, 8, 6, 1)
    for job in (pixel_totals, patch_folder_inventory):
        assert_rows_equal(
            job(spark, folder_source), collect_rows(job(spark, table_source))
        )


def test_manifest_parts_are_ordered_by_name_not_size(spark, tmp_path):
    (tmp_path / "small").mkdir()
    for part_no, uris in enumerate((["z"], ["y", "x", "w"] * 3, ["a", "b"])):
        (tmp_path / f"small/part-{part_no}.csv").write_text(
            "set,uri,label\n" + "".join(f"TEST,{u},\n" for u in uris)
        )
    assert (
        "".join(
            row.image_uri
            for row in sorted(read_manifests(spark, str(tmp_path)).collect())
        )
        == "zyxwyxwyxwab"
    )


def test_large_key_list_is_partitioned_and_preserves_blank_lines(spark, tmp_path):
    (tmp_path / "train.csv").write_text(f'{"K" * 90}\n\n"a,""b"\n' * 100_000)
    keys_df = read_key_lists(spark, str(tmp_path))
    assert keys_df.rdd.getNumPartitions() > 1
    assert dict(keys_df.groupBy("image_prefix").count().collect()) == dict.fromkeys(
        ("K" * 90, None, 'a,"b'), 100_000
    )


def test_json_with_trailing_content_is_invalid(spark, tmp_path):
    # The malformed JSON bodies are synthetic test data.
    suffixes = [
        "",
        " \n",
        ',"more":1',
        ',"complete":true}',
        "]",
        ",{}",
        ',{"labels":[]}]',
        "{}",
        "x",
    ]
    files = [
        (metadata_path(f"K{i}"), timestamp_at(0), '{"labels":["x"]}' + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    rows = sorted(
        metadata_hash_table(
            spark, write_tables(tmp_path, metadata_files=files)
        ).collect()
    )
    assert [row.labels for row in rows] == [["x"]] * 2 + [None] * 7


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (cube_store_merge, "pixels", [[7, 7, 7]]),
        (cube_diff, "n_unequal", [1]),
        (flat_image_chunks, "value_sum", [21]),
        (stream_band_totals, "pixel_sum", [7, 7, 7]),
    ],
)
def test_band_jobs_accept_custom_decoder(spark, tmp_path, job, column, expected):
    files = [
        (f"K/K_B{band}.tif", None, timestamp_at(0), b"7") for band in ("02", "03", "04")
    ]
    data_dir = write_tables(
        tmp_path, band_files=files, patch_cubes=[("K", "scene", 1, 1, [1, 2, 3])]
    )
    rows = collect_rows(
        job(
            spark,
            data_dir,
            decode=lambda payload: np.array([[int(payload)]], np.uint16),
        )
    )
    assert [row[column] for row in rows] == expected


def test_cube_outputs_are_readable_by_downstream_jobs(spark, awkward, out):
    def collect_band_stats(path) -> list[dict]:
        return collect_rows(
            image_band_stats(spark, TableLocations(awkward, {"patch_cubes": path}))
        )

    npy_export_reload(spark, awkward, out)
    assert_rows_equal(
        collect_band_stats(out / "npy_image_files"),
        collect_rows(image_band_stats(spark, awkward)),
    )
    for job, table in ((cube_assembly, "cubes"), (cube_store_merge, "cube_store")):
        job(spark, awkward, out).write.parquet(str(out / f"{table}.parquet"))
        assert_rows_equal(
            collect_band_stats(out / table),
            collect_band_stats(out / f"{table}.parquet"),
        )


def test_overwrite_is_atomic_and_never_deletes_files(spark, out):
    overwrite_parquet(spark.range(3), str(out))
    (out / "notes.txt").write_text("not the library's")
    mtimes_before = get_file_mtimes(out)
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_parquet(
            spark.range(5).filter(raise_error("made-up failure").isNull()), str(out)
        )
    assert spark.read.parquet(*list_current_folders(spark, str(out))).count() == 3
    overwrite_parquet(spark.range(5), str(out))
    assert spark.read.parquet(*list_current_folders(spark, str(out))).count() == 5
    assert mtimes_before.items() <= get_file_mtimes(out).items()


def test_random_cubes_are_valid_and_uniformly_distributed(spark):
    bands = band_statistics(cube_moments(random_cubes(spark, 20))).collect()
    assert [(band.n_patches, band.min_value, band.max_value) for band in bands] == [
        (20, 0, 3999)
    ] * 3
    assert [band.mean for band in bands] == pytest.approx([1999.5] * 3, abs=11)


def test_patch_metadata_table_writes_all_fields_and_reports(spark, awkward, out):
    patch_metadata_table(spark, awkward, out)
    written = {row["image_prefix"]: row for row in read_csv_rows(out / "metadata")}
    assert json.loads(written["S_0_1"]["bounds"]) == {
        "west": 1,
        "north": 2.5,
        "east": 3,
        "south": 4,
    }
    assert json.loads(written["S_0_1"]["other_fields"]) == {"orbit": [1]}
    assert written["odd_fields"]["remarks"] == 'a\r\nb,"c"'
    quarantined = {
        row["image_prefix"] for row in read_rejected_rows(out / "parsed_metadata")
    }
    assert {
        "spoilt",
        "null_body",
        "number_label",
    } <= quarantined and not quarantined & written.keys()
    report_rows = read_csv_rows(out / "flag_differences")
    differences = {
        row["list_name"]: (row["list_length"], row["flag_total"]) for row in report_rows
    }
    assert differences == {
        "cloud_and_shadow": ("21", "12"),
        "seasonal_snow": ("6", "5"),
    }


def test_hash_table_is_overwritten_and_preserves_all_fields(
    spark, supplied, awkward, out
):
    metadata_hash_table(spark, supplied, out)
    count = metadata_hash_table(spark, awkward, out).count()
    stored = {row["file_path"]: row for row in read_parquet_rows(out / "metadata")}
    assert (
        len(stored) == count
        and stored[metadata_path("S_0_1")]["bounds"]["north"] == 2.5
    )


def test_metadata_csv_reload_writes_multiple_files_with_headers(spark, supplied, out):
    metadata_csv_reload(spark, supplied, out, n_files=3)
    headers = [
        path.read_text().partition("\n")[0]
        for path in latest_write_folder(out / "metadata").glob("*.csv")
    ]
    assert (
        headers
        == ["image_prefix,labels,binarized_labels,has_cloud_and_shadow_target"] * 3
    )


def test_csv_round_trip_is_lossless(spark, out):
    texts = [
        "",
        None,
        " padded ",
        'a "quote"',
        '"',
        "back\\",
        "a,b",
        "two\nlines",
        "c\r\nd",
        "#",
        "text",
        "null",
        "é",
    ]
    numbers = [0.1 + 0.2, None, float("inf"), float("-inf"), float("nan"), 5e-324]
    rows = [(text, i, numbers[i % 6], [text]) for i, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "text string, place int, number double, texts array<string>"
    )
    assert_rows_equal(overwrite_csv(df, str(out)), collect_rows(df))


def test_write_files_prevents_path_traversal(spark, tmp_path):
    write_files(
        spark.sql("SELECT 'a/../../../b' AS target_path, X'01' AS payload"),
        str(tmp_path / "deep/out"),
    )
    assert [name.startswith("deep/out/") for name in get_file_mtimes(tmp_path)] == [
        True
    ]


def test_keyed_table_upserts_are_correct_across_compactions(spark, out):
    table, expected = (
        KeyedTable(
            spark, str(out), "key int, age int", "key", newest_by="age", compact_after=3
        ),
        {},
    )
    for version, rows in enumerate(
        [[(1, 5), (2, 5)], [(1, 3)], [(2, 7), (3, 1)], [(1, 4)], [], [(3, 2)], [(2, 6)]]
    ):
        previous_snapshot = dict(expected)
        for _ in range(2):
            table.upsert(spark.createDataFrame(rows, table.schema), version)
        expected |= {key: max(age, expected.get(key, 0)) for key, age in rows}
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
        assert (
            dict(map(tuple, table.read(before=version).collect())) == previous_snapshot
        )
    assert (
        len(list(out.glob("*-full-*"))) == 2 and len(list(out.glob("*-added-*"))) == 7
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpointed_df = checkpoint_rows(spark.range(3).select(rand()))
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        resolve_output_folder(spark, None, "job").startswith(root)
        and root in spark.sparkContext.getCheckpointDir()
    )
    assert checkpointed_df.collect() == checkpointed_df.collect()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_folder(
            SimpleNamespace(sparkContext=context, conf={}), None, "job"
        )


def test_cli_runs_job_with_settings(spark, awkward, tmp_path, out, monkeypatch):
    monkeypatch.setattr("skyquilt.__main__.get_session", lambda master, settings: spark)
    path_args = [
        "--data",
        awkward,
        "--out",
        str(out),
        "--result",
        str(tmp_path / "rows"),
    ]
    main(
        [
            "balanced_dataset_build",
            *path_args,
            "--set",
            "per_class=2",
            "--set",
            "image_folder=store://mine",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 4
    assert all(
        row["image_uri"].startswith("store://mine/")
        for row in read_csv_rows(out / "manifest")
    )
    with pytest.raises(SystemExit):
        main(["split_audit", "--set", "no_such_setting=1"])
