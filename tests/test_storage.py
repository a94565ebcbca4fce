"""Tests for non-local storage: ViewFs mount tables, S3 configuration, and URI schemes that only Spark supports."""

import pickle

import pytest
from pyarrow import fs as arrow_fs
from pyspark.sql.functions import col, lit, nullif

from skyquilt import workspace
from skyquilt.operators import joins
from skyquilt.sources.loose_files import read_files
from skyquilt.sources.storage import Folder, s3_file_system, tasks_can_open


@pytest.fixture
def set_hadoop(spark):
    """Yield a function that overrides the Hadoop configuration for the duration of a test."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_values = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_values.setdefault(name, hadoop_conf.get(name))
            hadoop_conf.set(name, value)

    yield override_conf
    for name, value in original_values.items():
        if value is None:
            hadoop_conf.unset(name)
        else:
            hadoop_conf.set(name, value)


@pytest.fixture
def mounted(set_hadoop, tmp_path) -> None:
    """Makes ``viewfs://store/data`` and ``opaque://store/data`` both lead to the test's folder."""
    set_hadoop(
        {
            "fs.viewfs.mounttable.store.link./data": tmp_path.as_uri(),
            "fs.viewfs.impl.disable.cache": "true",
            "fs.opaque.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
            "fs.opaque.impl.disable.cache": "true",
        }
    )


def test_files_round_trip_through_mount_table(spark, mounted, tmp_path):
    folder = "viewfs://store/data/not/there yet"
    Folder(spark, folder).write("K/K_B02.tif", b"band")
    assert (tmp_path / "not/there yet/K/K_B02.tif").read_bytes() == b"band"
    assert [
        (row.file_path, row.payload) for row in read_files(spark, folder).collect()
    ] == [("K/K_B02.tif", b"band")]


def test_per_bucket_s3_config_propagates_to_tasks(spark, set_hadoop):
    # The credentials and endpoint are dummy values.
    set_hadoop(
        {
            "fs.s3a.access.key": "general-id",
            "fs.s3a.secret.key": "general-secret",
            "fs.s3a.endpoint.region": "eu-west-1",
            "fs.s3a.bucket.patches.secret.key": "own-secret",
            "fs.s3a.bucket.patches.endpoint": "store.invalid:9000",
            "fs.s3a.bucket.patches.connection.ssl.enabled": "false",
        }
    )
    default_options = {
        "access_key": "general-id",
        "secret_key": "general-secret",
        "region": "eu-west-1",
    }
    bucket_options = default_options | {
        "secret_key": "own-secret",
        "endpoint_override": "store.invalid:9000",
        "scheme": "http",
    }
    task_fs = pickle.loads(pickle.dumps(s3_file_system(spark, "patches")))
    assert task_fs == arrow_fs.S3FileSystem(**bucket_options)
    assert (
        s3_file_system(spark, "other")
        == arrow_fs.S3FileSystem(**default_options)
        != task_fs
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_wide_join_works_when_only_spark_can_access_shared_storage(
    spark, mounted, without_broadcasts, monkeypatch, how
):
    root = "opaque://store/data"
    assert tasks_can_open(spark, workspace.shared_root(spark)) and not tasks_can_open(
        spark, root
    )
    for module in (workspace, joins):
        monkeypatch.setattr(module, "shared_root", lambda _: root)

    wide_df = workspace.checkpoint_as_parquet(
        spark.range(300).select(nullif("id", lit(7)).alias("key"), "id")
    )
    narrow_df = spark.range(0, 400, 7).select(
        col("id").alias("key"), lit(1).alias("flag")
    )
    joined_df = joins.join_wide(wide_df, narrow_df, "key", how)
    expected_df = wide_df.join(narrow_df, "key", how)
    assert (
        joined_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )
