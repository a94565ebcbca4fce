"""Writers for output tables and their accompanying reports. Most read the written data back and return it."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from skyquilt.sources.csv_files import csv_writer, read_csv
from skyquilt.sources.storage import exists, qualify_path
from skyquilt.sources.writes import list_current_folders, new_write_folder

log = logging.getLogger(__name__)


def overwrite_parquet(df: DataFrame, table_path: str, *partition_by: str) -> DataFrame:
    folder = new_write_folder(df.sparkSession, table_path)
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def overwrite_parts(df: DataFrame, table_path: str, partition_col: str) -> str:
    """Overwrite the Parquet partitions named in ``partition_col``, each as ``part=NAME`` in the returned folder."""
    folder = qualify_path(
        df.sparkSession, new_write_folder(df.sparkSession, table_path, overwrite=False)
    )
    df.withColumn("part", col(partition_col)).write.parquet(folder, partitionBy="part")
    return folder


def overwrite_csv(df: DataFrame, table_path: str) -> DataFrame:
    """Write one CSV file, with a header, per partition of ``df``."""
    folder = new_write_folder(df.sparkSession, table_path)
    csv_writer(df).save(folder)
    return read_csv(df.sparkSession, folder, df.schema)


def save_with_rejects(
    df: DataFrame, table_path: str, *, overwrite: bool = True
) -> DataFrame:
    """Write accepted and rejected rows as Parquet in a single pass, and return all of the table's accepted rows.

    Rows with a non-null ``problem`` go to the ``status=rejected`` partition, and the rest to ``status=accepted``.
    """
    spark = df.sparkSession
    folder = new_write_folder(spark, table_path, overwrite=overwrite)
    status = when(col("problem").isNull(), "accepted").otherwise("rejected")
    df.withColumn("status", status).write.parquet(folder, partitionBy="status")
    if exists(spark, rejected_path := f"{folder}/status=rejected"):
        n_rejected = spark.read.schema(df.schema).parquet(rejected_path).count()
        log.warning("%d rejected row(s) are kept in %s", n_rejected, rejected_path)
    return read_accepted(spark, table_path, df.drop("problem").schema)


def _read_status(
    spark: SparkSession, table_path: str, schema: StructType | str, status: str
) -> DataFrame:
    folders = [
        f"{folder}/status={status}"
        for folder in list_current_folders(spark, table_path)
    ]
    return spark.read.schema(schema).parquet(
        *[folder for folder in folders if exists(spark, folder)]
    )


def read_accepted(
    spark: SparkSession, table_path: str, schema: StructType | str
) -> DataFrame:
    """Read the accepted rows written by ``save_with_rejects``."""
    return _read_status(spark, table_path, schema, "accepted")


def read_rejected(
    spark: SparkSession, table_path: str, schema: StructType | str
) -> DataFrame:
    """Read the rejected rows written by ``save_with_rejects``."""
    return _read_status(spark, table_path, schema, "rejected")


def write_findings(findings_df: DataFrame, table_path: str) -> None:
    """Write non-fatal findings as CSV and log their count."""
    if n_findings := overwrite_csv(findings_df, table_path).count():
        log.warning("%d finding(s) are listed in %s", n_findings, table_path)


def read_or_compute(
    spark: SparkSession, table_path: str, schema: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a CSV table, computing and writing it first unless an earlier run committed it."""
    if folders := list_current_folders(spark, table_path):
        return read_csv(spark, folders, schema)
    return overwrite_csv(compute(), table_path)
