"""End-to-end ETL from delivered archives to normalised images. Restarts reuse completed stages."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, try_validate_utf8, when

from skyquilt.imaging.codecs import decode_tiff
from skyquilt.operators.band_files import Decoder, assemble_cubes
from skyquilt.operators.band_stats import (
    STATISTICS_SCHEMA,
    band_statistics,
    cube_moments,
)
from skyquilt.operators.images import normalize
from skyquilt.operators.joins import join_wide
from skyquilt.operators.key_lists import (
    QUALITY_FLAGS,
    get_list_keys,
    filter_quality_lists,
)
from skyquilt.operators.metadata import (
    PATCH_TABLE_SCHEMA,
    get_latest_metadata,
    metadata_error_expr,
    build_patch_table,
)
from skyquilt.operators.publishing import select_files_to_publish
from skyquilt.schemas import CUBE_SCHEMA, TRAIN_LIST
from skyquilt.sources.archives import MEMBER_SCHEMA, read_members, extract_tar_members
from skyquilt.sources.csv_files import read_csv
from skyquilt.sources.loose_files import write_files
from skyquilt.sources.sinks import (
    overwrite_csv,
    overwrite_parquet,
    read_accepted,
    write_findings,
    save_with_rejects,
)
from skyquilt.sources.tables import DataLocation, load, load_archives, load_vocabulary
from skyquilt.sources.writes import list_current_folders
from skyquilt.workspace import resolve_output_folder

log = logging.getLogger(__name__)

DEFAULT_STAGES = ("members", "metadata", "cubes", "band_stats", "normalized")
_NORMALIZED_SCHEMA = "image_prefix string, labels array<string>, has_snow int, has_cloud_and_shadow int, normalized array<double>"


@dataclass(frozen=True)
class _EtlStages:
    """ETL stages that exchange data only through tables. Each writes the table named after it as its final output."""

    spark: SparkSession
    data: DataLocation
    out: str
    decode: Decoder

    def in_order(self) -> dict[str, Callable[[str], None]]:
        return {
            "members": self.extract,
            "published": self.publish,
            "metadata": self.describe_patches,
            "cubes": self.stack_bands,
            "band_stats": self.measure_training_set,
            "normalized": self.normalize_images,
        }

    def extract(self, table: str) -> None:
        # Store JSON content in a separate column so the metadata stage does not read image bytes.
        body = when(
            col("member_path").endswith(".json"),
            try_validate_utf8(col("payload").cast("string")),
        )
        save_with_rejects(
            extract_tar_members(*load_archives(self.spark, self.data)).withColumn(
                "body", body
            ),
            table,
        )

    def publish(self, table: str) -> None:
        overwrite_csv(
            write_files(
                select_files_to_publish(self._files(), self._files()), self.out
            ),
            table,
        )

    def describe_patches(self, table: str) -> None:
        parsed = get_latest_metadata(self._files(), all_fields=True).withColumn(
            "problem", metadata_error_expr()
        )
        patches = save_with_rejects(parsed, f"{self.out}/parsed_metadata")
        key_lists = load(self.spark, self.data, "key_lists")
        unmatched_keys = (
            filter_quality_lists(key_lists)
            .dropna()
            .distinct()
            .join(patches, "image_prefix", "left_anti")
        )
        write_findings(unmatched_keys, f"{self.out}/unmatched_flag_keys")
        overwrite_csv(
            build_patch_table(
                patches, key_lists, load_vocabulary(self.spark, self.data)
            ),
            table,
        )

    def stack_bands(self, table: str) -> None:
        save_with_rejects(assemble_cubes(self._files(), self.decode), table)

    def measure_training_set(self, table: str) -> None:
        train_keys = get_list_keys(load(self.spark, self.data, "key_lists"), TRAIN_LIST)
        train_patches = self._patches().join(train_keys, "image_prefix", "left_semi")
        overwrite_csv(
            band_statistics(
                cube_moments(self._cubes()).join(
                    train_patches, "image_prefix", "left_semi"
                )
            ),
            table,
        )

    def normalize_images(self, table: str) -> None:
        band_stats = sorted(self._csv("band_stats", STATISTICS_SCHEMA).collect())
        means, stds = (
            np.array([row[stat_name] for row in band_stats])
            for stat_name in ("mean", "std")
        )
        columns = ["image_prefix", "labels", *QUALITY_FLAGS]
        cubes = join_wide(
            self._cubes(), self._patches().select(*columns), "image_prefix"
        )
        if band_stats and stds.all():
            overwrite_parquet(normalize(cubes, means, stds, keep=columns), table)
        else:
            overwrite_parquet(
                cubes.select(
                    *columns, lit(None).cast("array<double>").alias("normalized")
                ),
                table,
            )

    def _output_of(self, stage: str) -> str:
        table = f"{self.out}/{stage}"
        if not list_current_folders(self.spark, table):
            raise FileNotFoundError(
                f"Stage {stage!r} is switched off, and {table} holds no finished output."
            )
        return table

    def _csv(self, stage: str, schema: str) -> DataFrame:
        return read_csv(
            self.spark, list_current_folders(self.spark, self._output_of(stage)), schema
        )

    def _files(self) -> DataFrame:
        """Read the extracted files as an ingestion log, versioned by delivery order and position in the archive."""
        return read_members(
            self.spark, self._output_of("members"), f"{MEMBER_SCHEMA}, body string"
        ).select(
            col("member_path").alias("file_path"),
            struct("received_at", "archive_name", "member_no").alias("modified_at"),
            "payload",
            "body",
        )

    def _patches(self) -> DataFrame:
        return self._csv("metadata", PATCH_TABLE_SCHEMA)

    def _cubes(self) -> DataFrame:
        return read_accepted(self.spark, self._output_of("cubes"), CUBE_SCHEMA)


def archive_etl(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    stages: Collection[str] = DEFAULT_STAGES,
    decode: Decoder = decode_tiff,
) -> DataFrame:
    """Transform tar archives into a flagged patch table, cubes, training band statistics and normalised images.

    ``stages`` selects the stages to run: members, published (the raw files; disabled by default), metadata, cubes,
    band_stats and normalized. Stages with complete output in ``out_dir`` are skipped. Unreadable
    archives, invalid metadata and incomplete patches are recorded as rejects of ``members``,
    ``parsed_metadata`` and ``cubes``. Flag keys with no matching patch are reported in ``unmatched_flag_keys``.

    Returns the patches that have both valid metadata and a cube, or an empty DataFrame until the last stage has run.
    ``normalized`` is null if none of these is on the training list, or if a band has zero variance across those that are.
    """
    output_folder = resolve_output_folder(spark, out_dir, "archive_etl")
    available_stages = _EtlStages(spark, data, output_folder, decode).in_order()
    if unknown_stages := set(stages) - set(available_stages):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose among {list(available_stages)}."
        )
    for name, run_stage in available_stages.items():
        if name in stages and list_current_folders(spark, f"{output_folder}/{name}"):
            log.info("Stage %s is finished already.", name)
        elif name in stages:
            run_stage(f"{output_folder}/{name}")
    return spark.read.schema(_NORMALIZED_SCHEMA).parquet(
        *list_current_folders(spark, f"{output_folder}/normalized")
    )
