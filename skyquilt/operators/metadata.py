"""Build the patch table from the per-patch JSON metadata files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    json_object_keys,
    lit,
    size,
    struct,
    to_json,
    when,
)

from skyquilt.functions.json_fields import (
    as_number,
    as_text,
    as_string_array,
    get_field,
    drop_json_keys,
    parse_object,
)
from skyquilt.functions.labels import Vocabulary, label_hash
from skyquilt.functions.paths import is_metadata_path, top_folder
from skyquilt.operators.key_lists import QUALITY_FLAGS, with_flags
from skyquilt.operators.versions import get_latest_by_key

# Output schema of ``build_patch_table`` for patches parsed with ``all_fields=True``.
PATCH_TABLE_SCHEMA = (
    "image_prefix string, labels array<string>, scene string, acquired string, grid string, remarks string, "
    "bounds struct<west double, north double, east double, south double>, other_fields string, "
    "labels_sha256_hexdigest string, binarized_labels array<int>, has_snow int, has_cloud_and_shadow int, "
    "has_snow_target string, has_cloud_and_shadow_target string"
)

_TEXT_FIELDS = ("scene", "acquired", "grid", "remarks")
_BOUNDS = ("west", "north", "east", "south")
_DECLARED_FIELDS = ("labels", *_TEXT_FIELDS, "bounds")


def parse_bodies(files: DataFrame, all_fields: bool = False) -> DataFrame:
    """Replace the JSON ``body`` with its ``labels`` field, or null if that is not an array of strings.

    With ``all_fields``, also extract the other declared fields and keep undeclared ones as JSON in ``other_fields``.
    """
    record = col("_record")
    columns = [as_string_array(record["labels"]).alias("labels")]
    if all_fields:
        bounds = [
            as_number(get_field(record["bounds"], side)).alias(side) for side in _BOUNDS
        ]
        columns += [as_text(record[name]).alias(name) for name in _TEXT_FIELDS]
        has_other_fields = (
            size(array_except(json_object_keys("body"), lit(list(_DECLARED_FIELDS))))
            > 0
        )
        other_fields = when(
            has_other_fields, drop_json_keys(col("body"), _DECLARED_FIELDS)
        )
        columns += [struct(*bounds).alias("bounds"), other_fields.alias("other_fields")]
    parsed = files.withColumn(
        "_record",
        parse_object(col("body"), _DECLARED_FIELDS if all_fields else ["labels"]),
    )
    return parsed.select(*files.drop("body").columns, *columns)


def get_patch_versions(metadata_files: DataFrame) -> DataFrame:
    """Every version of every ``K/K_labels_metadata.json``, with K as ``image_prefix``."""
    path = col("file_path")
    files = metadata_files.filter(is_metadata_path(path))
    return files.select(top_folder(path).alias("image_prefix"), "modified_at", "body")


def get_patch_keys(metadata_files: DataFrame) -> DataFrame:
    """Return the distinct keys of patches that have a metadata file, regardless of its content."""
    return get_patch_versions(metadata_files).select("image_prefix").distinct()


def get_latest_metadata(
    metadata_files: DataFrame, all_fields: bool = False
) -> DataFrame:
    """Return each patch's latest metadata, valid or not. Parsing happens first to avoid shuffling the raw JSON."""
    return get_latest_by_key(
        parse_bodies(get_patch_versions(metadata_files), all_fields), "image_prefix"
    ).drop("modified_at")


def get_labelled_patches(metadata_files: DataFrame) -> DataFrame:
    """Return ``image_prefix`` and the raw ``labels`` of patches whose latest version is valid."""
    return get_latest_metadata(metadata_files).filter(col("labels").isNotNull())


def metadata_error_expr() -> Column:
    return when(
        col("labels").isNull(), "not a JSON object whose labels is an array of strings"
    )


def enrich_patches(
    patches: DataFrame, key_lists: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Normalise the spelling of ``labels`` and add their hash, multi-hot encoding and the snow and cloud flags."""
    labels = col("labels")
    flagged = with_flags(patches, key_lists).withColumn(
        "labels", vocabulary.respell(labels)
    )
    return flagged.select(
        *patches.columns,
        label_hash(labels).alias("labels_sha256_hexdigest"),
        vocabulary.multi_hot(labels).alias("binarized_labels"),
        *QUALITY_FLAGS,
    )


def build_patch_table(
    patches: DataFrame, key_lists: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Apply ``enrich_patches`` and add a training target for each flag, formatted as a JSON array."""
    targets = {f"{flag}_target": to_json(array(flag)) for flag in QUALITY_FLAGS}
    return enrich_patches(patches, key_lists, vocabulary).withColumns(targets)
