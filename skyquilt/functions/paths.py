"""Extract patch, band and experiment identifiers from file paths and image URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from skyquilt.schemas import BANDS, VARIANT_SUFFIXES

METADATA_SUFFIX = "_labels_metadata.json"

# Matches characters that are invalid in file names, prefixes Spark treats as hidden, and the escape character.
_UNSAFE_NAME_PATTERN = r"^[._]|[%/:\\*?\[\]{}\x00-\x1f]"


def top_folder(path: Column) -> Column:
    """Return the first path segment, or null if the path has no slash."""
    return when(path.contains("/"), substring_index(path, "/", 1))


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def is_resource_fork(path: Column) -> Column:
    """Check for the ``._`` resource fork files that macOS adds to archives."""
    return file_name(path).startswith("._")


def is_patch_file(path: Column) -> Column:
    """Check that the file is directly under a top-level folder and is not a resource fork."""
    return (
        path == concat(top_folder(path), lit("/"), file_name(path))
    ) & ~is_resource_fork(path)


def _is_named_after_folder(path: Column, suffix: Column) -> Column:
    folder = substring_index(path, "/", 1)
    return path == concat(folder, lit("/"), folder, suffix)


def is_metadata_path(path: Column) -> Column:
    """True for exactly ``K/K_labels_metadata.json``."""
    return _is_named_after_folder(path, lit(METADATA_SUFFIX))


def extract_visible_band(path: Column) -> Column:
    """Extract the band code from ``K/K_Bnn.tif``. Return null for other paths and non-visible bands."""
    band_code = substring(path, -6, 2)
    suffix = concat(lit("_B"), band_code, lit(".tif"))
    return when(
        band_code.isin(*BANDS) & _is_named_after_folder(path, suffix), band_code
    )


def extract_name_between(path: Column, prefix: str, suffix: str) -> Column:
    """Extract NAME from ``prefix + NAME + suffix``, or return null if the path does not match."""
    length = F.length(path) - len(prefix) - len(suffix)
    matches = path.startswith(prefix) & path.endswith(suffix) & (length >= 0)
    return when(matches, path.substr(lit(len(prefix) + 1), length))


def extract_image_key(uri: Column) -> Column:
    """Extract the image key from a manifest URI: the last segment with every '.png' removed."""
    return replace(file_name(uri), lit(".png"), lit(""))


def extract_original_patch(key: Column) -> Column:
    """Return an image's source patch key by stripping its augmentation suffix."""
    return regexp_replace(key, rf"({'|'.join(filter(None, VARIANT_SUFFIXES))})\z", "")


def extract_scene(key: Column) -> Column:
    """Extract the scene from a patch key of the form ``SCENE_COLUMN_ROW``."""
    return regexp_replace(key, r"(_[^_]*){2}\z", "")


def image_path(folder: str, name: Column, extension: str) -> Column:
    return concat(lit(f"{folder}/"), name, lit(f".{extension}"))


def escape_name(text: Column) -> Column:
    """Percent-encode ``text`` if it is unsafe as a file name; otherwise return it unchanged."""
    encoded = url_encode(text)
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        ("^_", "%5F"),
    ):
        encoded = regexp_replace(encoded, pattern, replacement)
    return when(text.rlike(_UNSAFE_NAME_PATTERN), encoded).otherwise(text)


def unescape_name(name: Column) -> Column:
    """Decode a file name produced by ``escape_name``."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
