"""Input table schemas and the constants used in those tables."""

# The visible bands, in the order they are interleaved in a cube.
BANDS = ("02", "03", "04")
MAX_PIXEL_VALUE = 65535

TRAIN, VALIDATION, TEST = SETS = ("TRAIN", "VALIDATION", "TEST")

CLOUD_LIST = "cloud_and_shadow"
SNOW_LIST = "seasonal_snow"
TRAIN_LIST = "train"

CLOUDY = "has_cloud_and_shadow"
CLEAR = "no_cloud_and_shadow"

# Image name suffixes in an augmented dataset; the first denotes the original image.
VARIANT_SUFFIXES = ("", "_flip", "_rotate", "_flip_and_rotate")

CUBE_SCHEMA = "image_prefix string, height int, width int, pixels array<int>"
_LAYERS_FIELD = "layers array<struct<kind string, shape array<int>, weights array<double>, bias array<double>>>"

TABLE_SCHEMAS = {
    "archive_files": "archive_name string, received_at timestamp, payload binary",
    "band_files": "file_path string, scene string, modified_at timestamp, payload binary",
    "metadata_files": "file_path string, modified_at timestamp, body string",
    "key_lists": "list_name string, image_prefix string",
    "land_classes": "class_name string, old_spelling string",
    "patch_cubes": "image_prefix string, scene string, height int, width int, pixels array<int>",
    "split_rows": "line_no bigint, dataset string, set_name string, image_uri string, class_label string",
    "predictions": "experiment_name string, set_name string, image_prefix string, y_actual int, y_prob double",
    "experiment_files": "file_path string, modified_at timestamp, body string",
    "saved_models": f"model_name string, band_means array<double>, band_stds array<double>, {_LAYERS_FIELD}",
    "pretrained_backbones": f"model_name string, input_side int, {_LAYERS_FIELD}",
    "classify_requests": "request_id bigint, received_at timestamp, body string",
    "request_timings": (
        "request_id bigint, received_at timestamp, "
        "processing_time double, inference_time double, request_time double"
    ),
}
