"""Parse the JSON records written by training into typed DataFrames.

Fields are extracted from every version before the latest is selected. That way only the requested fields are
shuffled, and later filters cannot be pushed down below the parsing step, where each would parse the JSON again.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    nullif,
    regexp_extract,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from skyquilt.functions.json_fields import (
    as_variant_array,
    as_loose_number,
    as_number,
    as_text,
    as_utc_time,
    is_present,
    merge_json_objects,
    get_field,
    drop_json_keys,
    parse_object,
    as_exact_int,
)
from skyquilt.functions.paths import extract_name_between
from skyquilt.operators.versions import get_latest_by_key

FieldParser = Callable[[Column], Column]


def _parse_lenient_int(value: Column) -> Column:
    return as_exact_int(as_loose_number(value))


# Keys of a completed record: scalar settings and results with their parsers, followed by the large fields.
SCALAR_FIELDS: dict[str, FieldParser] = {
    "data": as_text,
    "data_prep": as_text,
    "experiment_name": as_text,
    "experiment_start_time": as_utc_time,
    "model": as_text,
    "random_state": _parse_lenient_int,
    "epoch_with_best_model": _parse_lenient_int,
    "epochs_trained": _parse_lenient_int,
    "optimizer": as_text,
    "n_epochs": _parse_lenient_int,
    "early_stopping_patience": _parse_lenient_int,
    "learning_rate": as_loose_number,
    "elapsed_train_time": as_loose_number,
    "accuracy_train": as_loose_number,
    "f1_score_train": as_loose_number,
    "train_loss": as_loose_number,
    "loss": as_loose_number,
    "accuracy_valid": as_loose_number,
    "f1_score_valid": as_loose_number,
}
LARGE_FIELDS = (
    "history",
    "confusion_matrix",
    "precision_recall_curve",
    "y_actual_train",
    "y_pred_train",
    "y_pred_probs_train",
    "y_actual_valid",
    "y_pred_valid",
    "y_pred_probs_valid",
)
REQUIRED_KEYS = (*SCALAR_FIELDS, *LARGE_FIELDS)

_NAME_SUFFIX_PATTERN = r"_lr_((?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)_optimizer_([A-Za-z]+)_(\d{4}_\d{1,2}_\d{1,2})\z"


def _filter_file_versions(files_df: DataFrame, prefix: str, suffix: str) -> DataFrame:
    named_df = files_df.withColumn(
        "name", extract_name_between(col("file_path"), prefix, suffix)
    )
    return named_df.filter(
        col("file_path").startswith(prefix) & col("name").isNotNull()
    )


def get_record_versions(experiment_files_df: DataFrame) -> DataFrame:
    """Every version of every ``models/NAME_metadata.json``, with NAME as ``name``."""
    return _filter_file_versions(experiment_files_df, "models/", "_metadata.json")


def parse_record_fields(
    versions_df: DataFrame,
    fields: Mapping[str, FieldParser],
    required_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Parse ``fields`` from ``body``, setting ``problem`` if it is not a JSON object or lacks a required key."""
    record = col("_record")
    missing_keys = concat_ws(
        ", ", *[when(~is_present(record[key]), key) for key in required_keys]
    )
    missing_keys_message = concat(lit("lacks "), nullif(missing_keys, lit("")))
    error_message = (
        when(record.isNull(), "not a JSON object")
        .otherwise(missing_keys_message)
        .alias("problem")
    )
    parsed_df = versions_df.withColumn(
        "_record", parse_object(col("body"), dict.fromkeys([*fields, *required_keys]))
    )
    return parsed_df.select(
        *versions_df.columns,
        *[parser(record[key]).alias(key) for key, parser in fields.items()],
        error_message,
    )


def get_latest_records(
    experiment_files_df: DataFrame,
    fields: Mapping[str, FieldParser],
    required_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Return the latest record for each experiment, parsed with ``parse_record_fields``."""
    return get_latest_by_key(
        parse_record_fields(
            get_record_versions(experiment_files_df), fields, required_keys
        ).drop("body"),
        "name",
    )


def filter_qualifying_experiments(
    experiment_files_df: DataFrame,
    min_epochs: int,
    min_accuracy: float,
    extra_fields: Mapping[str, FieldParser],
) -> DataFrame:
    """Return completed records whose ``n_epochs`` and ``accuracy_valid`` are strictly above the thresholds."""
    fields = {
        **extra_fields,
        "n_epochs": as_loose_number,
        "accuracy_valid": as_loose_number,
    }
    completed_df = get_latest_records(
        experiment_files_df, fields, REQUIRED_KEYS
    ).filter(col("problem").isNull())
    qualifying_df = completed_df.filter(
        (col("n_epochs") > min_epochs) & (col("accuracy_valid") > min_accuracy)
    )
    return qualifying_df.select(
        col("name").alias("experiment_name"), *fields
    ).withColumn("n_epochs", as_exact_int(col("n_epochs")))


def parse_experiment_name(name: Column) -> dict[str, Column]:
    """Parse the learning rate, optimizer and date from an experiment name's suffix; null if it does not match."""
    learning_rate, optimizer, date_str = (
        nullif(regexp_extract(name, _NAME_SUFFIX_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    return {
        "name_rate": learning_rate.try_cast("double"),
        "name_optimizer": optimizer,
        "name_date": translate(date_str, "_", "-").try_cast("date"),
    }


def extract_search_trials(experiment_files_df: DataFrame) -> DataFrame:
    """Return one row per trial in the latest version of each ``searches/NAME.json``."""

    def parse_trial(trial: Column, index: Column) -> Column:
        result = get_field(trial, "result")
        return struct(
            (index + 1).alias("ordinal"),
            *[
                as_exact_int(as_number(get_field(trial, key))).alias(key)
                for key in ("trial_num", "trial_state")
            ],
            *[
                as_text(get_field(result, key)).alias(key)
                for key in ("status", "experiment_name", "optimizer")
            ],
            *[
                as_number(get_field(result, key)).alias(key)
                for key in ("learning_rate", "loss", "accuracy_valid")
            ],
        )

    def build_ranking_key(trial: Column) -> Column:
        succeeded = (trial["status"] == "ok") & trial["loss"].isNotNull()
        return when(succeeded, struct(trial["loss"], trial["ordinal"].alias("ordinal")))

    fields = {"trials": lambda value: transform(as_variant_array(value), parse_trial)}
    searches_df = get_latest_by_key(
        parse_record_fields(
            _filter_file_versions(experiment_files_df, "searches/", ".json"), fields
        ).drop("body"),
        "name",
    )
    ranked_df = searches_df.withColumn(
        "best", array_min(transform("trials", build_ranking_key))["ordinal"]
    )
    trials_df = ranked_df.select(
        col("name").alias("search_name"), inline("trials"), "best"
    )
    return trials_df.withColumn("is_best", col("ordinal").eqNullSafe(col("best"))).drop(
        "best"
    )


def upsert_json_fields(body: Column, fields: list[str]) -> Column:
    """Upsert the named columns into the JSON object ``body``, keeping other keys. A null body is treated as empty."""
    return merge_json_objects(drop_json_keys(body, fields), to_json(struct(*fields)))
