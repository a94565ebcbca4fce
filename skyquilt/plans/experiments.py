"""Catalogue and compare experiments using the JSON records written during training.

An experiment's record is the latest version of ``models/NAME_metadata.json``, with no fallback to older versions.
A qualifying experiment has a completed record, more than ``min_epochs`` planned epochs and a validation accuracy
above ``min_accuracy``.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from skyquilt.functions.expressions import bind, literal
from skyquilt.functions.json_fields import (
    as_loose_number,
    as_number,
    as_double_array,
    as_text,
    get_field,
)
from skyquilt.functions.scores import (
    has_valid_score,
    histogram_axis,
    histogram_bin,
    is_valid_prediction,
)
from skyquilt.learning.records import PREDICTIONS_KEY
from skyquilt.operators import experiments, histories
from skyquilt.operators.experiments import REQUIRED_KEYS, SCALAR_FIELDS
from skyquilt.operators.metrics import compute_histograms, compute_record_metrics
from skyquilt.operators.ordering import with_row_numbers
from skyquilt.operators.versions import get_latest_by_key
from skyquilt.schemas import TABLE_SCHEMAS, VALIDATION
from skyquilt.sources.keyed_table import KeyedTable
from skyquilt.sources.sinks import save_with_rejects
from skyquilt.sources.tables import DataLocation, load
from skyquilt.workspace import (
    resolve_output_folder,
    checkpoint_rows,
    checkpoint_with_aggregates,
)

MIN_EPOCHS = 2
MIN_ACCURACY = 0.77
# Experiment names encode the learning rate to eight decimal places.
_LEARNING_RATE_TOLERANCE = 1e-8
_MERGED_FIELDS = {
    "optimizer": as_text,
    "accuracy_valid": as_number,
    "f1_score_valid": as_number,
    "confusion_matrix": as_text,
}


def experiment_catalog(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Load the completed experiment records into one typed table; values of the wrong type become null.

    Writes ``catalog``. Records that are unreadable or missing a required key are saved as rejects, with the reason.
    """
    records = experiments.get_latest_records(
        load(spark, data, "experiment_files"), SCALAR_FIELDS, REQUIRED_KEYS
    )
    catalog_path = (
        f"{resolve_output_folder(spark, out_dir, 'experiment_catalog')}/catalog"
    )
    return save_with_rejects(
        records.select("file_path", *SCALAR_FIELDS, "problem"), catalog_path
    )


def experiment_leaderboard(
    spark: SparkSession,
    data: DataLocation,
    *,
    min_epochs: int = MIN_EPOCHS,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Rank the qualifying experiments by validation accuracy, breaking ties by name."""
    output_cols = (
        "optimizer",
        "learning_rate",
        "elapsed_train_time",
        "n_epochs",
        "accuracy_train",
        "accuracy_valid",
    )
    fields = {key: SCALAR_FIELDS[key] for key in output_cols}
    qualifying = checkpoint_rows(
        experiments.filter_qualifying_experiments(
            load(spark, data, "experiment_files"), min_epochs, min_accuracy, fields
        )
    )
    ranked = with_row_numbers(
        qualifying,
        "rank_no",
        order=[-col("accuracy_valid"), "experiment_name"],
        start=1,
    )
    return ranked.select("experiment_name", "rank_no", *output_cols)


def _bin_counts(values: Column, bins: int) -> Column:
    """Count the array elements in each of ``bins`` equal-width bins between the array's minimum and maximum."""

    def count_per_bin(bin_indexes: Column) -> Column:
        all_bins = sequence(lit(0), lit(bins - 1))
        return transform(
            all_bins,
            lambda bin_no: size(
                F.filter(bin_indexes, lambda index: index == bin_no)
            ).cast("bigint"),
        )

    axis_expr = histogram_axis(array_min(values), array_max(values), bins)
    return bind(
        bind(
            axis_expr,
            lambda axis: transform(
                values, lambda value: histogram_bin(value, axis, bins)
            ),
        ),
        count_per_bin,
    )


def _load_score_histogram(
    spark: SparkSession, predictions: str, bins: int
) -> list[int]:
    """Compute a histogram of the validation scores in a Parquet folder of predictions."""
    stored_predictions = spark.read.schema(TABLE_SCHEMAS["predictions"]).parquet(
        predictions
    )
    scores = stored_predictions.filter(
        (col("set_name") == VALIDATION) & has_valid_score()
    )
    counts = dict(
        compute_histograms(scores, "y_prob", ["set_name"], bins)
        .select("bin_no", "n_rows")
        .collect()
    )
    return [counts.get(bin_no, 0) for bin_no in range(bins)]


def best_experiment_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    top: int = 2,
    min_epochs: int = MIN_EPOCHS,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Report the top qualifying experiments with their learning curves and a ten-bin score histogram.

    Scores come from the predictions table a record references or, if it references none, from the record itself.
    """
    metric_names = ("accuracy", "val_accuracy", "loss", "val_loss")
    bins = 10
    fields = {
        "history": lambda history: struct(
            *[
                as_double_array(get_field(history, name)).alias(name)
                for name in metric_names
            ]
        ),
        "y_pred_probs_valid": lambda scores: coalesce(
            array_compact(as_double_array(scores)), array()
        ),
        PREDICTIONS_KEY: as_text,
    }
    qualifying = experiments.filter_qualifying_experiments(
        load(spark, data, "experiment_files"), min_epochs, min_accuracy, fields
    )
    top_experiments = qualifying.orderBy(
        desc("accuracy_valid"), "experiment_name"
    ).limit(top)
    top_experiments, (paths_json,) = checkpoint_with_aggregates(
        top_experiments, to_json(collect_set(PREDICTIONS_KEY))
    )
    histograms_by_path = {
        path: _load_score_histogram(spark, path, bins)
        for path in json.loads(paths_json)
    }
    score_counts = try_element_at(
        literal(histograms_by_path, "map<string, array<bigint>>"),
        col("record")[PREDICTIONS_KEY],
    )

    sorted_records = top_experiments.agg(
        sort_array(
            collect_list(struct(-col("accuracy_valid"), *qualifying.columns))
        ).alias("best")
    )
    return sorted_records.select(posexplode("best").alias("place", "record")).select(
        (col("place") + 1).alias("rank_no"),
        "record.experiment_name",
        "record.accuracy_valid",
        "record.history.*",
        coalesce(
            score_counts, _bin_counts(col("record.y_pred_probs_valid"), bins)
        ).alias("score_counts"),
    )


def optimizer_ranges(
    spark: SparkSession,
    data: DataLocation,
    *,
    min_epochs: int = MIN_EPOCHS,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Summarise the learning rates and validation accuracies of the qualifying experiments by optimizer."""
    fields = {key: SCALAR_FIELDS[key] for key in ("optimizer", "learning_rate")}
    qualifying = experiments.filter_qualifying_experiments(
        load(spark, data, "experiment_files"), min_epochs, min_accuracy, fields
    )
    return qualifying.groupBy("optimizer").agg(
        count("*").alias("n_experiments"),
        F.min("learning_rate").alias("min_learning_rate"),
        F.max("learning_rate").alias("max_learning_rate"),
        F.min("accuracy_valid").alias("min_accuracy_valid"),
        F.max("accuracy_valid").alias("max_accuracy_valid"),
        min_by(
            "learning_rate", struct(-col("accuracy_valid"), "experiment_name")
        ).alias("best_learning_rate"),
    )


def experiment_name_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse learning rate, optimizer and date from experiment names; check rate and optimizer against the records."""
    fields = {"learning_rate": as_loose_number, "optimizer": as_text}
    records = experiments.get_latest_records(
        load(spark, data, "experiment_files"), fields
    )
    name_fields = experiments.parse_experiment_name(col("name"))
    parsed = records.withColumns(name_fields).filter(col("name_optimizer").isNotNull())
    return parsed.select(
        col("name").alias("experiment_name"),
        *name_fields,
        (
            F.abs(col("learning_rate") - col("name_rate")) <= _LEARNING_RATE_TOLERANCE
        ).alias("rate_matches"),
        (col("optimizer") == col("name_optimizer")).alias("optimizer_matches"),
    )


def trial_table(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flatten saved hyperparameter searches into one row per trial and flag each search's lowest-loss successful trial."""
    return experiments.extract_search_trials(load(spark, data, "experiment_files"))


def epoch_history(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Explode each experiment's training history into one row per metric and epoch."""
    return histories.explode_epoch_metrics(load(spark, data, "experiment_files"))


def joined_histories(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Concatenate the session histories of each resumed experiment into one continuous curve per metric."""
    return histories.concat_session_curves(load(spark, data, "experiment_files"))


def early_stopping_replay(
    spark: SparkSession, data: DataLocation, *, patiences: Sequence[int] = (6, 15, 20)
) -> DataFrame:
    """Simulate two early-stopping rules on each training history to find the stopping epoch and the selected model."""
    curves = histories.get_validation_curves(load(spark, data, "experiment_files"))
    return histories.simulate_early_stopping(curves, patiences)


def best_epochs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the zero-based indexes of each experiment's best epoch and all epochs that reached its recorded accuracy."""
    curve = col("curve")
    recorded_accuracy = col("accuracy_valid")
    reaching_indexes = array_compact(
        transform(
            curve, lambda accuracy, index: when(accuracy >= recorded_accuracy, index)
        )
    )
    return histories.get_validation_curves(
        load(spark, data, "experiment_files")
    ).select(
        "experiment_name",
        (array_position(curve, array_max(curve)) - 1).cast("int").alias("best_index"),
        array_max(curve).alias("best_accuracy"),
        when(recorded_accuracy.isNotNull(), reaching_indexes).alias("reaching_indexes"),
    )


def open_record_store(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the table maintained by ``evaluation_record_merge``."""
    return KeyedTable(
        spark,
        f"{out_dir}/records",
        "experiment_name string, body string",
        "experiment_name",
    )


def evaluation_record_merge(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Upsert recomputed validation metrics into each experiment's JSON record, preserving its other fields.

    Merged records are stored in ``records``. Each run starts from the latest versions and writes only changed
    records. If a record's latest version is unreadable, its previous body is discarded. Returns the merged metrics
    with each record's ``outcome``: ``updated``, ``inserted``, or ``kept`` if it has no predictions.
    """
    store = open_record_store(
        spark, resolve_output_folder(spark, out_dir, "evaluation_record_merge")
    )
    versions = experiments.parse_record_fields(
        experiments.get_record_versions(load(spark, data, "experiment_files")), {}
    )
    valid_body = when(col("problem").isNull(), col("body")).alias("body")
    records = get_latest_by_key(versions, "name").select(
        col("name").alias("experiment_name"), valid_body
    )

    validation_predictions = load(spark, data, "predictions").filter(
        is_valid_prediction() & (col("set_name") == VALIDATION)
    )
    new_metrics = compute_record_metrics(validation_predictions, ["experiment_name"])
    has_metrics = col("accuracy_valid").isNotNull()
    has_record = col("body").isNotNull()
    updated_body = experiments.upsert_json_fields(
        col("body"), new_metrics.drop("experiment_name").columns
    )
    merged = checkpoint_rows(
        new_metrics.join(records, "experiment_name", "full").select(
            "experiment_name",
            when(~has_metrics, "kept")
            .when(has_record, "updated")
            .otherwise("inserted")
            .alias("outcome"),
            when(has_metrics, updated_body).otherwise(col("body")).alias("body"),
        )
    )
    with_stored_body = merged.join(
        store.read().withColumnRenamed("body", "stored"), "experiment_name", "left"
    )
    changes, (n_changes,) = checkpoint_with_aggregates(
        with_stored_body.filter("body IS DISTINCT FROM stored"), count("*")
    )
    if n_changes:
        store.upsert(changes)
    current_records = experiments.parse_record_fields(
        merged.filter(has_record), _MERGED_FIELDS
    )
    return current_records.select("experiment_name", "outcome", *_MERGED_FIELDS)
