"""Learning curves. Each history is an array within a single record, so it is processed within its row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform_values,
    when,
)

from skyquilt.functions.expressions import explode_records
from skyquilt.functions.json_fields import as_number, as_double_array, get_field
from skyquilt.operators.experiments import (
    get_latest_records,
    parse_record_fields,
    get_record_versions,
)

EARLY_STOPPING_RULES = ("best", "previous")


def as_curves(history: Column) -> Column:
    """Parse a record's history into a map from metric to per-epoch values. Non-array metrics map to null."""
    return transform_values(
        history.try_cast("map<string, variant>"),
        lambda _, values: as_double_array(values),
    )


def explode_epoch_metrics(experiment_files_df: DataFrame) -> DataFrame:
    """Explode the latest records into one row per experiment, metric and epoch."""
    records_df = get_latest_records(experiment_files_df, {"history": as_curves})
    metrics_df = records_df.select(
        col("name").alias("experiment_name"),
        explode("history").alias("metric", "curve"),
    )
    epochs_df = metrics_df.select(
        "experiment_name", "metric", posexplode("curve").alias("epoch", "metric_value")
    )
    return epochs_df.withColumn("epoch", col("epoch") + 1)


def concat_session_curves(experiment_files_df: DataFrame) -> DataFrame:
    """Concatenate the curves of all sessions in chronological order, per experiment and metric."""
    versions_df = parse_record_fields(
        get_record_versions(experiment_files_df), {"history": as_curves}
    )
    sessions_df = versions_df.select("name", "modified_at", "history").dropDuplicates(
        ["name", "modified_at"]
    )
    metrics_df = sessions_df.select(
        "name", "modified_at", explode("history").alias("metric", "curve")
    )
    curves_df = metrics_df.filter(size("curve") > 0)
    return curves_df.groupBy(col("name").alias("experiment_name"), "metric").agg(
        count("*").cast("int").alias("n_sessions"),
        F.sum(size("curve")).cast("int").alias("n_epochs"),
        flatten(
            sort_array(collect_list(struct("modified_at", "curve")))["curve"]
        ).alias("metric_values"),
    )


def get_validation_curves(experiment_files_df: DataFrame) -> DataFrame:
    """Return each experiment's validation accuracy ``curve`` and ``accuracy_valid``, if the curve contains a number."""
    fields = {
        "history": lambda history: as_double_array(get_field(history, "val_accuracy")),
        "accuracy_valid": as_number,
    }
    records_df = get_latest_records(experiment_files_df, fields)
    curves_df = records_df.select(
        col("name").alias("experiment_name"),
        col("history").alias("curve"),
        "accuracy_valid",
    )
    return curves_df.filter(array_max("curve").isNotNull())


def simulate_early_stopping(
    curves_df: DataFrame,
    patience_values: Sequence[int],
    rules: Sequence[str] = EARLY_STOPPING_RULES,
) -> DataFrame:
    """Return the stopping epoch and the epoch of the saved model for each curve, rule and patience.

    An epoch counts as an improvement if it exceeds all earlier epochs ('best') or just the preceding one ('previous').
    """
    is_best_rule = col("stop_rule") == "best"

    def build_state(
        epoch: Column, baseline: Column, wait_count: Column, saved_epoch: Column
    ) -> Column:
        return struct(
            epoch.alias("epoch"),
            baseline.alias("to_beat"),
            wait_count.alias("stale"),
            saved_epoch.alias("saved"),
        )

    def update_state(state: Column, value: Column) -> Column:
        epoch = state["epoch"] + 1
        baseline = state["to_beat"]
        wait_count = state["stale"]
        saved_epoch = state["saved"]
        return (
            when(wait_count >= col("patience"), state)
            .when(value.isNull(), build_state(epoch, baseline, wait_count, saved_epoch))
            .when(
                baseline.isNull(),
                build_state(epoch, value, wait_count, when(is_best_rule, epoch)),
            )
            .when(value > baseline, build_state(epoch, value, lit(0), epoch))
            .otherwise(
                build_state(
                    epoch,
                    when(is_best_rule, baseline).otherwise(value),
                    wait_count + 1,
                    saved_epoch,
                )
            )
        )

    initial_state = build_state(
        lit(0), lit(None).cast("double"), lit(0), lit(None).cast("int")
    )
    param_grid = explode_records(
        *[
            {"stop_rule": rule, "patience": patience}
            for rule in rules
            for patience in patience_values
        ]
    )
    final_state = col("end")
    return (
        curves_df.select("experiment_name", "curve", param_grid)
        .withColumn("end", aggregate("curve", initial_state, update_state))
        .select(
            "experiment_name",
            "stop_rule",
            "patience",
            when(final_state["stale"] >= col("patience"), final_state["epoch"]).alias(
                "stop_epoch"
            ),
            final_state["saved"].alias("saved_epoch"),
            element_at("curve", final_state["saved"]).alias("saved_accuracy"),
        )
    )
