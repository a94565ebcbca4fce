"""Score classification requests. Spark parses and validates the bodies, then tasks run batch inference."""

import math
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    flatten,
    forall,
    lit,
    reflect,
    struct,
    when,
)

from skyquilt.functions.expressions import bind
from skyquilt.functions.json_fields import parse_fields
from skyquilt.learning.network import Model, predict_probabilities
from skyquilt.schemas import BANDS, MAX_PIXEL_VALUE

TIMING_COLUMNS = ("processing_time", "inference_time", "request_time")


def _parse_image_values(body: Column, side: int) -> Column:
    """Parse ``image`` into a flat array. Return null unless it is a complete image, flat or nested channels-last."""

    def flatten_if_valid(rows: Column) -> Column:
        def is_valid_row(row: Column) -> Column:
            return (array_size(row) == side) & forall(
                row, lambda pixel: array_size(pixel) == len(BANDS)
            )

        return when(forall(rows, is_valid_row), flatten(flatten(rows)))

    nested = when(
        body.rlike(r"\[\s*\["),
        parse_fields(body, "image array<array<array<double>>>")["image"],
    )
    values = coalesce(
        bind(nested, flatten_if_valid),
        parse_fields(body, "image array<double>")["image"],
    )
    return bind(
        values,
        lambda pixels: when(array_size(pixels) == side * side * len(BANDS), pixels),
    )


def _timed_expr(value: Column) -> Column:
    """Wrap ``value`` in a struct with the executor's clock, in nanoseconds, ``before`` and ``after`` evaluating it."""
    before, after = (
        reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
        for _ in range(2)
    )
    return struct(before.alias("before"), value.alias("value"), after.alias("after"))


def _score_request_batch(
    images: pa.Array, parse_times: np.ndarray, model: Model
) -> dict[str, pa.Array]:
    started_at = time.perf_counter()
    shape = (model.side, model.side, len(BANDS))
    values = (
        images.flatten().to_numpy(zero_copy_only=False).reshape(-1, math.prod(shape))
    )
    # Nulls arrive as NaN, and Spark parses the strings "NaN" and "Infinity" as numbers.
    is_finite = np.isfinite(values).all(axis=1)
    success = images.is_valid().to_numpy(zero_copy_only=False)
    success[success] = is_finite
    validated_at = time.perf_counter()
    # Emulate a cast to uint16: truncate fractions and wrap around on overflow.
    pixels = np.trunc(values[is_finite])
    inputs = model.standardise(
        (
            pixels - np.floor(pixels / (MAX_PIXEL_VALUE + 1)) * (MAX_PIXEL_VALUE + 1)
        ).reshape(-1, *shape)
    )
    processed_at = time.perf_counter()
    scores = np.zeros(len(images))
    scores[success] = predict_probabilities(model.layers, model.parameters, inputs)[
        :, 0
    ]
    scored_at = time.perf_counter()

    processing, inference = (
        success * elapsed / max(len(inputs), 1)
        for elapsed in (processed_at - validated_at, scored_at - processed_at)
    )
    return {
        "success": pa.array(success),
        "is_cloud_probability": pa.array(scores, mask=~success),
        "processing_time": pa.array(processing, mask=~success),
        "inference_time": pa.array(inference, mask=~success),
        "request_time": pa.array(
            processing
            + inference
            + parse_times
            + (validated_at - started_at) / len(images)
        ),
    }


def score_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Replace each request's ``body`` with ``success``, ``is_cloud_probability`` and ``TIMING_COLUMNS``.

    Timings are in seconds and cover preprocessing (reshaping and standardising), inference, and the total from parsing
    onwards. Time spent on a batch is divided equally among its requests. Also supports streaming DataFrames.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, images, after = batch["parsed"].flatten()
            results = _score_request_batch(
                images, (after.to_numpy() - before.to_numpy()) / 1e9, model
            )
            passthrough = batch.drop_columns("parsed")
            yield pa.record_batch(
                [*passthrough.columns, *results.values()],
                names=[*passthrough.column_names, *results],
            )

    parsed = requests.withColumn(
        "parsed", _timed_expr(_parse_image_values(col("body"), model.side))
    ).drop("body")
    metrics_ddl = ", ".join(
        f"{name} double" for name in ("is_cloud_probability", *TIMING_COLUMNS)
    )
    return parsed.mapInArrow(
        score_batches,
        f"{requests.drop('body').schema.toDDL()}, success boolean, {metrics_ddl}",
    )
