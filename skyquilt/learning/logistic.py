"""L2-regularised logistic regression, minimising summed log-loss plus half the sum of squared weights.

Neighbouring pixels are highly correlated, so first-order methods need hundreds of passes over the data.
Newton's method needs about ten, but its Hessian is quadratic in the feature count, so very wide inputs use MLlib.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from skyquilt.learning.architectures import linear
from skyquilt.learning.examples import Block, Examples, Features
from skyquilt.learning.network import Model, sigmoid
from skyquilt.operators.arrow_maps import to_arrow
from skyquilt.schemas import TRAIN

# Convergence threshold on the largest absolute gradient component, per training row.
_GRADIENT_TOLERANCE = 1e-5
# At this many features, the Hessian accumulated by each task takes 32 MB.
_MAX_NEWTON_INPUTS = 2048
# Stop after a Newton step whose predicted decrease in the objective is below this value.
_MIN_IMPROVEMENT = 1e-9
_ROWS_PER_CHUNK = 2048


def is_wide(features: Features) -> bool:
    return math.prod(features.shape) > _MAX_NEWTON_INPUTS


def fit_logistic(examples: Examples, max_iterations: int = 10_000) -> Model:
    """Fit on a training set that must contain both classes; raise on non-convergence. The intercept is unpenalised."""
    features = examples.features
    n_inputs = math.prod(examples.features.shape)
    untrained = Model(
        linear(n_inputs),
        np.zeros(n_inputs + 1),
        *examples.training_profile(),
        side=features.shape[0],
    )
    model = (_fit_with_mllib if is_wide(features) else _fit_with_newton)(
        examples, untrained, max_iterations
    )
    if _max_abs_gradient(examples, model) > _GRADIENT_TOLERANCE * examples.n_training:
        raise RuntimeError(
            f"The logistic fit did not converge in {max_iterations} iterations."
        )
    return model


def _fit_with_newton(examples: Examples, model: Model, max_iterations: int) -> Model:
    """Run Newton's method with one pass per step, halving any step that raises the loss beyond rounding error."""
    best_loss = math.inf
    for _ in range(max_iterations):
        loss, gradient, hessian = _objective(examples, model)
        if loss <= best_loss * (1 + 1e-12):
            best_loss = loss
            best_parameters = model.parameters
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < _MIN_IMPROVEMENT:
                return replace(model, parameters=best_parameters - step)
        else:
            step /= 2
        model = replace(model, parameters=best_parameters - step)
    return model


def _objective(
    examples: Examples, model: Model
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularised training loss, and its gradient and Hessian with respect to the parameters."""
    n_parameters = len(model.parameters)

    def compute_partial_sums(_: int, blocks: Iterator[Block]) -> list:
        loss = 0.0
        gradient = np.zeros(n_parameters)
        hessian = np.zeros((n_parameters, n_parameters))
        for block in (block for block in blocks if block.set_name == TRAIN):
            for start in range(0, len(block.inputs), _ROWS_PER_CHUNK):
                inputs, targets = (
                    array[start : start + _ROWS_PER_CHUNK]
                    for array in (block.inputs, block.targets[:, 0])
                )
                design_matrix = np.column_stack(
                    [
                        model.standardise(inputs).reshape(len(inputs), -1),
                        np.ones(len(inputs)),
                    ]
                )
                logits = design_matrix @ model.parameters
                loss += np.logaddexp(0, np.where(targets == 1, -logits, logits)).sum()
                gradient += (sigmoid(logits) - targets) @ design_matrix
                design_matrix *= np.sqrt(sigmoid(logits) * sigmoid(-logits))[:, None]
                hessian += design_matrix.T @ design_matrix
        return [loss, gradient, hessian]

    loss, gradient, hessian = examples.total(
        compute_partial_sums, result_bytes=n_parameters * model.parameters.nbytes
    )
    penalty_mask = np.append(np.ones(n_parameters - 1), 0)
    weights = penalty_mask * model.parameters
    return (
        loss + weights @ weights / 2,
        gradient + weights,
        hessian + np.diag(penalty_mask),
    )


def _fit_with_mllib(examples: Examples, untrained: Model, max_iterations: int) -> Model:
    features = examples.features

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = untrained.standardise(features.unpack(batch["stored"].to_pylist()))
            values = to_arrow(inputs, pa.list_(pa.float64()), len(batch))
            yield pa.record_batch(
                {"label": batch["targets"].flatten(), "values": values}
            )

    train_df = examples.rows.filter(col("set_name") == TRAIN).mapInArrow(
        flatten, "label int, values array<double>"
    )
    # MLlib minimises the mean loss, so the penalty is divided by the number of rows.
    lr_params = {
        "regParam": 1 / examples.n_training,
        "standardization": False,
        "maxIter": max_iterations,
        "tol": 1e-15,
    }
    lr_model = LogisticRegression(**lr_params).fit(
        train_df.select("label", array_to_vector("values").alias("features"))
    )
    return replace(
        untrained,
        parameters=np.append(lr_model.coefficients.toArray(), lr_model.intercept),
    )


def _max_abs_gradient(examples: Examples, model: Model) -> float:
    def compute_partial_gradient(_: int, blocks: Iterator[Block]) -> list:
        gradient = np.zeros_like(model.parameters)
        for block in (block for block in blocks if block.set_name == TRAIN):
            residuals = (model.predict(block.inputs) - block.targets)[:, 0]
            gradient += np.append(
                np.tensordot(residuals, model.standardise(block.inputs), 1),
                residuals.sum(),
            )
        return [gradient]

    return np.abs(
        examples.total(compute_partial_gradient)[0]
        + np.append(model.parameters[:-1], 0)
    ).max()
