"""Checkpoints and JSON metadata for training runs, in the layout that the experiment jobs read."""

import io
import json
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import cached_property

import numpy as np

from skyquilt.learning.examples import Examples
from skyquilt.learning.network import Layer, Model
from skyquilt.learning.runs import Run, Schedule, Tally
from skyquilt.learning.trainer import train
from skyquilt.operators.images import ImageProcessor
from skyquilt.sources.storage import Folder

# Metadata key for the Parquet directory that holds all predictions of a finished run.
PREDICTIONS_KEY = "predictions"
# Metadata fields where other trainers store predictions inline. They are written as empty arrays.
_PREDICTION_ARRAYS = [
    f"y_{kind}_{split}"
    for kind in ("actual", "pred", "pred_probs")
    for split in ("train", "valid")
]


def _to_ndarray_json(values: Sequence, dtype: str) -> str:
    array = np.array(values, dtype)
    return json.dumps({"data": array.tolist(), "shape": array.shape, "dtype": dtype})


def _class_pr_curve(tally: Tally) -> dict[str, str]:
    """Compute the precision-recall curve from predicted class labels, including the final (1, 0) point."""
    positives, points = tally.tp + tally.fn, {}
    if tally.tn + tally.fn:
        points[0] = (positives / tally.size, 1.0)
    if tally.tp + tally.fp:
        points[1] = (
            tally.tp / (tally.tp + tally.fp),
            tally.tp / positives if positives else 1.0,
        )
    precision, recall = zip(*points.values(), (1.0, 0.0))
    return {
        "precision": _to_ndarray_json(precision, "float64"),
        "recall": _to_ndarray_json(recall, "float64"),
        "threshold": _to_ndarray_json(list(points), "int64"),
    }


def _get_processor_name(processor: ImageProcessor | None) -> str | None:
    return processor and getattr(processor, "__name__", type(processor).__name__)


def load_checkpoint_model(
    content: bytes, processor: ImageProcessor | None = None
) -> Model:
    """Load a model from checkpoint bytes for scoring. ``processor`` must match the one used in training."""
    checkpoint = np.load(io.BytesIO(content))
    config = json.loads(str(checkpoint["setup"]))
    if config["processor"] != _get_processor_name(processor):
        raise ValueError(
            f"The model was trained with the image processor {config['processor']}."
        )
    layers = tuple(
        Layer(**{**layer, "shape": tuple(layer["shape"])}) for layer in config["layers"]
    )
    return Model(
        layers,
        checkpoint["state"][0],
        *checkpoint["statistics"],
        config["side"],
        processor,
    )


@dataclass(frozen=True)
class RunStore:
    """Keeps ``models/NAME.npz`` and ``models/NAME_metadata.json`` for runs that share a model and examples."""

    folder: Folder
    examples: Examples
    model: Model
    model_kind: str
    dataset: str
    schedule: Schedule

    def train(self, runs: Sequence[Run], resume: bool) -> None:
        """Train the runs, checkpointing each new best epoch. With ``resume``, start from existing checkpoints."""
        if resume:
            for run in runs:
                self.restore(run)
        train(self.examples, self.model, runs, self.schedule, on_new_best=self.save)

    def restore(self, run: Run) -> None:
        """Restore ``run`` to its saved best epoch, if any. Raise if the checkpoint is from a different experiment."""
        content = self.folder.read(f"models/{run.name}.npz")
        if content is None:
            return
        saved = np.load(io.BytesIO(content))
        saved_config = json.loads(str(saved["setup"]))
        current_config = json.loads(self._setup(run))
        mismatches = [
            key
            for key in current_config
            if saved_config.get(key) != current_config[key]
        ]
        if not mismatches and not np.allclose(
            saved["statistics"], [self.model.means, self.model.stds], rtol=1e-4
        ):
            mismatches = ["input statistics"]
        if mismatches:
            raise ValueError(
                f"The saved {run.name} differs in {', '.join(mismatches)}; start afresh or elsewhere."
            )
        run.tallies = [
            (Tally(*training), Tally(*validation))
            for training, validation in saved["tallies"].tolist()
        ]
        run.best_epoch, run.best_state = run.last_epoch, saved["state"]
        run.started_at = float(saved["started_at"])

    def save(self, run: Run) -> None:
        """Write the best model and all state needed to resume to one checkpoint file, then write the metadata."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            state=run.best_state,
            tallies=run.tallies[: run.best_epoch],
            started_at=run.started_at,
            setup=self._setup(run),
            statistics=[self.model.means, self.model.stds],
        )
        self.folder.write(f"models/{run.name}.npz", buffer.getvalue())
        self._write_record(run, {})

    def finish(self, run: Run, predictions_path: str) -> None:
        """Write the run's final metadata, including the path to its predictions."""
        self._write_record(
            run,
            {
                PREDICTIONS_KEY: predictions_path,
                **dict.fromkeys(_PREDICTION_ARRAYS, []),
            },
        )

    def _write_record(self, run: Run, extra_fields: dict[str, object]) -> None:
        record = {**self.scalars(run), **self._long_fields(run), **extra_fields}
        self.folder.write(
            f"models/{run.name}_metadata.json", json.dumps(record).encode()
        )

    @cached_property
    def _common_setup(self) -> dict[str, object]:
        return {
            "dataset": self.dataset,
            "examples": self.examples.digest,
            "model": self.model_kind,
            "layers": [asdict(layer) for layer in self.model.layers],
            "side": self.model.side,
            "processor": _get_processor_name(self.model.processor),
            "replicas": self.examples.replicas,
        }

    def _setup(self, run: Run) -> str:
        """Return, as JSON, the configuration that must not change when an experiment is resumed."""
        return json.dumps(
            self._common_setup
            | {"optimizer": run.optimizer, "learning_rate": run.learning_rate}
        )

    def scalars(self, run: Run) -> dict[str, object]:
        """Return the run's settings and best-epoch metrics."""
        train_metrics, valid_metrics = (
            tally.metrics() for tally in run.tallies[run.best_epoch - 1]
        )
        return {
            "data": self.dataset,
            "data_prep": "scaled_and_turned" if self.schedule.augment else "scaled",
            "experiment_name": run.name,
            "experiment_start_time": f"{datetime.fromtimestamp(run.started_at, UTC):%Y-%m-%dT%H:%M:%SZ}",
            "model": self.model_kind,
            "random_state": self.schedule.seed,
            "epoch_with_best_model": run.best_epoch,
            "epochs_trained": run.last_epoch,
            "optimizer": run.optimizer,
            "n_epochs": self.schedule.max_epochs,
            "early_stopping_patience": self.schedule.patience,
            "learning_rate": run.learning_rate,
            "batch_size": self.schedule.batch_size,
            "replicas": self.examples.replicas,
            "elapsed_train_time": time.time() - run.started_at,
            "accuracy_train": train_metrics["accuracy"],
            "f1_score_train": train_metrics["f1_score"],
            "train_loss": train_metrics["loss"],
            "loss": valid_metrics["loss"],
            "accuracy_valid": valid_metrics["accuracy"],
            "f1_score_valid": valid_metrics["f1_score"],
        }

    def _long_fields(self, run: Run) -> dict[str, object]:
        history = {"lr": [run.learning_rate] * run.last_epoch}
        for epoch_tallies in run.tallies:
            for prefix, tally in zip(("", "val_"), epoch_tallies):
                for metric, value in tally.metrics().items():
                    history.setdefault(prefix + metric, []).append(value)
        best = run.tallies[run.best_epoch - 1][1]
        return {
            "history": history,
            "confusion_matrix": _to_ndarray_json(
                [[best.tn, best.fp], [best.fn, best.tp]], "int64"
            ),
            "precision_recall_curve": _class_pr_curve(best),
        }
