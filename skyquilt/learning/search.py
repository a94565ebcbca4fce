"""Trial generation for a hyperparameter search over learning rate and optimizer."""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np

from skyquilt.learning.optimizers import OPTIMIZERS
from skyquilt.learning.runs import Run


def experiment_name(project: str, lr: float, optimizer: str, run_date: date) -> str:
    return f"{project}_lr_{round(lr, 8)}_optimizer_{optimizer}_{run_date.year}_{run_date.month}_{run_date.day}"


@dataclass(frozen=True)
class SearchSpace:
    least_rate: float = 1e-6
    greatest_rate: float = 1e-2
    optimizers: tuple[str, ...] = tuple(OPTIMIZERS)

    def draw(self, n_trials: int, seed: int, project: str, run_date: date) -> list[Run]:
        """Sample a stratified random search: one learning rate from each of ``n_trials`` equal log-scale strata.

        Optimizers are assigned round-robin across the strata, so each covers the full range. Trials are
        independent, so they can all train in the same passes over the data.
        """
        rng = np.random.default_rng(seed)
        runs = []
        for stratum in rng.permutation(n_trials).tolist():
            lr = self.least_rate * (self.greatest_rate / self.least_rate) ** (
                (stratum + rng.random()) / n_trials
            )
            optimizer = self.optimizers[stratum % len(self.optimizers)]
            runs.append(
                Run(experiment_name(project, lr, optimizer, run_date), optimizer, lr)
            )
        if len({run.name for run in runs}) < n_trials:
            raise ValueError(
                "Two trials would share a name; search a wider range or with fewer trials."
            )
        return runs

    def describe(self) -> dict[str, dict]:
        """Return the search space in the search metadata format, with learning rates as natural logarithms."""
        rates = {
            "start": math.log(self.least_rate),
            "end": math.log(self.greatest_rate),
            "distribution": "loguniform",
        }
        return {
            "learning_rate": rates,
            "optimizer": {"values": self.optimizers, "distribution": "choice"},
        }
