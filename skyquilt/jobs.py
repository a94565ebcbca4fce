"""Job registry, plus the equivalent DuckDB SQL for many of the jobs."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from skyquilt.plans import (
    cubes,
    datasets,
    deliveries,
    etl,
    evaluation,
    experiments,
    exports,
    images,
    patches,
    serving,
    statistics,
    training,
)
from skyquilt.streaming import ingest, totals

Job = Callable[..., DataFrame]

_DATA_MODULES = (etl, deliveries, patches, cubes, exports, statistics, images, datasets)
_MODEL_MODULES = (training, serving, evaluation, experiments)


def get_all_jobs() -> dict[str, Job]:
    """Return all image patch jobs, keyed by name."""
    return discover_jobs(*_DATA_MODULES, *_MODEL_MODULES, ingest, totals)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in ``modules`` whose first two parameters are ``spark`` and ``data``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


def load_duckdb_statements() -> dict[str, str]:
    """Load the SQL that reproduces job results, keyed by job name. Queries read views named after the tables.

    A ``-- uses: a, b`` header line includes those definitions from ``plans/sql/shared`` as CTEs.
    """
    shared_dir = files("skyquilt.plans") / "sql" / "shared"

    def prepend_ctes(sql: str) -> str:
        header, _, body = sql.partition("\n")
        if not header.startswith("-- uses: "):
            return sql
        cte_names = header.removeprefix("-- uses: ").split(", ")
        ctes = ",\n".join(
            f"{name} AS (\n{(shared_dir / f'{name}.sql').read_text()})"
            for name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{body})"

    sql_dirs = (files("skyquilt.plans") / "sql", files("skyquilt.streaming") / "sql")
    sql_files = [
        file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    ]
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), prepend_ctes(file.read_text()))
            for file in sql_files
        )
    )
