"""Job discovery. A job is a function ``(spark, data_dir, ...)`` that returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from chartlake import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (streaming, plans)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def get_reference_sql(job: Job) -> str | None:
    """Return the equivalent DuckDB query stored next to the job's module, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
