"""Discover built-in jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "starmill.jobs",
    "starmill.quality",
    "starmill.reports",
    "starmill.analytics",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions in the job packages that take ``(spark, data_dir, ...)``, by name."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__
        ):
            module = importlib.import_module(f"{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs
