"""Discover jobs that require only a source directory, so that they can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwright import models, plans, reports, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions callable as `job(spark, source) -> DataFrame`, keyed by name."""
    jobs = {}
    for package in (plans, reports, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and inspect.isfunction(member)
                    and _is_job(member)
                ):
                    jobs[name] = member
    return jobs


def accepts_option(job: Callable[..., DataFrame], option: str) -> bool:
    """Check whether the job accepts the given option, such as a `target` for output tables."""
    return option in inspect.signature(job).parameters


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "source"] and signature.return_annotation == "DataFrame"
    )
