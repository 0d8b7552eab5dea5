"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripleloom.plans import (
    auditing,
    exploring,
    exporting,
    literals,
    loading,
    lookups,
    navigating,
    orders,
    people,
    prepared,
    profiling,
    remote,
    schema,
    sessions,
    streams,
    tokens,
)

_JOB_MODULES = (
    sessions,
    loading,
    streams,
    exporting,
    schema,
    profiling,
    auditing,
    exploring,
    prepared,
    navigating,
    lookups,
    orders,
    people,
    literals,
    remote,
    tokens,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose signatures start with ``spark, data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
