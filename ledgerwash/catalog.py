"""Registry of the jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerwash.plans import (
    accounting,
    analysis,
    deliveries,
    estimates,
    learned,
    ledger,
    names,
    prices,
    quality,
    repairs,
    sales,
    snapshots,
    standardize,
)
from ledgerwash.streaming import clean_lines, current, monitoring, screening

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find public functions defined in ``modules`` whose first parameters are spark and data_dir."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


BATCH_JOBS = _discover_jobs(
    sales,
    accounting,
    analysis,
    ledger,
    deliveries,
    standardize,
    repairs,
    prices,
    names,
    quality,
    snapshots,
    estimates,
    learned,
)
STREAM_JOBS = _discover_jobs(screening, current, monitoring, clean_lines)
JOBS = BATCH_JOBS | STREAM_JOBS
