"""Job registry used by the CLI to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelindex.plans import (
    bulk,
    changes,
    documents,
    ingest,
    reports,
    search,
    sync,
)

_MODULES = (
    documents,
    changes,
    sync,
    ingest,
    bulk,
    search,
    reports,
)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == [
        "spark",
        "source_dir",
    ]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that require only ``spark`` and ``source_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }
