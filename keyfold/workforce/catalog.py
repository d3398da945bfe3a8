"""Registry of workforce jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from keyfold.workforce import (
    basics,
    compaction,
    csv_deliveries,
    edits,
    estimates,
    exports,
    ingest,
    organisation,
    predictions,
    quality,
    recovery,
    reports,
    streams,
    time_travel,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the jobs defined in ``modules``: public functions that take ``spark`` first and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
        and inspect.signature(function).return_annotation == "DataFrame"
    }


JOBS = discover_jobs(
    [
        basics,
        ingest,
        csv_deliveries,
        edits,
        compaction,
        recovery,
        quality,
        time_travel,
        reports,
        exports,
        organisation,
        estimates,
        predictions,
        streams,
    ]
)
