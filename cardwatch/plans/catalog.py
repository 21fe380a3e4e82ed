"""Registry of built-in jobs, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans import (
    backtesting,
    evaluation,
    investigation,
    messages,
    models,
    monitoring,
    preparation,
    scoring,
    storage,
    streams,
    traffic,
)

_MODULES = (
    messages,
    scoring,
    streams,
    storage,
    evaluation,
    backtesting,
    preparation,
    monitoring,
    traffic,
    investigation,
    models,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
