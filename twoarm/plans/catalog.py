"""Registry of built-in queries by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twoarm.plans import (
    approximations,
    assignment,
    breakdowns,
    campaigns,
    cohorts,
    inference,
    loading,
    quality,
    reports,
    streams,
    targeting,
)

MODULES = (
    reports,
    loading,
    assignment,
    cohorts,
    quality,
    breakdowns,
    inference,
    campaigns,
    approximations,
    targeting,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def needs_work_dir(name: str) -> bool:
    """Return whether the query takes a ``work_dir`` for writing tables or files."""
    return "work_dir" in inspect.signature(QUERIES[name]).parameters
