"""Job discovery. A job is a function that takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "plans.jobs",
    "sources.jobs",
    "catalogue.jobs",
    "circulation.jobs",
    "restocking.jobs",
    "integrity.jobs",
    "streaming.jobs",
    "networks.jobs",
    "estimates.jobs",
    "models.jobs",
    "listings.books",
    "listings.stock",
    "listings.loans",
    "listings.deliveries",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return discover_jobs(*(import_module(f"lendlake.{name}") for name in _JOB_MODULES))


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definition(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
