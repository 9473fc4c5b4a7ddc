"""Registry of jobs that can be run by name, and the reference SQL that defines their expected output."""

import inspect
import logging
import pkgutil
from collections.abc import Callable
from datetime import date
from functools import wraps
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from docketbell.settings import apply_performance_defaults

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("docketbell.plans", "docketbell.streaming")
_catalog: dict[str, Job] = {}
_log = logging.getLogger(__name__)


def job(function: Job) -> Job:
    """Register a function as a job and CLI subcommand. It must take a SparkSession, its input, and keyword options.

    The wrapper applies defaults for unset performance settings and warns when a hard-coded default date is used.
    """
    date_defaults = {
        name: value
        for name, value in (function.__kwdefaults__ or {}).items()
        if isinstance(value, date)
    }

    @wraps(function)
    def entry_point(spark: SparkSession, *inputs, **options) -> DataFrame:
        for name in date_defaults.keys() - options.keys():
            _log.warning(
                "%s was given no %s and uses %s.",
                function.__name__,
                name,
                date_defaults[name],
            )
        apply_performance_defaults(spark)
        return function(spark, *inputs, **options)

    _catalog[function.__name__] = entry_point
    return entry_point


def all_jobs() -> dict[str, Job]:
    for package in map(import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_catalog.items()))


def plain_sql(function: Job) -> str | None:
    """Load the DuckDB reference query for a job's default options from the `sql` directory next to its module, if any."""
    sql_path = (
        Path(inspect.getfile(inspect.unwrap(function))).parent
        / "sql"
        / f"{function.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
