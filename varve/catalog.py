"""Discover jobs and load their reference SQL definitions."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from varve import plans, streaming

Job = Callable[..., DataFrame]

# A SQL file declares its dependencies in a line like "-- uses: valid_facts, first_period".
DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions taking `(spark, data_dir)` in the job packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, excluding imported ones."""
    jobs = {name: value for name, value in vars(module).items() if _is_job(value)}
    return {
        name: job for name, job in jobs.items() if job.__module__ == module.__name__
    }


def load_sql_definitions() -> dict[str, str]:
    """Return a DuckDB query over views of the input tables for each job with a SQL definition."""
    queries = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
    return {
        name: _with_dependencies(name, queries)
        for name in discover_jobs()
        if name in queries
    }


def _is_job(value: object) -> bool:
    if not inspect.isfunction(value) or value.__name__.startswith("_"):
        return False
    return list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]


def _with_dependencies(name: str, queries: dict[str, str]) -> str:
    match = DEPENDENCY_PATTERN.search(queries[name])
    if not match:
        return queries[name]
    ctes = [
        f"{dep} AS (\n{_with_dependencies(dep, queries)})"
        for dep in match[1].split(", ")
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{queries[name]})\n"
