"""Registry of named queries: functions that take a session and a landing directory and return a DataFrame.

Most have a DuckDB SQL equivalent in their package's ``sql`` directory, which the tests use as a reference.
A header line such as ``-- with: monthly_bars`` declares the SQL files that a statement depends on. An entry of
the form ``first as second`` includes the file ``first`` under the alias ``second``.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("comove.plans", "comove.jobs", "comove.models", "comove.streaming")
_DEPENDENCY_PREFIX = "-- with:"

_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function in the query catalog under its own name."""
    _queries[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def get_equivalent_sql(name: str) -> str | None:
    """Return the query's self-contained DuckDB equivalent over the landing tables, or None if it has none."""
    if _read_sql_file(name) is None:
        return None
    ctes: dict[str, str] = {}
    _add_cte(ctes, name, name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str | None:
    candidates = (
        resources.files(package) / "sql" / f"{name}.sql" for package in _PACKAGES
    )
    return next(
        (file.read_text(encoding="utf-8") for file in candidates if file.is_file()),
        None,
    )


def _add_cte(ctes: dict[str, str], name: str, alias: str) -> None:
    """Add a SQL file's statement to ``ctes``, recursively adding its dependencies first."""
    if alias in ctes:
        return
    sql = _read_sql_file(name)
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            tokens = dependency.split()
            _add_cte(ctes, tokens[0], tokens[-1])
    ctes[alias] = sql
