"""Look up queries and their reference SQL by name.

``sql/NAME.sql`` is an unoptimized DuckDB reference implementation of a query with a deterministic result;
the tests compare the two. Steps shared by several queries are in ``sql/parts/``. A file's first line may declare
the files that it depends on as tables::

    -- uses: parse_readings AS arriving, decumulate, (stream_weekly_load)

``x AS y`` binds ``x`` to the input ``y`` of the files that follow, unless an outer file has already bound it. A
name in parentheses is resolved in a separate scope, with its own inputs.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gatetally.queries import (
    cleaning,
    faults,
    files,
    fleet,
    loads,
    places,
    streams,
    traffic,
    upkeep,
)
from gatetally.sources.tables import SCHEMAS

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (files, loads, fleet, cleaning, faults, upkeep, traffic, places, streams)
_SQL_FOLDER = resources.files("gatetally.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for a query or shared part over the tables of a data folder."""
    ctes: dict[str, str] = {}
    _add_dependency(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_dependency(dependency: str, ctes: dict[str, str]) -> None:
    """Add one entry of a "uses" line to ``ctes``, after its transitive dependencies."""
    name, _, alias = dependency.strip("()").partition(" AS ")
    if (alias or name) in ctes | SCHEMAS:
        return
    if alias:
        _add_dependency(name, ctes)
        ctes[alias] = f"SELECT * FROM {name}"
    elif dependency.startswith("("):
        ctes[name] = build_sql_definition(name)
    else:
        folder = _SQL_FOLDER if has_sql(name) else _SQL_FOLDER / "parts"
        sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
        if uses_match := re.match(r"-- uses: (.*)", sql):
            for item in uses_match[1].split(", "):
                _add_dependency(item, ctes)
        ctes[name] = sql
