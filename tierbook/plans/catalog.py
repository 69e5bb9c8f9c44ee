"""Registry of built-in queries by name, with reference SQL for most of them."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tierbook.plans import (
    analysis,
    checks,
    loading,
    payouts,
    predictions,
    reporting,
    saving,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        checks,
        saving,
        payouts,
        reporting,
        upkeep,
        analysis,
        predictions,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for file in resources.files("tierbook.plans").joinpath("sql").iterdir()
}

QUERIES_WITH_SQL = [name for name in QUERIES if name in _SQL_FILES]


def get_reference_sql(name: str) -> str:
    """Build a single DuckDB statement over the input tables that returns the same rows as the query `name`.

    The files in `sql/` are written for clarity, not for scale, and serve as an independent check. A file
    may reference another by name; each such dependency is prepended as a common table expression (CTE).
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
