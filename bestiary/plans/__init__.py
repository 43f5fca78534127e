"""Predefined pipelines over a data directory. Each plan takes `(spark, data_dir)` and returns a report.

A plan connects the input tables to the library's jobs and operators. Any output is written to a new
workspace under `spark.checkpoint.dir`. If a plan can be expressed in SQL, a DuckDB reference query with
the same name is stored next to its code, and the tests compare their results.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "harvesting",
    "landing",
    "loading",
    "cleaning",
    "feed",
    "history",
    "dashboard",
    "catalogue",
    "streams",
    "estimates",
)

_SQL_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_plan_sql(plan: Plan) -> str | None:
    """Return a plan's DuckDB reference query, or None if it has none. The query reads views named after the tables."""
    sql_file = resources.files(plan.__module__) / f"{plan.__name__}.sql"
    return (
        expand_sql_includes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_sql_includes(sql: str) -> str:
    """Recursively replace each `${name}` with the contents of `shared/<name>.sql`."""
    shared_dir = resources.files(__name__) / "shared"
    return _SQL_INCLUDE_PATTERN.sub(
        lambda match: expand_sql_includes(
            (shared_dir / f"{match[1]}.sql").read_text(encoding="utf-8").strip()
        ),
        sql,
    )
