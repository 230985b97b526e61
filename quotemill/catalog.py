"""Registry of the named queries and the reference SQL that defines their expected results.

A query is a public function ``(spark, tables)`` in a package's ``queries`` module. Its reference
statement, in DuckDB SQL, is stored alongside it as ``sql/<name>.sql``. The statements are written
for readability and never run in a job: they are the exact definitions the queries are tested
against. A statement can use others as tables by declaring them in a ``-- needs: a, b`` line.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "layers",
    "plans",
    "quality",
    "maintenance",
    "dashboard",
    "analytics",
    "models",
    "streaming",
)

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in package order."""
    modules = [import_module(f"quotemill.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_files() -> dict[str, str]:
    """Load all SQL statements keyed by name, including shared ones that aren't named queries."""
    sql_dirs = [package / "sql" for package in files("quotemill").iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def build_standalone_sql(name: str) -> str:
    """Return a query's reference SQL as a self-contained statement over the input tables."""
    return prepend_dependency_ctes(load_sql_files()[name])


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    sql_by_name = load_sql_files()
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_DEPENDENCY_PATTERN.findall(sql))):
            collect_dependencies(sql_by_name[name])
            dependencies.setdefault(name, sql_by_name[name])

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
