"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each statement is a ``.sql`` file next to the query of the same name. It contains one SELECT over the input tables,
and its ``-- uses:`` directive lists the other files it references as tables. The statements are written for clarity
and run on small datasets; many use brute-force cross joins.
"""

from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from tripgap.plans.registry import QUERY_MODULES

_USES_DIRECTIVE = "-- uses:"


@cache
def _list_sql_files() -> dict[str, Traversable]:
    entries = (
        entry for module in QUERY_MODULES for entry in resources.files(module).iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry
        for entry in entries
        if entry.name.endswith(".sql")
    }


def names() -> list[str]:
    """Return the sorted names of all statements, including those used only as dependencies."""
    return sorted(_list_sql_files())


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = _list_sql_files()[name].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split():
                _collect_dependencies(dependency, resolved)
    resolved.setdefault(name, sql)
    return resolved


def build_statement(name: str) -> str:
    """Build the SQL for statement ``name``, with its dependencies prepended as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
