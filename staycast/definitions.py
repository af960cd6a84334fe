"""Reference SQL for the jobs, used as documentation and to compute expected results in tests.

The queries live in ``sql/`` next to the jobs. They run on DuckDB against views named after the raw tables
and are written for clarity rather than scale. ``$name`` references the result of another query.
"""

from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_PACKAGES = ("staycast.plans", "staycast.streaming")


def load_sql_definition(name: str) -> str:
    """Load the named query with its dependencies expanded as CTEs."""
    return expand_ctes(_read_sql(name))


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _files()


def expand_ctes(query: str) -> str:
    """Resolve the query's ``$name`` references recursively and prepend them as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve_references(query, ctes)
    if not ctes:
        return body
    cte_clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{body})"


def _resolve_references(query: str, ctes: dict[str, str]) -> str:
    template = Template(query)
    for name in template.get_identifiers():
        if name not in ctes:
            ctes[name] = _resolve_references(_read_sql(name), ctes)
    return template.substitute({name: name for name in template.get_identifiers()})


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Traversable]:
    sql_dirs = (files(package) / "sql" for package in _PACKAGES)
    return {
        path.name.removesuffix(".sql"): path
        for sql_dir in sql_dirs
        for path in sql_dir.iterdir()
    }
