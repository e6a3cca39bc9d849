"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour readability over scalability, and the tests compare the Spark jobs
against them. A file may select from the source tables and from other files' results, in
which case its first line, ``-- Uses: a, b``, declares those files as dependencies.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"\A-- Uses: (.+)\n")


def names() -> list[str]:
    """Return the names of all SQL statements, including shared helper statements."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def text(name: str) -> str:
    """Read the raw SQL of the named statement."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(query: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    header_match = _USES_PATTERN.match(query)
    dependencies: list[str] = []
    for name in header_match[1].split(", ") if header_match else []:
        dependencies += [*resolve_dependencies(text(name)), name]
    return list(dict.fromkeys(dependencies))


def with_dependencies(query: str) -> str:
    """Prepend a query's dependencies as CTEs so it needs only the source tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{text(name)})"
        for name in resolve_dependencies(query)
    ]
    cte_sql = ",\n".join(ctes)
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query


def build_statement(name: str) -> str:
    """Return the named statement with its dependencies prepended as CTEs."""
    return with_dependencies(text(name))
