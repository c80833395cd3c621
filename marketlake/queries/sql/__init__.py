"""DuckDB reference implementations of the queries that can be expressed in SQL. Tests compare results against them.

The SQL defines each result as directly as possible, using range joins, self-joins and unbounded windows, so it is
independent of the Spark implementation. Each file declares its dependencies in a `-- uses:` line.
"""

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build a single statement over the landed tables from `<name>.sql`, with its dependencies as preceding CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text()
    ctes = {}
    for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
