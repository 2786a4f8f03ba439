"""Reference SQL definitions of the named queries, in the DuckDB dialect.

Each package stores its query definitions in its `sql` directory. They favour readability over
performance, and the tests validate the Spark jobs against them. A definition can reference
other definitions by name, as if they were tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    sql_dirs = [package / "sql" for package in files("panelcast").iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def build_standalone_sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its transitive dependencies as CTEs."""
    sql_by_name = definitions()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(_TABLE_REFERENCE_PATTERN.findall(sql_by_name[current]))
            & sql_by_name.keys()
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
