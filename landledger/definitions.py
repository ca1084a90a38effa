"""Reference SQL definitions of the queries, for running in DuckDB against the source tables.

Each package stores them in its ``sql`` directory, one file per result. They favour readability over
performance, serving as documentation and as an independent check on the Spark jobs. Header
lines like ``-- uses: flows, decades`` declare the files that a statement depends on.
A line like ``-- with: flows = later_flows`` overrides one result with another in those dependencies.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_WITH_PREFIX = "-- with:"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a result has a SQL definition. Estimates and fitted models do not."""
    return name in _files()


def _split_header(sql: str, prefix: str) -> tuple[list[str], str]:
    """Parse the leading lines that start with ``prefix``; return their entries and the remaining SQL."""
    entries = []
    while sql.startswith(prefix):
        line, sql = sql.removeprefix(prefix).split("\n", 1)
        entries += map(str.strip, line.split(","))
    return entries, sql


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, inlining its dependencies as CTEs."""
    sql_by_name = {
        stem: file.read_text(encoding="utf-8") for stem, file in _files().items()
    }
    override_entries, sql_by_name[name] = _split_header(sql_by_name[name], _WITH_PREFIX)
    overrides = dict(entry.split(" = ") for entry in override_entries)
    ctes = {
        replacement: build_sql_definition(replacement)
        for replacement in overrides.values()
    }
    ctes |= {
        original: f"SELECT * FROM {replacement}"
        for original, replacement in overrides.items()
    }

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        dependencies, sql = _split_header(sql_by_name[cte_name], _USES_PREFIX)
        for dependency in dependencies:
            add_cte(dependency)
        ctes[cte_name] = (
            build_sql_definition(cte_name) if sql.startswith(_WITH_PREFIX) else sql
        )

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
