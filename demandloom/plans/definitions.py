"""Reference SQL definitions of the queries, in the DuckDB dialect.

They specify each query's expected result and are not tuned for scale. The tests validate the Spark
plans against them. A definition references input tables by name and declares its dependencies on
other definitions in a ``-- uses:`` line.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in (
                    line.removeprefix(_USES_PREFIX).replace(",", " ").split()
                ):
                    add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
