"""DuckDB reference queries for validating job results on data that fits on a single machine.

Each `.sql` file contains one SELECT over the raw tables and the dependencies declared in its `-- uses:` directive.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with the named query and its transitive dependencies as CTEs."""
    sql_files, ctes = _files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8").strip()
        for line in sql.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split():
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
