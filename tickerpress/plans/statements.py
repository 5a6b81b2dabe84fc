"""Load the reference SQL statements (DuckDB dialect), stored next to the jobs, that define each job's result.

A statement declares its dependencies on its first line with ``-- uses: a, b``.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str, *extra_folders: Path) -> str:
    """Load ``<name>.sql`` as a single query over the input tables, with its dependencies prepended as CTEs."""
    files = {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
