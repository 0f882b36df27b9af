"""Independent reference implementations of the queries, written in DuckDB SQL over the input tables.

Each file is named after the result it computes. A ``-- uses: a, b`` directive on the first line includes
other files as common table expressions (CTEs) with those names.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    if name not in sql_by_name:
        sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                _collect_dependencies(dependency.strip(), sql_by_name)
        sql_by_name[name] = sql
    return sql_by_name


def load_statement(name: str) -> str:
    """Return the named SQL statement with its transitive dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
