"""Independent DuckDB SQL reference implementations of some corpus queries, written against the input tables."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL statement for the named query."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
