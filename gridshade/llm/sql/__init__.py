"""Brute-force DuckDB SQL implementations of the exact corpus queries, over a `documents` view."""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the SQL statement from `<name>.sql`."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
