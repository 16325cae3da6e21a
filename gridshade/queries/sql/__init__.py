"""Reference implementations of the queries in DuckDB SQL, over views named after the source tables.

The statements enumerate every row combination that the Spark jobs aggregate into weights, so they
are slow but easy to review. They can be composed in two ways:

- a first line `-- uses: one, another` makes the named statements available as CTEs;
- `${name}` inlines the named statement, which lets the enclosing statement shadow the source
  tables it reads.
"""

from importlib.resources import files
from string import Template

_USES = "-- uses:"


def statement(name: str) -> str:
    """Return the statement in `<name>.sql` with all of its dependencies resolved."""
    bodies: dict[str, str] = {}
    _collect_statement_bodies(name, bodies)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def _collect_statement_bodies(name: str, bodies: dict[str, str]) -> None:
    if name in bodies:
        return
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES):
        for dependency in sql.splitlines()[0].removeprefix(_USES).split(","):
            _collect_statement_bodies(dependency.strip(), bodies)
    body = Template(sql)
    bodies[name] = body.safe_substitute(
        {key: statement(key) for key in body.get_identifiers()}
    )
