"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each file in ``sql/`` defines the relation of the same name. It reads the input tables and the
dependencies listed on its ``-- uses:`` line. Tests compare query results with these definitions.
"""

import re
from datetime import date
from importlib.resources import files
from string import Template

from formcurve.queries.dates import DELIVERED_THROUGH, STORED_THROUGH

SQL_FOLDER = files(__package__) / "sql"


def is_defined(name: str) -> bool:
    """Return whether the relation has a SQL definition."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str, as_of: date = STORED_THROUGH) -> str:
    """Build a self-contained SQL statement for the relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").substitute(
        as_of=f"DATE '{as_of}'", delivered_through=f"DATE '{DELIVERED_THROUGH}'"
    )


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = (SQL_FOLDER / f"{name}.sql").read_text()
    ctes: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_ctes(dependency)
    return ctes | {name: sql}
