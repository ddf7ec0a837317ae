"""Helpers for building SQL literals, window clauses and aliased columns."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one column per keyword for ``select`` or ``agg``. Each can use earlier aliases."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: str | date | int | float | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate that matches ``value`` exactly against the given strings."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def all_not_null(*values: str) -> str:
    """Build a predicate that is true if all values are non-null."""
    return "(" + " AND ".join(f"({value}) IS NOT NULL" for value in values) + ")"


def only_if(condition: str, value: str) -> str:
    """Return ``value`` if the condition is true, otherwise null so that aggregates skip it."""
    return f"if({condition}, {value}, NULL)"


def window_clause(
    partition_keys: Sequence[str], order_by: str = "", frame: str = ""
) -> str:
    """Build an ``OVER`` clause from partition keys and an optional ordering and frame."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    )
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct with the given field names and values."""
    struct_args = ", ".join(
        f"{literal(name)}, {value}" for name, value in fields.items()
    )
    return f"named_struct({struct_args})"


def inline_rows(*rows: Mapping[str, str]) -> str:
    """Explode each input row into the given rows, which must have the same field names.

    Spark does not push predicates on a generator's output below it. Passing a single row therefore
    evaluates expensive expressions once, instead of again in every filter that references them.
    """
    return f"inline(array({', '.join(map(record, rows))}))"
