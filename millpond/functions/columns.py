"""Helpers for naming columns and avoiding repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots, spaces and hyphens are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
        + "'"
    )


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    if isinstance(value, str):
        return body(F.col(value))
    return F.get(F.transform(F.array(value), body), 0)


def let_sql(name: str, value: str, body: str) -> str:
    """Build the SQL equivalent of ``let``, binding ``value`` to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def apply_sql(value: ColumnOrName, name: str, body: str) -> Column:
    """Apply ``let`` with a SQL string body, which is much faster to build than a large Column expression."""
    return F.call_function("transform", F.array(value), F.expr(f"{name} -> {body}"))[0]


def struct_of(**columns: Column) -> Column:
    """Build a named struct. Aliases inside ``struct`` are lost when a generator is in the same select."""
    return F.named_struct(
        *[part for name, column in columns.items() for part in (F.lit(name), column)]
    )


def project_once(**columns: Column) -> Column:
    """Project several named columns in a ``select``, evaluating each once per row.

    Predicate pushdown copies a projected expression into downstream filters and join conditions,
    which would repeat an expensive parse. Columns produced by a generator are not inlined this way.
    """
    return F.inline(F.array(struct_of(**columns)))
