"""Map Spark and JSON types to SQL warehouse column types. Nested values map to JSON."""

import logging

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FALLBACK_TYPE = "VARCHAR"

# SQL types keyed by Spark type name.
SQL_TYPES = {
    "string": "VARCHAR",
    "long": "BIGINT",
    "integer": "INTEGER",
    "double": "DOUBLE",
    "float": "FLOAT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "array": "JSON",
    "map": "JSON",
    "struct": "JSON",
}

# The JSON types that each SQL type can hold, narrowest SQL type first.
KINDS_BY_SQL_TYPE = {
    "BIGINT": ["integer"],
    "DOUBLE": ["integer", "float"],
    "BOOLEAN": ["boolean"],
    "VARCHAR": ["string"],
    "JSON": ["array", "object"],
}

# Audit columns that the loader adds to every table.
LOAD_COLUMNS = {"batch_id": "INTEGER", "process_timestamp": "TIMESTAMP"}

logger = logging.getLogger("millpond")


def type_for_kinds(kinds_col: str) -> Column:
    """Return the narrowest SQL type for the JSON types in an array column, or null if none fits or it is empty."""
    sql_type = F.when(F.size(kinds_col) == 0, F.lit(None))
    for type_name, supported_kinds in KINDS_BY_SQL_TYPE.items():
        sql_type = sql_type.when(
            F.size(F.array_except(kinds_col, F.lit(supported_kinds))) == 0, type_name
        )
    return sql_type


def create_table_statement(table_name: str, schema: StructType) -> str:
    """Build a ``CREATE TABLE`` statement from a table's schema plus ``LOAD_COLUMNS``."""
    columns = {
        field.name: SQL_TYPES.get(field.dataType.typeName()) for field in schema
    } | LOAD_COLUMNS
    if unmapped_cols := [
        name for name, sql_type in columns.items() if sql_type is None
    ]:
        logger.warning(
            "No SQL type for the columns %s of %s; using %s",
            unmapped_cols,
            table_name,
            FALLBACK_TYPE,
        )
    definitions = ", ".join(
        f"{_quote_identifier(name)} {sql_type or FALLBACK_TYPE}"
        for name, sql_type in columns.items()
    )
    return f"CREATE TABLE {_quote_identifier(table_name)} ({definitions})"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
