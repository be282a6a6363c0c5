"""Schema-driven DataFrame reshaping, plus helpers for filling all-null columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from millpond.functions.columns import quoted
from millpond.functions.times import iso_time


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, ignoring any that do not exist."""
    leading_cols = [name for name in columns if name in df.columns]
    return df.selectExpr(
        *map(
            quoted,
            leading_cols + [name for name in df.columns if name not in leading_cols],
        )
    )


def pack_struct(df: DataFrame, struct_col: str, keep: Sequence[str]) -> DataFrame:
    """Pack all columns except ``keep`` into a struct column. The struct is omitted if it would have no fields."""
    nested_cols = [quoted(column) for column in df.columns if column not in keep]
    return df.select(
        *map(quoted, keep),
        *([F.struct(*nested_cols).alias(struct_col)] if nested_cols else []),
    )


def unpack_struct(df: DataFrame, struct_col: str, prefix: str = "") -> DataFrame:
    """Flatten a struct column, if present, into its fields. Raises ``ValueError`` on a column name collision."""
    if struct_col not in df.columns:
        return df
    other_cols = [column for column in df.columns if column != struct_col]
    flattened_cols = [prefix + field for field in df.schema[struct_col].dataType.names]
    if collisions := sorted(
        {column.lower() for column in other_cols}
        & {field.lower() for field in flattened_cols}
    ):
        raise ValueError(
            f"The fields {collisions} of {struct_col} would replace columns; give a prefix"
        )
    return df.select(*map(quoted, other_cols), f"{quoted(struct_col)}.*").toDF(
        *other_cols, *flattened_cols
    )


def cast_to_strings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except ``keep`` to strings, serializing arrays, maps and structs as JSON."""

    def cast_to_string(field: StructField) -> Column:
        column = F.col(quoted(field.name))
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        return (
            F.to_json(column, {"ignoreNullFields": "false"})
            if is_nested
            else column.cast("string")
        )

    fields_to_cast = [
        field
        for field in df.schema
        if field.name not in keep and field.dataType.typeName() != "string"
    ]
    return df.withColumns(
        {field.name: cast_to_string(field) for field in fields_to_cast}
    )


def parse_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given string columns as ISO timestamps, ignoring any that do not exist."""
    return df.withColumns(
        {name: iso_time(quoted(name)) for name in columns if name in df.columns}
    )


def count_non_nulls(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``row_count`` and ``filled``, an array of non-null counts for the given columns."""
    non_null_counts = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in columns)})"
    ).cast("array<bigint>")
    return df.groupBy(*within).agg(
        F.count("*").alias("row_count"), non_null_counts.alias("filled")
    )


def repair_null_columns(df: DataFrame) -> DataFrame:
    """Fill all-null string columns with empty strings. Other columns keep their nulls.

    Readers that infer the schema from values cannot determine the type of an all-null column.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    non_null_counts = count_non_nulls(df, string_cols).first().filled
    return df.withColumns(
        {
            name: F.lit("")
            for name, count in zip(string_cols, non_null_counts)
            if count == 0
        }
    )


def fill_null_columns(
    df: DataFrame, columns: Sequence[str], counts_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Fill columns that are all null within a group with empty strings, using counts from ``count_non_nulls``."""
    fill_exprs = {
        name: f"IF(group_filled[{index}] = 0, '', {quoted(name)})"
        for index, name in enumerate(columns)
    }
    group_counts_df = counts_df.select(*within, F.col("filled").alias("group_filled"))
    return df.join(group_counts_df, list(within), "left").selectExpr(
        *[
            f"{fill_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )
