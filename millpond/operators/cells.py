"""Convert between map columns and wide DataFrames for records with a dynamic schema.

Records are processed as ``cells``, a map of keys to strings, and expanded into columns on write. Map keys are
case-sensitive but Spark column names are not, so colliding names get a numeric suffix, such as ``Name~2``.
Each expanded column stores its source key in metadata, which readers use to look it up.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from millpond.functions.columns import quoted, sql_string
from millpond.operators.frames import union_by_name

OTHER_FIELDS_COLUMN = "other_fields"

_SOURCE_KEY_METADATA = "source_key"


def collect_keys_by_group(
    frame: DataFrame, group: Column, map_col: str = "cells"
) -> dict:
    """Return the sorted map keys for each group. Collects only the distinct keys, which the schema needs anyway."""
    keys_df = frame.select(
        group.alias("group"), F.explode(F.map_keys(map_col)).alias("key")
    ).distinct()
    keys_by_group = {}
    for group_name, key in sorted(keys_df.collect()):
        keys_by_group.setdefault(group_name, []).append(key)
    return keys_by_group


def expand_map(
    frame: DataFrame,
    keys: Sequence[str],
    map_col: str = "cells",
    keep_others: bool = False,
) -> DataFrame:
    """Expand a map into one column per key. With ``keep_others``, keep the remaining entries in ``other_fields``."""
    passthrough_cols = [name for name in frame.columns if name != map_col]
    row_type = build_keyed_struct(
        dict.fromkeys(keys, frame.schema[map_col].dataType.valueType),
        taken=passthrough_cols,
    )
    row = F.expr(
        f"struct({', '.join(f'{quoted(map_col)}[{sql_string(key)}]' for key in keys)})"
    ).cast(row_type)

    overflow_cols = []
    if keep_others:
        is_other = (
            f"key NOT IN ({', '.join(map(sql_string, keys))})" if keys else "true"
        )
        overflow_cols = [
            F.expr(f"map_filter({quoted(map_col)}, (key, cell) -> {is_other})").alias(
                OTHER_FIELDS_COLUMN
            )
        ]
    nested_df = frame.select(
        *map(quoted, passthrough_cols), row.alias(map_col), *overflow_cols
    )
    return nested_df.select(
        *[
            f"{quoted(name)}.*" if name == map_col else quoted(name)
            for name in nested_df.columns
        ]
    )


def expand_discovered_keys(
    frame: DataFrame, keys: Sequence[str], map_col: str = "cells"
) -> DataFrame:
    """Expand keys from ``collect_keys_by_group``. If there are none, add ``other_fields`` so rows remain writable."""
    return expand_map(frame, keys, map_col, keep_others=not keys)


def expand_all_keys(frame: DataFrame, map_col: str = "cells") -> DataFrame:
    """Expand every distinct map key into a column. Scans the DataFrame once to discover the keys."""
    return expand_discovered_keys(
        frame, collect_keys_by_group(frame, F.lit(0), map_col).get(0, []), map_col
    )


def build_keyed_struct(
    types: Mapping[str, DataType], taken: Iterable[str] = ()
) -> StructType:
    """Build a struct type with one uniquely named field per key, avoiding the names in ``taken``."""
    names = _make_unique_column_names(types, taken)
    return StructType(
        [
            StructField(names[key], data_type, metadata={_SOURCE_KEY_METADATA: key})
            for key, data_type in types.items()
        ]
    )


def get_source_key(field: StructField) -> str:
    return field.metadata.get(_SOURCE_KEY_METADATA, field.name)


def get_expanded_columns(frame: DataFrame) -> dict[str, str]:
    """Return a mapping from source key to expanded column name."""
    return {
        field.metadata[_SOURCE_KEY_METADATA]: field.name
        for field in frame.schema
        if _SOURCE_KEY_METADATA in field.metadata
    }


def collapse_to_map(frame: DataFrame, map_col: str = "cells") -> DataFrame:
    """Collapse expanded string columns into a single map column. This is the inverse of ``expand_map``."""
    expanded_cols = get_expanded_columns(frame)
    entries_sql = ", ".join(
        f"{sql_string(key)}, {quoted(name)}" for key, name in expanded_cols.items()
    )
    map_expr = F.expr(f"map({entries_sql})").cast("map<string, string>")
    if OTHER_FIELDS_COLUMN in frame.columns:
        map_expr = F.map_zip_with(
            map_expr,
            F.coalesce(OTHER_FIELDS_COLUMN, F.create_map()),
            lambda _, a, b: F.coalesce(a, b),
        )
    passthrough_cols = [
        field.name
        for field in frame.schema
        if field.name != OTHER_FIELDS_COLUMN
        and _SOURCE_KEY_METADATA not in field.metadata
    ]
    return frame.select(*map(quoted, passthrough_cols), map_expr.alias(map_col))


def filled_cells(frame: DataFrame) -> DataFrame:
    """Unpivot expanded columns into rows of ``field`` (the source key) and ``value``, dropping null values."""
    collapsed_df = collapse_to_map(frame)
    long_df = collapsed_df.select(
        *map(quoted, collapsed_df.columns[:-1]),
        F.explode("cells").alias("field", "value"),
    )
    return long_df.filter(F.isnotnull("value"))


def get_column_by_key(frame: DataFrame, key: str) -> Column:
    """Return the expanded column for a source key, falling back to ``other_fields`` and then to null."""
    name = get_expanded_columns(frame).get(key)
    expanded = [F.col(quoted(name))] if name else []
    fallback = (
        [F.col(OTHER_FIELDS_COLUMN)[key]]
        if OTHER_FIELDS_COLUMN in frame.columns
        else []
    )
    return (
        F.coalesce(*expanded, *fallback)
        if expanded or fallback
        else F.lit(None).cast(StringType())
    )


def union_by_key(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, matching expanded columns by exact source key and others by name."""
    column_maps = [get_expanded_columns(frame) for frame in frames]
    reserved_names = [
        name
        for frame, column_map in zip(frames, column_maps)
        for name in frame.columns
        if name not in column_map.values()
    ]
    types = {
        key: frame.schema[name].dataType
        for frame, column_map in zip(frames, column_maps)
        for key, name in column_map.items()
    }
    names = _make_unique_column_names(types, taken=reserved_names)

    def align_schema(frame: DataFrame, column_map: dict[str, str]) -> DataFrame:
        if column_map == names:
            return frame
        passthrough_cols = [
            quoted(name) for name in frame.columns if name not in column_map.values()
        ]
        source_cols = {
            key: (
                F.col(quoted(column_map[key]))
                if key in column_map
                else F.lit(None).cast(types[key])
            )
            for key in names
        }
        return frame.select(
            *passthrough_cols,
            *[
                source_cols[key].alias(name, metadata={_SOURCE_KEY_METADATA: key})
                for key, name in names.items()
            ],
        )

    return union_by_name(map(align_schema, frames, column_maps))


def _make_unique_column_names(
    keys: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    used_names = {"", OTHER_FIELDS_COLUMN.upper()} | {name.upper() for name in taken}
    names = {}
    for key in keys:
        # Spark SQL applies variable substitution to ${...} even inside backticks.
        base_name = key.replace("${", "$_{")
        candidates = chain(
            [base_name], (f"{base_name}~{suffix}" for suffix in count(2))
        )
        names[key] = next(
            name for name in candidates if name.lower().upper() not in used_names
        )
        used_names.add(names[key].lower().upper())
    return names
