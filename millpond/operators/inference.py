"""Schema inference for JSON records without a declared schema.

Types are inferred from all records rather than a sample, so rare values cannot fail a load or be silently dropped.
Only distinct paths and JSON types are collected to the driver, so the collected data scales with the schema size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from millpond.functions import jsonvalue as js
from millpond.functions.columns import project_once, let, quoted, sql_string, struct_of
from millpond.operators.cells import (
    OTHER_FIELDS_COLUMN,
    get_source_key,
    build_keyed_struct,
    expand_discovered_keys,
    get_expanded_columns,
)
from millpond.operators.flatten import get_child_entries, make_node, walk

# Spark type for each set of observed JSON types. Any other combination falls back to string.
SCALAR_TYPES = {
    frozenset({"integer"}): LongType(),
    frozenset({"float"}): DoubleType(),
    frozenset({"integer", "float"}): DoubleType(),
    frozenset({"boolean"}): BooleanType(),
}

# Much deeper types cause a stack overflow in Spark. Values nested beyond this depth are kept as JSON strings.
MAX_TYPE_DEPTH = 150

# Wildcard segment that matches all array elements in a schema path. Paths otherwise use JSON Pointer syntax.
_ELEMENT_SEGMENT = "~"


def infer_columns(records: DataFrame, record: str = "record") -> DataFrame:
    """Expand each record into one column per top-level key. Scans the DataFrame once to infer keys and types.

    A field is bigint, double or boolean if all its values fit that type, and otherwise string (nested values as JSON).
    """
    entries_df = records.select(F.explode(js.members(record)).alias("key", "value"))
    observed_kinds = (
        entries_df.groupBy("key").agg(F.collect_set(_storable_kind("value"))).collect()
    )
    types = {key: _scalar_type(set(kinds)) for key, kinds in sorted(observed_kinds)}

    wide_df = expand_discovered_keys(
        records.withColumn(record, js.member_texts(record)), list(types), record
    )
    cols_to_cast = {
        key: name
        for key, name in get_expanded_columns(wide_df).items()
        if types[key] != StringType()
    }
    return wide_df.withColumns(
        {
            name: F.col(quoted(name)).cast(types[key])
            for key, name in cols_to_cast.items()
        }
    )


def _storable_kind(value_col: str) -> Column:
    """Return a value's JSON type, treating numbers that overflow bigint or double as strings."""

    def handle_overflow(kind: Column) -> Column:
        overflows_bigint = (kind == "integer") & F.isnull(js.parse_integer(value_col))
        overflows_double = (kind == "float") & (
            F.abs(js.number(value_col)) == float("inf")
        )
        return F.when(overflows_bigint | overflows_double, "string").otherwise(kind)

    return let(js.kind(value_col), handle_overflow)


def _scalar_type(kinds: set[str]) -> DataType:
    return SCALAR_TYPES.get(frozenset(kinds - {"null"}), StringType())


@dataclass
class _SchemaNode:
    """Schema tree node holding the JSON types observed at one path and its child nodes, keyed by path segment."""

    kinds: set[str] = field(default_factory=set)
    steps: defaultdict[str, _SchemaNode] = field(
        default_factory=lambda: defaultdict(_SchemaNode)
    )

    def absorb(self, other: _SchemaNode) -> _SchemaNode:
        self.kinds |= other.kinds
        for segment, child in other.steps.items():
            self.steps[segment].absorb(child)
        return self

    def data_type(self, depth: int) -> DataType:
        if depth < MAX_TYPE_DEPTH and "array" in self.kinds:
            members = {
                segment: child
                for segment, child in self.steps.items()
                if segment != _ELEMENT_SEGMENT
            }
            return ArrayType(
                self.steps[_ELEMENT_SEGMENT]
                .absorb(_SchemaNode(self.kinds - {"array"}, members))
                .data_type(depth + 1)
            )
        if depth < MAX_TYPE_DEPTH and self.kinds - {"null"} == {"object"}:
            # Parquet cannot store a struct without fields.
            return build_keyed_struct(self.member_types(depth)) or StructType().add(
                OTHER_FIELDS_COLUMN, "string"
            )
        return _scalar_type(self.kinds)

    def member_types(self, depth: int = 0) -> dict[str, DataType]:
        children_by_key = {
            segment.replace("~1", "/").replace("~0", "~"): child
            for segment, child in self.steps.items()
        }
        return {
            key: children_by_key[key].data_type(depth + 1)
            for key in sorted(children_by_key)
        }


def infer_nested_types(
    records: DataFrame, group: Column, record: str = "record"
) -> dict[object, dict[str, DataType]]:
    """Infer the type of each top-level key for each group of JSON objects, including nested arrays and structs.

    Array elements share one schema path. A path with any array value is inferred as an array, and its other values
    are treated as elements. A path with only objects becomes a struct of all their keys. All other paths follow the
    rules of ``infer_columns``.
    """
    paths_df = records.select(
        group.alias("group"), F.inline(_walk_schema_paths(record))
    )
    paths_df = paths_df.filter(F.regexp_count("path", F.lit("/")) <= MAX_TYPE_DEPTH)
    roots_by_group = defaultdict(_SchemaNode)
    for group_name, path, kind in (
        paths_df.select("group", "path", _storable_kind("value")).distinct().collect()
    ):
        node = roots_by_group[group_name]
        for segment in path.split("/")[1:]:
            node = node.steps[segment]
        node.kinds.add(kind)
    return {
        group_name: root.member_types() for group_name, root in roots_by_group.items()
    }


def with_nested_types(
    records: DataFrame, types: dict[str, DataType], record: str = "record"
) -> DataFrame:
    """Parse each JSON object into typed columns, using the keys and types from ``infer_nested_types``."""
    passthrough_cols = [name for name in records.columns if name != record]
    if not types:
        return records.drop(record)
    row_type = build_keyed_struct(types, taken=passthrough_cols)
    parsed = F.from_json(
        _coerce_json_to_schema(record, row_type),
        ArrayType(_restore_source_keys(row_type)),
        js.PARSER_OPTIONS,
    )
    parsed_df = records.select(
        *map(quoted, passthrough_cols),
        project_once(**{record: parsed[0].cast(row_type)}),
    )
    return parsed_df.select(*map(quoted, passthrough_cols), f"{quoted(record)}.*")


def as_json_records(table: DataFrame) -> DataFrame:
    """Convert ``with_nested_types`` output back to JSON. Doubles always get a decimal point, preserving their type."""
    expanded_cols = list(get_expanded_columns(table).values())
    passthrough_cols = [
        quoted(name) for name in table.columns if name not in expanded_cols
    ]
    row = F.struct(*map(quoted, expanded_cols)).cast(
        _restore_source_keys(StructType([table.schema[name] for name in expanded_cols]))
    )
    return table.select(
        *passthrough_cols, project_once(record=js.parse(F.to_json(row)))
    )


def typed_leaves(records: DataFrame) -> DataFrame:
    """Explode the output of ``as_json_records`` into one row per non-null scalar value.

    Each row has the JSON Pointer as ``path``, the ``data_type``, and the value in the matching ``<type>_value`` column.
    """
    passthrough_cols = [quoted(name) for name in records.columns if name != "record"]
    leaves_df = records.select(
        *passthrough_cols, F.inline(_walk_json_pointers("record"))
    ).filter(F.isnotnull("value"))

    data_type = F.expr("decode(kind, 'integer', 'bigint', 'float', 'double', kind)")
    typed_df = leaves_df.select(
        *passthrough_cols,
        "path",
        project_once(kind=js.kind("value"), text=js.text("value")),
    )
    value_cols = [
        F.when(data_type == type_name, F.col("text").cast(type_name)).alias(
            f"{type_name}_value"
        )
        for type_name in ("bigint", "double", "boolean", "string")
    ]
    return typed_df.select(
        *passthrough_cols, "path", data_type.alias("data_type"), *value_cols
    )


def _restore_source_keys(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_restore_source_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    get_source_key(struct_field),
                    _restore_source_keys(struct_field.dataType),
                )
                for struct_field in data_type
            ]
        )
    return data_type


def _append_path_segment(path: Column, key: Column) -> Column:
    return F.concat(
        path,
        F.lit("/"),
        F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")),
    )


def _make_child_node(path: Column, value: Column) -> Column:
    return make_node(path, value, js.is_object(value) | js.is_list(value))


@cache
def _walk_json_pointers(record: str) -> Column:
    def get_children(path: Column, value: Column) -> Column:
        return F.transform(
            get_child_entries(value),
            lambda entry: _make_child_node(
                _append_path_segment(path, entry["key"]), entry["value"]
            ),
        )

    return walk(record, get_children)


@cache
def _walk_schema_paths(record: str) -> Column:
    """Return a node for every value in a record. Arrays and objects are represented by their opening bracket."""

    def get_children(path: Column, value: Column) -> Column:
        def build_child_path(key: Column) -> Column:
            return F.when(
                js.is_list(value), F.concat(path, F.lit(f"/{_ELEMENT_SEGMENT}"))
            ).otherwise(_append_path_segment(path, key))

        children = F.transform(
            get_child_entries(value),
            lambda entry: _make_child_node(
                build_child_path(entry["key"]), entry["value"]
            ),
        )
        return F.concat(
            F.array(make_node(path, F.left(value, F.lit(1)), False)), children
        )

    return walk(record, get_children)


def _iter_types_by_path(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, str]]:
    yield path, data_type.typeName()
    if isinstance(data_type, ArrayType):
        yield from _iter_types_by_path(
            data_type.elementType, f"{path}/{_ELEMENT_SEGMENT}"
        )
    elif isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from _iter_types_by_path(
                struct_field.dataType,
                f"{path}/{get_source_key(struct_field).replace('~', '~0').replace('/', '~1')}",
            )


def _coerce_json_to_schema(record: str, row_type: StructType) -> Column:
    """Coerce a JSON record to ``row_type`` and return it as a single-element JSON array.

    Values are wrapped in arrays or converted to strings where the schema requires it.
    """
    types_by_path = dict(_iter_types_by_path(row_type))
    type_lookup = F.expr(
        f"map({', '.join(sql_string(part) for pair in types_by_path.items() for part in pair)})"
    )

    def make_fragment(text: Column | str) -> Column:
        return F.array(make_node("", text, False))

    def get_children(path: Column, value: Column) -> Column:
        def coerce_value(target_type: Column) -> Column:
            def render_entry(entry: Column, index: Column) -> Column:
                json_key = F.when(
                    target_type == "struct",
                    F.concat(js.to_json_string(entry["key"]), F.lit(":")),
                )
                child_path = F.coalesce(
                    _append_path_segment(path, entry["key"]),
                    F.concat(path, F.lit(f"/{_ELEMENT_SEGMENT}")),
                )
                prefix = F.concat_ws("", F.when(index > 0, ","), json_key)
                return F.concat(
                    make_fragment(prefix),
                    F.array(make_node(child_path, entry["value"], True)),
                )

            elements = F.when(js.is_list(value), js.elements(value)).otherwise(
                F.array(value)
            )
            array_entries = F.transform(
                elements,
                lambda element: struct_of(
                    key=F.lit(None).cast("string"), value=element
                ),
            )
            is_array = target_type == "array"
            entry_nodes = F.transform(
                F.when(is_array, array_entries).otherwise(
                    F.map_entries(js.members(value))
                ),
                render_entry,
            )
            opening, closing = (
                make_fragment(F.when(is_array, square).otherwise(curly))
                for square, curly in ("[{", "]}")
            )
            return (
                F.when(F.isnull(value), make_fragment("null"))
                .when(
                    target_type.isin("array", "struct"),
                    F.concat(opening, F.flatten(entry_nodes), closing),
                )
                .when(
                    target_type == "string",
                    make_fragment(js.to_json_string(js.text(value))),
                )
                .otherwise(
                    make_fragment(
                        F.when(
                            target_type == "double", js.number(value).cast("string")
                        ).otherwise(value)
                    )
                )
            )

        return let(type_lookup[path], coerce_value)

    fragments = walk(
        record, get_children, more_levels=max(path.count("/") for path in types_by_path)
    )["value"]
    return F.concat(F.lit("["), F.array_join(fragments, ""), F.lit("]"))
