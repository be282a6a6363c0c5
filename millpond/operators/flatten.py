"""Walking JSON records of any depth without a schema, and flattening them.

An expression cannot call itself, but it can loop. A walk keeps the nodes of one record in an array and replaces, level
by level, each open node with its children until none is open. That needs neither Python nor a shuffle.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions import jsonvalue as js
from millpond.functions.arrays import map_from_entries_keep_last
from millpond.functions.columns import let, quoted, sql_string, struct_of
from millpond.operators.cells import expand_all_keys, get_expanded_columns
from millpond.storage.scratch import materialize

NO_DATA = "No Data"


def make_node(
    path: Column | str, value: Column | str, is_open: Column | bool
) -> Column:
    """A node of a ``walk``. Plain strings and booleans are taken literally, and null is not open."""
    return struct_of(
        path=F.lit(path), value=F.lit(value), is_open=F.lit(is_open).eqNullSafe(True)
    )


def walk(
    record: str, children: Callable[[Column, Column], Column], more_levels: int = 0
) -> Column:
    """The closed nodes that a record comes down to, in order. The record itself is the open node with the path ''.

    ``children`` gives the array of nodes that replaces an open one, from its path and value. Each step is expected to
    go one level into the record, apart from at most ``more_levels`` on any path.
    """

    def opened(each: Column) -> Column:
        inner = let(
            js.reparse_if_folded(each["value"]),
            lambda value: children(each["path"], value),
        )
        return F.when(each["is_open"], inner).otherwise(F.array(each))

    def with_progress(nodes: Column) -> Column:
        return struct_of(nodes=nodes, is_done=~F.array_contains(nodes["is_open"], True))

    def next_level(state: Column, _: Column) -> Column:
        deeper = let(F.flatten(F.transform(state["nodes"], opened)), with_progress)
        return F.when(state["is_done"], state).otherwise(deeper)

    # No record has more levels than opening brackets.
    without_brackets = F.replace(F.replace(record, F.lit("{")), F.lit("["))
    levels = F.octet_length(record) - F.octet_length(without_brackets) + more_levels
    start = struct_of(
        nodes=F.array(make_node("", F.col(record), True)), is_done=F.lit(False)
    )
    return F.aggregate(F.sequence(F.lit(0), levels), start, next_level)["nodes"]


def get_child_entries(value: Column) -> Column:
    """The ``key`` and ``value`` of each member of an object, or each index, as text, and element of a list."""
    elements = F.transform(
        js.elements(value),
        lambda each, index: struct_of(key=index.cast("string"), value=each),
    )
    return F.when(js.is_list(value), elements).otherwise(
        F.map_entries(js.members(value))
    )


def flatten_long(
    records: DataFrame, record: str = "record", missing: str = NO_DATA
) -> DataFrame:
    """Replace each record with one row per leaf: its ``path`` and its text as ``value``.

    A path joins keys and list indexes with underscores. Objects are opened, and so are lists that are an object's
    value; a list directly inside a list is a leaf. If two leaves get the same path, the later one wins.
    """
    kept = [quoted(name) for name in records.columns if name != record]
    return records.select(
        *kept, F.explode(_build_leaf_map(record, missing)).alias("path", "value")
    )


def flatten_wide(
    records: DataFrame, record: str = "record", missing: str = NO_DATA
) -> DataFrame:
    """Replace each record with one text column per leaf path of any record. Gaps hold ``missing``."""
    wide = expand_all_keys(
        materialize(records.withColumn(record, _build_leaf_map(record, missing))),
        record,
    )
    kept = [quoted(name) for name in records.columns if name != record]
    leaves = map(quoted, get_expanded_columns(wide).values())
    return wide.selectExpr(
        *kept,
        *[f"coalesce({name}, {sql_string(missing)}) AS {name}" for name in leaves],
    )


@cache
def _build_leaf_map(record: str, missing: str) -> Column:
    def children(path: Column, value: Column) -> Column:
        def child(branch: Column) -> Column:
            is_open = js.is_object(branch["value"]) | (
                js.is_list(branch["value"]) & js.is_object(value)
            )
            return make_node(
                F.concat(path, F.lit("_"), branch["key"]), branch["value"], is_open
            )

        return F.transform(get_child_entries(value), child)

    def cell(leaf: Column) -> Column:
        return struct_of(
            key=F.substr(leaf["path"], F.lit(2)),
            value=F.coalesce(js.text(leaf["value"]), F.lit(missing)),
        )

    return F.when(
        js.is_object(record),
        map_from_entries_keep_last(F.transform(walk(record, children), cell)),
    )
