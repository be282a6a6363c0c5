"""Turns a declared shape into one expression that lists a value's violations.

A violation is a struct of ``loc`` (keys and list indexes joined with dots), ``code`` (missing, null, type or
extra), ``expected`` (the declared type) and ``value`` (what stands there). Nothing below a violating place is
checked. The check reads only its own row, so it needs no shuffle and works on streams too.

Naming a violation's place takes one parse per level and object. Nearly all records have none, so each is first read
in a single parse with the whole shape as its schema, and only those that this cannot clear are taken apart.

Values are those of ``millpond.functions.jsonvalue``. The expression is assembled as SQL text because a shape of a
hundred fields would take thousands of calls into the JVM if it were built Column by Column.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.columns import let_sql, quoted, sql_string
from millpond.functions.jsonlimits import SQL_OPTIONS, entries_sql, keys_sql
from millpond.functions.jsonvalue import object_schema, tagged_key
from millpond.functions.text import DECIMAL_PATTERN
from millpond.functions.times import ISO_TIMESTAMP_PATTERN
from millpond.validation.shapes import (
    ANY,
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    TIME,
    Field,
    ListOf,
    MapOf,
    Object,
    OneOf,
    Scalar,
    Shape,
)

# The words that a lax boolean may be written as, in any case.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

_NO_VIOLATIONS = "CAST(array() AS array<struct<loc: string, code: string, expected: string, value: string>>)"


def violations(
    shape: Shape,
    column: str,
    *,
    strict: bool = False,
    at: Sequence[str] = (),
    index: str | None = None,
) -> Column:
    """The violations of the value in a column. Each ``loc`` starts with the keys in ``at`` and the column ``index``."""
    loc = [*map(sql_string, at), *([f"string({quoted(index)})"] if index else [])]
    return F.expr(_ValidationSqlBuilder(strict).record(shape, quoted(column), loc))


def element_violations(
    shape: Shape, column: str, *, strict: bool = False, at: Sequence[str] = ()
) -> Column:
    """The violations of all values in an array column, as if it were a list of that shape."""
    check = _ValidationSqlBuilder(strict)
    return F.expr(
        check.elements(
            partial(check.record, shape),
            quoted(column),
            [sql_string(key) for key in at],
        )
    )


def extra_keys(known: Sequence[str], column: str) -> Column:
    """A violation for each key of the object in a column that is not among the known ones."""
    return F.expr(
        _ValidationSqlBuilder(strict=False).extra_keys(known, quoted(column), [])
    )


def accepts(shape: Shape, column: str, *, strict: bool = False) -> Column:
    """Whether the value in a column has the right type; false for null."""
    return F.expr(
        f"coalesce({_ValidationSqlBuilder(strict).accepts(shape, quoted(column))}, false)"
    )


def _matches(value: str, pattern: str) -> str:
    return f"{value} RLIKE " + sql_string(rf"^(?:{pattern})\z")


def _accepts_scalar(shape: Scalar, value: str, strict: bool) -> str:
    """Strict typing takes only the JSON kind itself; lax typing also takes what converts to it without loss."""
    is_number = f"ascii({value}) BETWEEN ascii('-') AND ascii('9')"
    is_boolean = f"{value} IN ('true', 'false')"
    is_decimal_string = _matches(value, f" {DECIMAL_PATTERN}")
    is_iso_string = f"{_matches(value, f' {ISO_TIMESTAMP_PATTERN}')} AND try_cast(substr({value}, 2, 10) AS date) IS NOT NULL"
    as_double = f"try_cast({value} AS double)"

    exact, *convertible = {
        STRING: [f"startswith({value}, ' ')"],
        NUMBER: [is_number, is_decimal_string, is_boolean],
        INTEGER: [
            _matches(value, r"-?\d+"),
            _matches(value, r" [+-]?\d+(?:\.0+)?"),
            f"{is_number} AND {as_double} % 1 = 0",
            is_boolean,
        ],
        BOOLEAN: [
            is_boolean,
            _matches(value, f" (?i:{'|'.join(TRUE_STRINGS + FALSE_STRINGS)})"),
            f"{is_number} AND {as_double} IN (0D, -0D, 1D)",
        ],
        TIME: [is_iso_string, is_number, is_decimal_string],
        ANY: [f"nvl2({value}, true, NULL)"],
    }[shape]
    return " OR ".join([exact] if strict else [exact, *convertible])


def _violation_struct(loc: list[str], code: str, expected: str, value: str) -> str:
    place = f"concat_ws('.', {', '.join(loc)})" if loc else "''"
    return f"named_struct('loc', {place}, 'code', {code}, 'expected', {sql_string(expected)}, 'value', {value})"


def _is_present(field: Field, parent: str) -> str:
    return f"array_contains(json_object_keys({parent}), {sql_string(tagged_key(field.key))})"


def _is_missing_allowed(field: Field, parent: str) -> str:
    """For a field without a value, whether it is null or absent in the way that it may be."""
    return (
        f"IF({_is_present(field, parent)}, {field.may_be_null}, {field.may_be_absent})"
    )


def _is_struct(shape: Shape) -> bool:
    return isinstance(shape, Object) and bool(shape.fields) and not shape.closed


def _is_collection(shape: Shape) -> bool:
    return isinstance(shape, (ListOf, MapOf)) and shape.element != ANY


def _json_schema(shape: Shape) -> str:
    """The ``from_json`` schema that opens as much of a shape as a schema can describe."""
    if _is_struct(shape):
        return _struct_schema(shape)
    if _is_collection(shape):
        return ("array<{}>" if isinstance(shape, ListOf) else "map<string, {}>").format(
            _json_schema(shape.element)
        )
    return "string"


def _struct_schema(shape: Object, *extra: str) -> str:
    declared = [
        f"{quoted(tagged_key(field.key))}: {_json_schema(field.shape)}"
        for field in shape.fields
    ]
    return f"struct<{', '.join([*declared, *extra])}>"


def _untag_key(key: str) -> str:
    return f"""replace(substr({key}, 2), '" ', '"')"""


class _ValidationSqlBuilder:
    """Writes the SQL for one check. ``value`` is the SQL of a value and ``loc`` that of each step leading to it."""

    def __init__(self, strict: bool):
        self.strict = strict
        self._variables = 0

    def _variable(self, stem: str) -> str:
        self._variables += 1
        return f"{stem}_{self._variables}"

    def accepts(self, shape: Shape, value: str) -> str:
        """Whether the value has the shape's type; null if the value is null."""
        match shape:
            case Scalar():
                return f"({_accepts_scalar(shape, value, self.strict)})"
            case ListOf():
                return f"startswith({value}, '[')"
            case OneOf():
                fits = " OR ".join(
                    self._fits(option, value) for option in shape.options
                )
                return f"IF({value} IS NULL, NULL, {fits})"
            case _:
                return f"startswith({value}, '{{')"

    def value(self, shape: Shape, value: str, loc: list[str]) -> str:
        """The violations at and below a value that may not be null."""
        misfit = _violation_struct(
            loc, f"IF({value} IS NULL, 'null', 'type')", shape.label, value
        )
        return f"IF({self.accepts(shape, value)}, {self._below(shape, value, loc) or _NO_VIOLATIONS}, array({misfit}))"

    def record(self, shape: Shape, value: str, loc: list[str]) -> str:
        """Like ``value``, with the shortcut for objects that are plainly in order."""
        if not _is_struct(shape):
            return self.value(shape, value, loc)
        row = self._variable("row")
        schema = _struct_schema(shape, "_corrupt_record: string")
        is_clean = f"{row}._corrupt_record IS NULL AND {self._is_clean(shape, row, json=value)}"
        is_cleared = let_sql(
            row, f"from_json({value}, {sql_string(schema)}, {SQL_OPTIONS})", is_clean
        )
        return f"IF({self.accepts(shape, value)} AND {is_cleared}, {_NO_VIOLATIONS}, {self.value(shape, value, loc)})"

    def elements(
        self, check: Callable[[str, list[str]], str], values: str, loc: list[str]
    ) -> str:
        element = self._variable("element")
        index = self._variable("index")
        return f"flatten(transform({values}, ({element}, {index}) -> {check(element, [*loc, f'string({index})'])}))"

    def _is_clean(self, shape: Shape, parsed: str, json: str | None = None) -> str:
        """True only if something read with ``_schema(shape)`` is not null and has no violation."""
        if _is_struct(shape):
            fields = [
                self._is_clean_field(field, parsed, json) for field in shape.fields
            ]
            return " AND ".join([f"{parsed} IS NOT NULL", *fields])
        if _is_collection(shape):
            element = self._variable("element")
            values = parsed if isinstance(shape, ListOf) else f"map_values({parsed})"
            return f"forall({values}, {element} -> {self._is_clean(shape.element, element)})"
        if isinstance(shape, Object) and shape.closed:
            return self._fits(shape, parsed)
        return self.accepts(shape, parsed)

    def _fits(self, shape: Shape, value: str) -> str:
        return f"size({self.value(shape, value, [])}) = 0"

    def _is_clean_field(self, field: Field, parent: str, json: str | None) -> str:
        child = f"{parent}.{quoted(tagged_key(field.key))}"
        if field.may_be_absent and field.may_be_null:
            return f"({child} IS NULL OR {self._is_clean(field.shape, child)})"
        if json and (field.may_be_absent or field.may_be_null):
            return f"IF({child} IS NULL, {_is_missing_allowed(field, json)}, {self._is_clean(field.shape, child)})"
        return self._is_clean(field.shape, child)

    def _below(self, shape: Shape, value: str, loc: list[str]) -> str | None:
        """The violations inside a value of the right type, or None if the shape says nothing about its inside."""
        match shape:
            case ListOf() if shape.element != ANY:
                values = f"from_json({value}, 'array<string>', {SQL_OPTIONS})"
                return self.elements(partial(self.value, shape.element), values, loc)
            case MapOf() if shape.element != ANY:
                return self._entries(shape.element, value, loc)
            case Object() if shape.fields or shape.closed:
                declared = [self._fields(shape, value, loc)] if shape.fields else []
                undeclared = (
                    [self.extra_keys(shape.keys, value, loc)] if shape.closed else []
                )
                return f"concat({', '.join(declared + undeclared)})"
        return None

    def _entries(self, shape: Shape, value: str, loc: list[str]) -> str:
        """Sorting by key and place puts the entry that counts, the last with its key, before the next key."""
        entries, entry, index = map(self._variable, ("entries", "entry", "index"))
        placed = f"named_struct('key', {entry}.key, 'place', {index}, 'value', {entry}.value)"
        ordered = f"sort_array(transform({entries_sql(value)}, ({entry}, {index}) -> {placed}))"
        found = self.value(shape, f"{entry}.value", [*loc, _untag_key(f"{entry}.key")])
        each = f"IF(get({entries}, {index} + 1).key = {entry}.key, {_NO_VIOLATIONS}, {found})"
        return let_sql(
            entries,
            ordered,
            f"flatten(transform({entries}, ({entry}, {index}) -> {each}))",
        )

    def _fields(self, shape: Object, value: str, loc: list[str]) -> str:
        row = self._variable("row")
        found = self._variable("found")
        here, deeper = [], []
        for field in shape.fields:
            child = f"{row}.{quoted(tagged_key(field.key))}"
            child_loc = [*loc, sql_string(field.key)]
            here.append(self._field(field, value, child, child_loc))
            if inside := self._below(field.shape, child, child_loc):
                deeper.append(
                    f"IF({self.accepts(field.shape, child)}, {inside}, {_NO_VIOLATIONS})"
                )
        own = f"filter(array({', '.join(here)}), {found} -> {found} IS NOT NULL)"
        parsed = f"from_json({value}, {sql_string(object_schema(shape.keys))}, {SQL_OPTIONS})"
        return let_sql(row, parsed, f"concat({', '.join([own, *deeper])})")

    def _field(self, field: Field, parent: str, value: str, loc: list[str]) -> str:
        """The violation at the field itself, or null. The parent's keys are listed only when the value is null."""
        is_present = _is_present(field, parent)
        is_broken = f"NOT {self.accepts(field.shape, value)}"
        code = "'type'"
        if not (field.may_be_absent and field.may_be_null):
            is_broken = f"NOT coalesce({self.accepts(field.shape, value)}, {_is_missing_allowed(field, parent)})"
            code = f"CASE WHEN {value} IS NOT NULL THEN 'type' WHEN {is_present} THEN 'null' ELSE 'missing' END"
        return f"CASE WHEN {is_broken} THEN {_violation_struct(loc, code, field.shape.label, value)} END"

    def extra_keys(self, known: Sequence[str], value: str, loc: list[str]) -> str:
        key = self._variable("key")
        declared = ", ".join(sql_string(tagged_key(name)) for name in known)
        extra = _violation_struct(
            [*loc, _untag_key(key)], "'extra'", "nothing", "string(NULL)"
        )
        return f"transform(array_except({keys_sql(value)}, array({declared})), {key} -> {extra})"
