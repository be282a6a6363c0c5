"""Lossless, type-aware access to untrusted JSON using built-in Column expressions.

Source feeds can contain numbers where strings are expected, or arrays instead of objects, and validation must
detect these mismatches. Spark's readers lose information: ``from_json`` parses ``12`` and ``"12"`` to the same
string, and VARIANT sorts keys and reformats numbers. To avoid this, a document is *tagged* before parsing by
inserting a space after every double quote. Tagged JSON is valid if and only if the original is, but every string
now starts with a space. When ``from_json`` reads any part of it as a string, the first character identifies the type::

    source    "12"     12     true     {"a": [1]}      null or absent
    value     ' 12'   '12'   'true'   '{" a":[1]}'     NULL

This module calls such a string a *value*. ``parse`` and ``parse_list`` produce values; ``field``, ``unpack``,
``elements`` and ``members`` extract child values; ``text``, ``number``, ``kind`` and ``to_json`` convert a value
to a regular column. Missing keys and type mismatches return null or an empty collection instead of raising.
Documents that exceed Spark's parser limits are read in the rewritten form produced by ``jsonlimits``.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions import jsonlimits
from millpond.functions.arrays import map_from_entries_keep_last
from millpond.functions.columns import (
    ColumnOrName,
    apply_sql,
    as_column,
    let,
    quoted,
    sql_string,
)
from millpond.functions.jsonlimits import PARSER_OPTIONS
from millpond.functions.text import decimal

# The parser converts floats to doubles, which preserves 51.25 but reformats 1.50, 1e3 and 0.0001. If a document
# contains such a number, its numbers are quoted. These quotes are not tagged, so the values still read as numbers.
_ROUND_TRIP_NUMBER_PATTERN = r"0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}\.(?:0|\d{0,7}[1-9])"
_LOSSY_NUMBER_PATTERN = rf"[:,\[]\s*+(?=[-\d])(?!(?:{_ROUND_TRIP_NUMBER_PATTERN})[\s,\]}}])[-+.\deE]++\s*+[,\]}}]"

# A Unicode-escaped quote would not be tagged, so it is first rewritten as a backslash-escaped quote.
_UNICODE_ESCAPED_QUOTE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\u0022"
_NON_SURROGATE_ESCAPE_PATTERN = r'(\\)\\|"|\\(?!uD)'


def tag(json_text: ColumnOrName, spelling: bool = True) -> Column:
    """Convert JSON text to the tagged form expected by ``parse_list`` and ``parse_tagged``.

    ``spelling`` preserves the original formatting of numbers, using a scan that costs as much as the parse.
    Without it, numbers still keep their type and magnitude, which is enough for validation and arithmetic.
    """

    def tag_strings(source: Column) -> Column:
        has_unicode_quotes = F.contains(source, F.lit("u0022"))
        source = F.when(
            has_unicode_quotes,
            F.regexp_replace(source, _UNICODE_ESCAPED_QUOTE_PATTERN, r'$1\\"'),
        ).otherwise(source)
        return F.replace(source, F.lit('"'), F.lit('" '))

    def quote_numbers(source: Column) -> Column:
        needs_quoting = F.rlike(source, F.lit(r"^\s*+[-\d]")) | F.rlike(
            source, F.lit(_LOSSY_NUMBER_PATTERN)
        )
        return F.when(
            needs_quoting,
            F.regexp_replace(source, jsonlimits.NEXT_NUMBER_PATTERN, '$1"$2"'),
        ).otherwise(source)

    tagged = let(json_text, tag_strings)
    return let(tagged, quote_numbers) if spelling else tagged


def tagged_key(key: str) -> str:
    """Return an object key as it appears in tagged JSON."""
    return " " + key.replace('"', '" ')


def object_schema(keys: Iterable[str]) -> str:
    """Build the ``from_json`` schema that reads the given keys of a tagged object as values."""
    return _struct_type(map(tagged_key, keys))


def _struct_type(names: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"{quoted(name)}: string" for name in names) + ">"


def _parse_wrapped(
    prefix: str, document: ColumnOrName, suffix: str, schema: str
) -> Column:
    """Parse a document inside a wrapper whose suffix contains an untagged ``"end"`` sentinel.

    ``from_json`` ignores anything after the first value. A tagged document cannot contain the untagged sentinel,
    so finding it directly after the first value proves that the document was a single complete value.
    """
    return F.from_json(
        F.concat(F.lit(prefix), document, F.lit(suffix)), schema, PARSER_OPTIONS
    )


def parse_tagged(document: ColumnOrName) -> Column:
    """Parse a tagged document into a value; return null unless it is a single complete JSON document."""
    return apply_sql(document, "document", jsonlimits.parse_value_sql("document"))


def top_level_object(document: ColumnOrName) -> Column:
    """Prepare a tagged document that is known to be an object for field and key access, without copying it."""
    is_within_limits = F.isnotnull(F.json_object_keys(document))
    return F.when(is_within_limits, F.ltrim(document, F.lit(" \t\r\n"))).otherwise(
        parse_tagged(document)
    )


def parse(json_text: ColumnOrName) -> Column:
    """Parse JSON text into a value; return null unless it is a single complete JSON document."""
    return parse_tagged(tag(json_text))


def is_json(json_text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON value, including ``null``."""
    return apply_sql(
        tag(json_text, spelling=False), "document", jsonlimits.is_json_sql("document")
    )


def parse_list(document: ColumnOrName, key: str | None = None) -> Column:
    """Parse the elements of the array under a top-level key, or at the document root, in a single pass.

    Return null unless the tagged input is a single complete JSON document with an array at that location.
    """

    def parse_with_fallback(document: Column) -> Column:
        # The single pass fails if parser limits are exceeded or a duplicate key has an earlier non-array value.
        value = (
            parse_tagged(document)
            if key is None
            else field(parse_tagged(document), key)
        )
        return F.coalesce(
            _parse_list_single_pass(document, key), let(value, _parse_list_or_null)
        )

    return let(document, parse_with_fallback)


def parse_field(document: ColumnOrName, key: str) -> Column:
    """Parse a top-level field in a single pass; return null unless the tagged input is one complete JSON document."""

    def parse_with_fallback(document: Column) -> Column:
        return F.coalesce(
            _parse_member_single_pass(document, key, "string"),
            field(parse_tagged(document), key),
        )

    return let(document, parse_with_fallback)


def _parse_list_single_pass(document: Column, key: str | None) -> Column:
    if key is None:
        arrays = _parse_wrapped("[", document, ',["end"]]', "array<array<string>>")
        return let(
            arrays,
            lambda arrays: F.when(
                F.get(F.get(arrays, 1), 0) == "end", F.get(arrays, 0)
            ),
        )
    return _parse_member_single_pass(document, key, "array<string>")


def _parse_member_single_pass(document: Column, key: str, data_type: str) -> Column:
    name = tagged_key(key)
    schema = f"pages array<struct<{quoted(name)}: {data_type}, end: boolean>>, _corrupt_record string"

    def extract_if_valid(parsed: Column) -> Column:
        is_complete = (
            parsed["_corrupt_record"].isNull() & F.get(parsed["pages"], 1)["end"]
        )
        return F.when(is_complete, F.get(parsed["pages"], 0)[name])

    return let(
        _parse_wrapped('{"pages":[', document, ',{"end":true}]}', schema),
        extract_if_valid,
    )


def is_string(value: ColumnOrName) -> Column:
    return F.startswith(value, F.lit(" "))


def is_object(value: ColumnOrName) -> Column:
    return F.startswith(value, F.lit("{"))


def is_list(value: ColumnOrName) -> Column:
    return F.startswith(value, F.lit("["))


def _parse_object_or_null(value: Column, schema: str) -> Column:
    return F.from_json(F.when(is_object(value), value), schema, PARSER_OPTIONS)


def _apply_sql_if_object(
    value: ColumnOrName, build_sql: Callable[[str], str]
) -> Column:
    return apply_sql(
        value, "object", f"IF(startswith(object, '{{'), {build_sql('object')}, NULL)"
    )


def _parse_list_or_null(value: Column) -> Column:
    return F.from_json(F.when(is_list(value), value), "array<string>", PARSER_OPTIONS)


def field(value: ColumnOrName, key: str, *nested_keys: str) -> Column:
    """Extract the value at a key or a path of nested keys."""
    child = let(
        value,
        lambda value: _parse_object_or_null(value, object_schema([key]))[
            tagged_key(key)
        ],
    )
    return field(child, *nested_keys) if nested_keys else child


def fields(value: ColumnOrName, /, *keys: str, **aliases: str) -> Column:
    """Extract multiple keys into a struct of values in one pass. Use ``name="key"`` to alias a field."""
    keys_by_name = {key: key for key in keys} | aliases
    return let(
        value,
        lambda value: _parse_object_or_null(
            value, object_schema(keys_by_name.values())
        ).cast(_struct_type(keys_by_name)),
    )


def extract_element_fields(value: ColumnOrName, *keys: str) -> Column:
    """Extract ``fields`` from each array element. An array containing only objects is parsed in one pass."""

    def parse_with_fallback(value: Column) -> Column:
        single_pass = F.from_json(
            F.when(is_list(value), value),
            f"array<{object_schema(keys)}>",
            PARSER_OPTIONS,
        )
        per_element = F.transform(
            elements(value),
            lambda element: _parse_object_or_null(element, object_schema(keys)),
        )
        return F.coalesce(single_pass, per_element).cast(f"array<{_struct_type(keys)}>")

    return let(value, parse_with_fallback)


def unpack(value: ColumnOrName, /, *keys: str, **aliases: str) -> Column:
    """Expand ``fields`` into one column per key in a ``select``. Downstream filters do not repeat the parse."""
    return F.inline(F.array(fields(value, *keys, **aliases)))


def has_key(value: ColumnOrName, key: str) -> Column:
    """Check whether an object contains the key, distinguishing an explicit null from a missing field."""

    def contains_key(value: Column) -> Column:
        return F.array_contains(
            F.json_object_keys(F.when(is_object(value), value)), tagged_key(key)
        )

    return F.coalesce(let(value, contains_key), F.lit(False))


def keys(value: ColumnOrName, other_than: Iterable[str] = ()) -> Column:
    """Return an object's distinct keys, excluding ``other_than``. Non-objects return an empty array."""
    tagged_keys = _apply_sql_if_object(value, jsonlimits.keys_sql)
    excluded = F.expr(
        f"array({', '.join(sql_string(tagged_key(key)) for key in other_than)})"
    )
    return F.transform(
        F.array_except(F.coalesce(tagged_keys, F.array()), excluded),
        _untag_string_value,
    )


def elements(value: ColumnOrName) -> Column:
    """Return the values in a JSON array, or an empty array for any other type."""
    return F.coalesce(let(value, _parse_list_or_null), F.array())


def members(value: ColumnOrName) -> Column:
    """Convert an object to a map, keeping the last value for duplicate keys. Non-objects return an empty map."""
    tagged_map = map_from_entries_keep_last(
        _apply_sql_if_object(value, jsonlimits.entries_sql)
    )
    return F.coalesce(
        F.transform_keys(tagged_map, lambda key, _: _untag_string_value(key)),
        F.create_map(),
    )


def _untag(tagged: Column) -> Column:
    return F.replace(tagged, F.lit('" '), F.lit('"'))


def _untag_string_value(string: Column) -> Column:
    return _untag(F.substr(string, F.lit(2)))


def _to_compact_json(nested: Column) -> Column:
    """Serialize an array or object as compact JSON."""
    untagged = _untag(jsonlimits.undo_rewrites(nested))
    # The parser writes emoji as escaped surrogate pairs. Escaping everything else again and parsing the text
    # as a single JSON string decodes only those pairs.
    escaped = F.regexp_replace(untagged, _NON_SURROGATE_ESCAPE_PATTERN, r"\\$1$0")
    decoded = F.from_json(
        F.format_string('["%s"]', escaped), "array<string>", PARSER_OPTIONS
    )[0]
    return F.when(F.contains(nested, F.lit(r"\uD")), decoded).otherwise(untagged)


def _to_text(value: Column) -> Column:
    is_nested = is_object(value) | is_list(value)
    return (
        F.when(is_string(value), _untag_string_value(value))
        .when(is_nested, _to_compact_json(value))
        .otherwise(value)
    )


def text(value: ColumnOrName) -> Column:
    """Convert a value to text: strings unquoted, numbers and booleans verbatim, arrays and objects as compact JSON."""
    return let(value, _to_text)


def to_text_array(values: ColumnOrName) -> Column:
    """Apply ``text`` to each value in an array."""
    return F.transform(values, _to_text)


def text_columns(*names: str, default: str | None = None) -> Column:
    """Apply ``text`` to the named columns in a ``select``, keeping their names and filling nulls with ``default``.

    The conversion appears in the query plan once rather than once per column, which matters for wide records.
    """
    converted = to_text_array(F.expr(f"array({', '.join(map(quoted, names))})"))
    if default is not None:
        converted = F.transform(converted, lambda x: F.coalesce(x, F.lit(default)))
    fields_sql = ", ".join(
        f"converted[{index}] AS {quoted(name)}" for index, name in enumerate(names)
    )
    return F.inline(
        F.call_function(
            "transform",
            F.array(converted),
            F.expr(f"converted -> struct({fields_sql})"),
        )
    )


def member_texts(value: ColumnOrName) -> Column:
    """Convert an object to a map, applying ``text`` to each value."""
    return F.transform_values(members(value), lambda _, member: _to_text(member))


def to_json(value: ColumnOrName) -> Column:
    """Serialize a value as compact JSON, with strings quoted. This is the inverse of ``parse``."""
    return let(
        value,
        lambda value: F.when(
            is_string(value), to_json_string(_untag_string_value(value))
        ).otherwise(_to_compact_json(value)),
    )


def reparse_if_folded(value: ColumnOrName) -> Column:
    """Reparse a value if ``jsonlimits`` folded it, leaving its content unchanged.

    Code that traverses hundreds of nesting levels must call this on each value before accessing its children.
    """
    return F.when(
        jsonlimits.is_folded(value), parse(_to_compact_json(as_column(value)))
    ).otherwise(as_column(value))


def to_json_string(content: ColumnOrName) -> Column:
    """Encode text as a quoted, escaped JSON string."""
    return F.btrim(F.to_json(F.array(content)), F.lit("[]"))


def kind(value: ColumnOrName) -> Column:
    """Return the JSON type: null, boolean, integer, float (has a fraction or exponent), string, array or object."""

    def classify(value: Column) -> Column:
        return (
            F.when(is_string(value), "string")
            .when(F.isnull(value), "null")
            .when(is_object(value), "object")
            .when(is_list(value), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(F.rlike(value, F.lit("[.eE]")), "float")
            .otherwise("integer")
        )

    return let(value, classify)


def number(value: ColumnOrName) -> Column:
    """Cast a JSON number to a double; return null for any other value."""
    return let(value, lambda value: F.when(~is_string(value), value.try_cast("double")))


def parse_number_lenient(value: ColumnOrName) -> Column:
    """Parse a JSON number or a decimal string as a double."""

    def to_double(value: Column) -> Column:
        return F.when(is_string(value), decimal(_untag_string_value(value))).otherwise(
            value.try_cast("double")
        )

    return let(value, to_double)


def parse_integer(value: ColumnOrName) -> Column:
    """Parse a JSON integer as a bigint; return null for any other value."""
    return F.regexp_extract(value, r"^-?\d+\z", 0).try_cast("bigint")


def is_empty(value: ColumnOrName) -> Column:
    """Check whether the value is an empty string, array or object."""
    return F.array_contains(F.lit([" ", "[]", "{}"]), F.coalesce(value, F.lit("null")))


def is_truthy(value: ColumnOrName) -> Column:
    """Return false for null, false, zero and empty values, and true otherwise, even for the string ``"false"``."""

    def check_truthy(value: Column) -> Column:
        return ~(
            F.isnull(value)
            | (value == "false")
            | is_empty(value)
            | number(value).eqNullSafe(0)
        )

    return let(value, check_truthy)
