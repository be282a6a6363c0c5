"""Parse valid JSON that exceeds the limits of Spark's parser.

The parser rejects more than 1,000 nesting levels, 1,000 digits in a number or 50,000 characters in a key, and not all
of these limits are configurable. A rejected tagged document is therefore rewritten within the JVM and parsed again.
The rewrites use untagged strings, which never occur in a tagged document, so they are fully reversible::

    any number          12                   "12"
    a long key          " key":1             "^":" key","=":1
    a deep subtree      [{" a":[true]}]      ["~[{~"," a","~:[true]}]~"]

A *folded* subtree is a flat array of its strings and the text between them. Documents within the limits are never
rewritten. The expressions are built as SQL strings over a named value, because every JSON query plan includes them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName, let_sql, sql_string

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "maxStringLen": str(2**31 - 1),
}

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
)

_NEXT_BRACKET_PATTERN = (
    rf'(?s)\G(?:(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]|.++)'
)
_NEXT_LONG_KEY_PATTERN = rf'\G((?:[^"]++|"(?:[^"\\]|\\.){{0,10000}}+"|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})'
_REWRITTEN_TOKEN_PATTERN = (
    rf'"({_NUMBER_PATTERN})"|[\[,]"~([^"~]*+)~"[,\]]|"\^":({_STRING_PATTERN}),"="'
)
_FOLD_DEPTH = 500
# A document shorter than this cannot reach any parser limit.
_MIN_PARSER_LIMIT = 990


def _build_options_sql(**overrides: str) -> str:
    return f"map({', '.join(sql_string(part) for option in (PARSER_OPTIONS | overrides).items() for part in option)})"


SQL_OPTIONS = _build_options_sql()


def parse_value_sql(document: str) -> str:
    """Build SQL that parses a tagged document, yielding null unless it is exactly one complete JSON value."""
    rewritten = _rewrite_long_keys_sql(
        _quote_numbers_sql(_fold_deep_subtrees_sql(document))
    )
    return f"get(coalesce({_parse_as_array_sql(document)}, IF({_is_valid_unbounded_sql(document)}, {_parse_as_array_sql(rewritten)}, NULL)), 0)"


def is_json_sql(document: str) -> str:
    return f"{_parse_as_array_sql(document)} IS NOT NULL OR {_is_valid_unbounded_sql(document)}"


def entries_sql(value: str) -> str:
    """Build SQL for the tagged ``key`` and the ``value`` of each object member, preserving order and duplicates."""
    key = "IF(member.key = '=', members[place - 1].value, member.key)"
    entries = f"transform(members, (member, place) -> named_struct('key', {key}, 'value', member.value))"
    members = f"map_entries(from_json({value}, 'map<string, string>', {SQL_OPTIONS}))"
    with_long_keys = f"filter({entries}, member -> member.key != '^')"
    return let_sql(
        "members",
        members,
        f"IF(array_contains(members.key, '^'), {with_long_keys}, members)",
    )


def keys_sql(value: str) -> str:
    """Build SQL that returns the tagged keys of an object."""
    restored_keys = f"IF(array_contains(names, '^'), {entries_sql(value)}.key, names)"
    return let_sql("names", f"json_object_keys({value})", restored_keys)


def is_folded(value: ColumnOrName) -> Column:
    return F.startswith(value, F.lit('["~'))


def undo_rewrites(nested_json: Column) -> Column:
    """Return the compact tagged JSON of an array or object with all rewrites undone."""
    return F.regexp_replace(nested_json, _REWRITTEN_TOKEN_PATTERN, "$1$2$3")


def _regexp_replace_sql(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {sql_string(pattern)}, {sql_string(replacement)})"


def _quote_numbers_sql(document: str) -> str:
    return _regexp_replace_sql(document, NEXT_NUMBER_PATTERN, '$1"$2"')


def _rewrite_long_keys_sql(document: str) -> str:
    return _regexp_replace_sql(document, _NEXT_LONG_KEY_PATTERN, '$1"^":$2,"="')


def _parse_as_array_sql(document: str) -> str:
    """Build SQL for an array starting with the document's value; null if it is malformed or exceeds parser limits.

    ``from_json`` ignores content after the first value. A tagged document cannot contain the untagged sentinel "end",
    so finding it right after the first value proves that the document was one complete value.
    """
    with_sentinel = (
        f"""from_json('[' || {document} || ',"end"]', 'array<string>', {SQL_OPTIONS})"""
    )
    return let_sql("pair", with_sentinel, "IF(get(pair, 1) = 'end', pair, NULL)")


def _is_valid_unbounded_sql(document: str) -> str:
    """Build SQL that validates a document long enough to exceed parser limits.

    The parser can skip values of any depth. Text that is valid both as an array element and as an object member's
    value is a single JSON value.
    """
    template = sql_string('{"element":[%1$s],"member":%1$s,"end":true}')
    wrapped = f"format_string({template}, {_rewrite_long_keys_sql(_quote_numbers_sql(document))})"
    parsed = f"from_json({wrapped}, 'end boolean', {_build_options_sql(maxNestingDepth=str(2**31 - 1))})"
    return f"(octet_length({document}) >= {_MIN_PARSER_LIMIT} AND {parsed}.end) IS TRUE"


def _fold_deep_subtrees_sql(document: str) -> str:
    """Build SQL that flattens deeply nested subtrees into string arrays.

    The document is split wherever nesting crosses ``_FOLD_DEPTH`` in either direction, so every second segment is
    a subtree.
    """
    depth_delta = "CASE WHEN right(run, 1) IN ('[', '{') THEN 1 WHEN right(run, 1) IN (']', '}') THEN -1 ELSE 0 END"
    chunks = f"regexp_extract_all({document}, {sql_string(_NEXT_BRACKET_PATTERN)}, 0)"
    chunk_deltas = f"transform({chunks}, run -> named_struct('step', {depth_delta}, 'size', octet_length(run)))"
    crosses_fold_depth = f"move.step != 0 AND greatest(walk.level, walk.level + move.step) = {_FOLD_DEPTH}"
    split_offset = "walk.size + move.size - IF(move.step > 0, 1, 0)"
    split_offsets = f"""aggregate(
        {chunk_deltas},
        named_struct('level', 0, 'size', 0, 'cuts', array(0)),
        (walk, move) -> named_struct(
            'level', walk.level + move.step,
            'size', walk.size + move.size,
            'cuts', IF({crosses_fold_depth}, concat(walk.cuts, array({split_offset})), walk.cuts)),
        walk -> concat(walk.cuts, array(walk.size)))"""

    segment = (
        f"string(substr(binary({document}), cuts[number] + 1, cut - cuts[number]))"
    )
    flattened = _regexp_replace_sql(
        _regexp_replace_sql(segment, rf"({_STRING_PATTERN})|\s++", "$1"),
        _STRING_PATTERN,
        '~",$0,"~',
    )
    rewritten_segment = (
        f"""IF(number % 2 = 0, {segment}, '["~' || {flattened} || '~"]')"""
    )
    return let_sql(
        "cuts",
        split_offsets,
        f"array_join(transform(slice(cuts, 2, size(cuts)), (cut, number) -> {rewritten_segment}), '')",
    )
