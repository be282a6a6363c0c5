import pytest

from millpond.functions import jsonvalue as js
from millpond.operators.frames import create_frame
from millpond.validation.checks import violations
from millpond.validation.shapes import (
    ANY,
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    TIME,
    ListOf,
    MapOf,
    Object,
    OneOf,
    optional,
    required,
)


@pytest.fixture
def found(spark):
    """Return a function that validates JSON documents and lists each one's violations as ``loc:code``."""

    def validate(shape, *documents, **options):
        parsed_df = create_frame(spark, zip(documents), "json string").select(
            js.parse("json").alias("value")
        )
        rows = parsed_df.select(violations(shape, "value", **options)).collect()
        return [
            sorted(f"{violation.loc}:{violation.code}" for violation in row[0])
            for row in rows
        ]

    return validate


@pytest.mark.parametrize(
    ("declared", "if_absent", "if_null"),
    [
        (required(STRING, "a"), ["a:missing"], ["a:null"]),
        (required(STRING, "a", may_be_null=True), ["a:missing"], []),
        (optional(STRING, "a", may_be_null=False), [], ["a:null"]),
        (optional(STRING, "a"), [], []),
    ],
)
def test_missing_and_null_fields_are_validated_separately(
    found, declared, if_absent, if_null
):
    assert found(Object.of(declared), "{}", '{"a": null}', '{"a": ""}') == [
        if_absent,
        if_null,
        [],
    ]


@pytest.mark.parametrize(
    ("shape", "strictly", "only_laxly", "never"),
    [
        (STRING, ['"1"', '""'], [], ["1", "true", "[]"]),
        (NUMBER, ["1", "-1.5e3"], ['"1.50"', "true"], ['"1e3"', '" 1"', '""', "[1]"]),
        (
            INTEGER,
            ["7", "-0"],
            ["7.0", "1e2", '"7"', '"7.00"', "false"],
            ["7.5", '"7.5"', '"seven"'],
        ),
        (BOOLEAN, ["true"], ["0", "1", '"No"', '"ON"'], ["2", '""', '"maybe"']),
        (
            TIME,
            ['"2024-10-01T06:00Z"'],
            ["1700000000", '"17.5"'],
            ['"2024-02-30"', '"today"', "true"],
        ),
    ],
)
def test_strict_and_lax_type_validation(found, shape, strictly, only_laxly, never):
    documents = strictly + only_laxly + never
    for strict, accepted in ((True, strictly), (False, strictly + only_laxly)):
        assert [
            document
            for document, errors in zip(
                documents, found(shape, *documents, strict=strict)
            )
            if not errors
        ] == accepted


def test_violation_paths_include_list_indexes_and_map_keys(found):
    shape = Object.of(
        required(MapOf(Object.of(required(ListOf(STRING), "tags"))), "files")
    )
    document = '{"files": {"a": {"tags": ["x", 2, null]}, "b": null, "c": {}, "d": 5, "d": {"tags": []}}}'
    assert found(shape, document, at=["items"]) == [
        [
            "items.files.a.tags.1:type",
            "items.files.a.tags.2:null",
            "items.files.b:null",
            "items.files.c.tags:missing",
        ]
    ]


def test_large_map_with_duplicate_keys_is_fully_validated(found):
    entries = [f'"{key}": null' for key in range(40_000)] + ['"0": "fine"']
    assert len(found(MapOf(STRING), "{" + ",".join(entries) + "}")[0]) == 39_999


@pytest.mark.parametrize("wrong", ["[]", '"{}"', "5"])
def test_type_violation_skips_nested_checks(found, wrong):
    shape = Object.of(optional(Object.of(required(STRING, "b", "c")), "a"))
    assert found(shape, f'{{"a": {wrong}}}') == [["a:type"]]


def test_only_closed_objects_reject_extra_keys(found):
    shape = Object.of(optional(Object.of(optional(ANY, "known"), closed=True), "inner"))
    assert found(
        shape, '{"x": 1, "inner": {"known": 1, "Known": null, "Known": 2}}'
    ) == [["inner.Known:extra"]]


def test_one_of_mismatch_reports_single_violation(found):
    shape = Object.of(optional(OneOf((ListOf(ANY), MapOf(ListOf(Object())))), "a"))
    documents = (
        '{"a": [null, 1]}',
        '{"a": {"k": [{}]}}',
        '{"a": {"k": [1, 2], "l": 3}}',
        '{"a": "text"}',
    )
    assert found(shape, *documents) == [[], [], ["a:type"], ["a:type"]]
