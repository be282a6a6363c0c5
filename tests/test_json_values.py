import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millpond.functions import jsonvalue as js
from millpond.operators.frames import create_frame
from tests.support import plain
from tests.support.hostile import MALFORMED_BODIES, EDGE_CASE_VALUES

NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,9})(\.[0-9]{1,11})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
).map(plain.Number)
STRINGS = st.text('" \\/u02D:,[]{}1.e\n\té\U0001f30a', max_size=10)
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | STRINGS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(STRINGS, children, max_size=3),
    max_leaves=6,
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that parses each JSON document and applies a column function to it."""

    def apply(function, *documents):
        parsed_df = create_frame(spark, zip(documents), "json string").select(
            "json", js.parse("json").alias("value")
        )
        return [row[0] for row in parsed_df.select(function("value")).collect()]

    return apply


@pytest.mark.parametrize(
    ("function", "expected"),
    [(js.text, plain.text), (js.kind, plain.kind), (js.number, plain.number)],
)
def test_edge_case_values_are_parsed_losslessly(evaluate, function, expected):
    assert evaluate(function, *EDGE_CASE_VALUES) == [
        expected(plain.load(document)) for document in EDGE_CASE_VALUES
    ]


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(VALUES.filter(lambda value: value is not None), min_size=25, max_size=25)
)
def test_compact_json_round_trips(evaluate, values):
    documents = list(map(plain.compact, values))
    assert evaluate(js.to_json, *documents) == documents


def test_is_json_requires_single_complete_document(evaluate):
    documents = (
        MALFORMED_BODIES
        + EDGE_CASE_VALUES
        + ['1,"end"', '1,"end"]', "1.", "-", "tru", '"a\nb"']
    )
    expected = [plain.load(document) is not plain.MISSING for document in documents]
    assert evaluate(lambda _: js.is_json("json"), *documents) == expected


def test_only_unpaired_surrogate_is_replaced(evaluate):
    document = json.dumps({"a": "wave " + chr(0xD83C), "b": "\U0001f30a"})
    assert evaluate(js.text, document) == ['{"a":"wave ?","b":"\U0001f30a"}']


def test_json_embedded_in_string_is_not_parsed(evaluate):
    assert evaluate(lambda value: js.field(value, "a"), json.dumps('{"a": 1}')) == [
        None
    ]
    assert evaluate(js.elements, json.dumps("[1]")) == [[]]
    assert evaluate(js.members, json.dumps('{"a": 1}')) == [{}]
    assert evaluate(js.keys, json.dumps('{"a": 1}')) == [[]]


def test_duplicate_key_keeps_last_value(evaluate):
    document = '{"a": {"b": 1}, "c": 2, "a": {"b": "x"}}'
    assert evaluate(lambda value: js.text(js.field(value, "a", "b")), document) == ["x"]
    assert evaluate(js.member_texts, document) == [{"c": "2", "a": '{"b":"x"}'}]
    assert evaluate(js.keys, document) == [["a", "c"]]


def test_has_key_distinguishes_null_from_missing(evaluate):
    documents = ('{"a": null}', '{"A": 1}', '["a"]', "null")
    assert evaluate(lambda value: js.has_key(value, "a"), *documents) == [
        True,
        False,
        False,
        False,
    ]


def test_extract_element_fields_preserves_positions_of_non_objects(evaluate):
    def extract_names(value):
        return js.to_text_array(js.extract_element_fields(value, "name")["name"])

    documents = (
        '[{"name": "a"}, {"name": 1.50}]',
        '[5, {"name": "b"}, null, [{"name": "c"}]]',
        '{"name": "d"}',
    )
    assert evaluate(extract_names, *documents) == [
        ["a", "1.50"],
        [None, "b", None, None],
        [],
    ]


def test_truthiness(evaluate):
    assert not any(
        evaluate(js.is_truthy, "null", "false", "0", "0.0", '""', "[]", "{}")
    )
    assert all(evaluate(js.is_truthy, "true", "2", '"false"', '"0"', "[0]"))


def test_numbers_keep_type_and_value_without_original_formatting(evaluate):
    def describe(_):
        values = js.parse_list(js.tag("json", spelling=False))
        return F.transform(
            values, lambda value: F.struct(js.kind(value), js.number(value))
        )

    assert evaluate(describe, "[1e3, 1.50, 7]") == [
        [("float", 1000.0), ("float", 1.5), ("integer", 7.0)]
    ]


PARSER_LIMIT_CASES = {
    "deep": '{"k":[1.50,' * 750 + '"a \\" ]é\U0001f30a~",{},null' + "]}" * 750,
    "long_number": f'[{"9" * 1_100},"1"]',
    "long_key": f'{{"a":1,"{"k" * 60_000}":{{"b":[2]}},"{"é" * 60_000}":null}}',
}


@pytest.mark.parametrize("value", PARSER_LIMIT_CASES.values(), ids=PARSER_LIMIT_CASES)
def test_values_exceeding_parser_limits_are_parsed_losslessly(evaluate, value):
    spaced = value.replace(":", " : ").replace("é", "\\u00e9")
    document = f'{{"before": 1, "odd": {spaced}, "again": [{spaced}], "after": "x"}}'
    assert evaluate(js.member_texts, document) == [
        {"before": "1", "odd": value, "again": f"[{value}]", "after": "x"}
    ]
    invalid = [
        document[:-1],
        f"{document},1",
        document.replace("{},", "{,}").replace("[2]", "[2").replace("99,", "9 9"),
    ]
    assert evaluate(lambda _: js.is_json("json"), document, *invalid) == [
        True,
        False,
        False,
        False,
    ]


def test_very_long_keys_are_preserved(evaluate):
    expected = {"a": "1", "k" * 60_000: '{"b":[2]}', "é" * 60_000: None}
    assert evaluate(js.member_texts, PARSER_LIMIT_CASES["long_key"]) == [expected]
    assert evaluate(js.keys, PARSER_LIMIT_CASES["long_key"]) == [list(expected)]
