from datetime import date, timedelta

import pytest

from millpond.functions import text, times
from millpond.functions.times import utc
from millpond.operators.frames import create_frame
from tests.support import plain
from tests.support.tables import rows_of

TIMESTAMP_STRINGS = [
    *(
        "2024-10-27",
        "2024-10-27 01:30",
        "2024-10-27T01:30Z",
        "2024-10-27T01:30:15+02:00",
        "2024-10-27T23:30-00:45",
    ),
    *(
        "2024-10-27T01:30:15.1234569",
        "2024-02-29T00:00:00+23:00",
        "2023-02-29",
        "2024-10-27T24:00",
        "2024-10-27Z",
    ),
    *(
        "2024-10-27T01:30:60",
        "2024-1-2",
        "27/10/2024 01:30",
        " 2024-10-27",
        "2024-10-27\n",
        "0000-01-01",
        "",
        None,
    ),
]
NUMBER_STRINGS = [
    "12",
    "-12",
    "+0012",
    "1.50",
    ".5",
    "5.",
    "1e3",
    " 1",
    "1\n",
    "1" * 15,
    "1" * 16,
    "NaN",
    "١٢",
    "",
    None,
]


def apply_column_function(spark, function, values, data_type="string"):
    return [
        row[0]
        for row in rows_of(
            create_frame(spark, zip(values), f"input {data_type}").select(
                function("input")
            )
        )
    ]


def test_is_one_of_matches_full_literals_ignoring_case(spark):
    expected = {
        "yEs": True,
        " A.B": True,
        " axb": False,
        "yes\n": False,
        "eyes": False,
        "": False,
        None: None,
    }
    assert apply_column_function(
        spark, lambda value: text.is_one_of(value, ["yes", " a.b"]), expected
    ) == list(expected.values())


def test_parses_iso_timestamps(spark):
    assert apply_column_function(spark, times.iso_time, TIMESTAMP_STRINGS) == list(
        map(plain.iso_time, TIMESTAMP_STRINGS)
    )


def test_written_date_ignores_utc_offset(spark):
    expected = [
        plain.iso_time(value) and date.fromisoformat(value[:10])
        for value in TIMESTAMP_STRINGS
    ]
    assert (
        apply_column_function(spark, times.written_date, TIMESTAMP_STRINGS) == expected
    )


def test_zulu_date_requires_seconds_and_z_suffix(spark):
    values = [
        "2024-10-27T23:30:00Z",
        "2024-10-27T23:30:00.5Z",
        "2024-10-27T23:30Z",
        "2024-10-27T23:30:00+00:00",
    ]
    assert apply_column_function(spark, times.zulu_date, values) == [
        date(2024, 10, 27),
        date(2024, 10, 27),
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.utc_date, lambda ts: ts.date()),
        (times.day_start, lambda ts: utc(ts.year, ts.month, ts.day)),
        (
            times.week_start,
            lambda ts: utc(ts.year, ts.month, ts.day) - timedelta(ts.weekday()),
        ),
        (times.utc_text, lambda ts: f"{ts:%Y-%m-%d %H:%M:%S}"),
        (times.stamp, lambda ts: f"{ts:%Y%m%d_%H%M%S}"),
    ],
)
def test_calendar_functions_use_utc(spark, function, expected):
    midnights = [utc(2024, 11, 4), utc(1969, 12, 29)]
    timestamps = [
        *midnights,
        *(ts - timedelta(microseconds=1) for ts in midnights),
        utc(2024, 3, 10, 2),
    ]
    assert apply_column_function(spark, function, timestamps, "timestamp") == list(
        map(expected, timestamps)
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [(text.decimal, plain.decimal), (text.whole_number, plain.whole)],
)
def test_parses_numeric_strings(spark, function, expected):
    assert apply_column_function(spark, function, NUMBER_STRINGS) == list(
        map(expected, NUMBER_STRINGS)
    )


def test_strip_trims_ascii_and_unicode_whitespace(spark):
    assert apply_column_function(
        spark, text.strip, ["\t a  b \r\n", " a", " ", None]
    ) == ["a  b", "a", "", None]
