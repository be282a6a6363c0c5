"""Tests that late-arriving rows for older runs are published to an existing lake and the latest run stays current."""

import json

import pytest

from millpond.commands import COMMANDS
from millpond.functions.times import utc
from tests.support.tables import assert_same_rows, rows_of

FIRST = utc(2024, 10, 7)
SECOND = utc(2024, 10, 14)
NEWEST = utc(2024, 10, 21)
ID_COLUMNS = ["line_id", "row_id", "response_id"]

# Late data brings the first run to three rows and adds the entire second run; the latest run is then republished.
ARRIVALS = [[FIRST, NEWEST, NEWEST], [FIRST, FIRST, *[SECOND] * 4], []]
VERSIONS = [(0, 1), (1, 2), (2, 3), (3, 4), (4, 2)]


@pytest.fixture
def after_late_rows(spark, new_landing, lake):
    def run_job(job_name, *tables):
        ids = iter(range(100))
        for timestamps in ARRIVALS:
            rows = [
                {"fetched_at": ts} | dict.fromkeys(ID_COLUMNS, next(ids))
                for ts in timestamps
            ]
            for table in tables:
                body = (
                    {"ChargeDevice": [{}, {"Connector": 5}]}
                    if table == "charge_registry"
                    else [{"a": 1}]
                )
                source_name = (
                    "city_charge_points"
                    if "charge_registry" in tables
                    else "smart_meters"
                )
                response = {"source_name": source_name, "body": json.dumps(body)}
                new_landing.land(**{table: [row | response for row in rows]})
            result_df = COMMANDS[job_name](spark, new_landing.path, lake.root.path)
        return result_df

    return run_job


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("table_history", "trade_exports"),
        ("table_browser_report", "fault_rows"),
        ("table_schema_overwrite", "open_feeds"),
    ],
)
def test_each_new_or_updated_run_creates_version(after_late_rows, name, table):
    assert_same_rows(
        after_late_rows(name, table).select("version", "row_count").distinct(), VERSIONS
    )


def test_file_inventory_includes_late_rows(after_late_rows):
    assert_same_rows(
        after_late_rows("table_file_inventory", "gas_flows")
        .groupBy("version")
        .sum("row_count"),
        VERSIONS,
    )


def test_time_travel_reads_late_run(after_late_rows):
    result_df = after_late_rows("table_time_travel", "gas_flows").select(
        "version", "latest_version", "fetched_at"
    )
    assert rows_of(result_df) == [(3, 4, SECOND)] * 4


def test_table_listing_shows_latest_run(after_late_rows):
    assert rows_of(after_late_rows("lake_table_listing", "open_feeds")) == [
        ("smart_meters", 4, 2, NEWEST)
    ]


def test_weekly_job_counts_all_late_records(after_late_rows):
    report_df = after_late_rows(
        "infrastructure_weekly_run", "open_feeds", "charge_registry"
    ).drop("violations")
    runs = [(FIRST, 2, 3), (SECOND, 3, 4), (NEWEST, 4, 2)]
    assert_same_rows(
        report_df,
        [
            ("city_charge_points", ts, version, count, 0, count)
            for ts, version, count in runs
        ]
        + [
            ("national_charge_points", ts, version, 2 * count, count, count)
            for ts, version, count in runs
        ],
    )
