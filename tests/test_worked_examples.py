"""Test jobs against hand-calculated results for a small landing zone."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from millpond.commands import COMMANDS
from millpond.functions.times import utc
from millpond.sources.landing import SCHEMAS
from tests.support.files import build_workbook
from tests.support.tables import Landing, assert_same_rows, rows_of

FRIDAY = utc(2024, 10, 18, 6)
SUNDAY = utc(2024, 10, 20, 6)
MONDAY = utc(2024, 10, 21, 6)
LATER = utc(2024, 10, 28, 6)


def table(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def make_device(device_id, postcode, status, connector_count):
    location = {"ChargeDeviceLocation": {"Address": {"PostCode": postcode}}}
    return {
        "ChargeDeviceId": device_id,
        "ChargeDeviceStatus": status,
        "Connector": [{}] * connector_count,
    } | location


DEVICES = [
    make_device("a", "N9 9ZZ", "Planned", 5),
    make_device("a", " n1 1ab ", "In service", 2),
    make_device("b", "N2 2CD", "", 1),
]
PROJECTS = [
    ["Ref ID", "Technology", "Capacity (MW)"],
    [1, "Sun", 9],
    [1, " Wind ", 2.5],
    [2, "WIND", "?"],
    [None, "x"],
]
TICKETS = '[{"labels": "x", "plan": {"a/b": 1, "done": true}}, {"labels": ["y", 2], "plan": {"a/b": 2.5}, "n": 3}, 4]'

TABLES = dict.fromkeys(SCHEMAS, []) | {
    "gas_flows": table(
        "line_id fetched_at flow_id direction_key period_from value_json last_update_date_time",
        (1, SUNDAY, "a", "entry", "2024-10-17", "10", "2024-10-19T12:00+02:00"),
        (2, SUNDAY, "b", "exit", "2024-10-17", '"4"', None),
        (2, SUNDAY, "b", "exit", "2024-10-17", '"4"', None),
        (3, LATER, "a", "entry", "2024-10-17", "12", "2024-10-19T11:00Z"),
        (4, LATER, "c", "entry", "2024-10-21", "0", None),
        (5, LATER, None, "entry", "2024-10-29", "1.5", None),
        **{"indicator_name": "Physical Flow", "period_type": "day", "data_set": "1"},
        **{"operator_key": "O", "point_key": "P"},
    ),
    "gas_watchlist": table("point_direction", ["OPentry"], ["OPentry"]),
    "fault_rows": table(
        "row_id fetched_at incidentreference nocustomeraffected postcodesaffected creationdatetime restoreddatetime",
        (1, FRIDAY, "x", "30", "n1 1; N2 2", "2024-10-17 23:00", None),
        (
            2,
            utc(2024, 10, 19),
            "x",
            "unknown",
            "N1 1;",
            "2024-10-17 23:00",
            "2024-10-18 01:00",
        ),
        (3, SUNDAY, None, "9", "N1 1", None, None),
        (4, MONDAY, "y", "5", "N2 2;N1 1", "2024-10-18 00:30", "2024-10-18 02:00"),
        primaryname="Mill",
    ),
    "charge_registry": table(
        "response_id fetched_at body",
        (1, SUNDAY, json.dumps({"ChargeDevice": DEVICES})),
        (2, MONDAY, "<html>"),
    ),
    "trade_exports": table(
        "response_id fetched_at", (1, MONDAY), (2, SUNDAY), (3, MONDAY)
    ),
    "open_feeds": table(
        "response_id source_name fetched_at body",
        (1, "feed", SUNDAY, "[1]"),
        (2, "feed", MONDAY, "[1, 2]"),
        (3, "feed", SUNDAY, "[3, 4]"),
        (4, "data_roadmap", LATER, TICKETS),
    ),
    "gas_responses": table(
        "response_id fetched_at body",
        (9, SUNDAY, '{"operationalData": [{"id": 7, "value": 1.50, "ID": "x"}, null]}'),
        (2, MONDAY, '{"operationalData": [{"id": "a", "value": "7"}]}'),
    ),
    "landed_files": table(
        "file_id source_name file_name content",
        (
            1,
            "meter_extracts",
            "m.csv",
            b"total_meters,smart_meters,area_code\n10,4,A\n7.0",
        ),
        (2, "renewable_planning", "r.xlsx", build_workbook({"REPD": PROJECTS})),
        fetched_at=MONDAY,
    ),
    "feed_registry": table(
        "source_name cadence",
        ("gas_flows", "weekly"),
        ("meter_extracts", "monthly"),
        ("idle", None),
    ),
}

NEW_TARGET_WRITE_RESULTS = [
    (mode, False, "written", 0, 1)
    for mode in ("append", "overwrite", "ignore", "error")
]

# Job name -> (filter condition, columns to select, expected rows).
EXAMPLES = {
    "gas_upsert": (
        "true",
        "flow_id line_id value_json updated_at first_fetched_at",
        [
            ("a", 3, "12", utc(2024, 10, 19, 11), SUNDAY),
            ("b", 2, '"4"', None, SUNDAY),
            ("c", 4, "0", None, LATER),
        ],
    ),
    "gas_daily_balance": (
        "true",
        "gas_day entry_amount exit_amount net_amount series_count without_amount",
        [(date(2024, 10, 17), 12, 4, 8, 2, 0), (date(2024, 10, 21), 0, 0, 0, 1, 0)]
        + [(date(2024, 10, 29), 0, 0, 0, 1, 1)],
    ),
    "gas_missing_days": (
        "true",
        "*",
        [("O", "P", "entry", date(2024, 10, 18), date(2024, 10, 20), 3)],
    ),
    "gas_request_filter": (
        "true",
        "fetched_at outcome row_count",
        [(SUNDAY, "requested", 1), (SUNDAY, "not_watched", 2)]
        + [(LATER, outcome, 1) for outcome in ("too_old", "requested", "future")],
    ),
    "gas_value_kinds": (
        "true",
        "kind allowed row_count with_amount first_line_id",
        [
            ("integer", True, 1, 1, 1),
            ("string", True, 1, 1, 2),
            ("integer", True, 2, 2, 3),
            ("float", False, 1, 0, 5),
        ],
    ),
    "stream_gas_revisions": (
        "true",
        "flow_id value_json",
        [("a", "10"), ("a", "12"), ("b", '"4"'), ("c", "0")],
    ),
    "null_column_repair": (
        "column_name IN ('flow_id', 'unit')",
        "column_name nulls_before nulls_after repaired",
        [
            ("flow_id", 0, 0, False),
            ("flow_id", 1, 1, False),
            ("unit", 3, 0, True),
            ("unit", 3, 0, True),
        ],
    ),
    "parquet_snapshot_latest": (
        "true",
        "request line_id",
        [
            ("as_of", 1),
            ("as_of", 2),
            ("as_of", 2),
            ("latest", 3),
            ("latest", 4),
            ("latest", 5),
        ],
    ),
    "partitioned_batch_write": (
        "true",
        "batch_id process_timestamp",
        [(0, utc(2024, 11, 5)), (1, utc(2024, 11, 6))] * 3,
    ),
    "fixed_size_batches": ("true", "*", [(1, 6, 1, 5)]),
    "table_preview": (
        "true",
        "row_no line_id",
        [(1, 3), (2, 4), (3, 5), (4, 1), (5, 2), (6, 2)],
    ),
    "table_time_travel": (
        "true",
        "version latest_version line_id",
        [(0, 1, 1), (0, 1, 2), (0, 1, 2)],
    ),
    "single_partition_read": ("true", "row_id batch_id", [(4, 3)]),
    "table_write_modes": (
        "true",
        "mode existed outcome version row_count",
        [
            ("append", True, "written", 1, 4),
            ("overwrite", True, "written", 1, 1),
            *NEW_TARGET_WRITE_RESULTS,
        ]
        + [("ignore", True, "skipped", 0, 3), ("error", True, "refused", 0, 3)],
    ),
    "table_browser_report": (
        "ordinal = 3",
        "version column_name non_null missing is_latest",
        [(0, "incidentreference", 2, 1, False), (1, "incidentreference", 1, 0, True)],
    ),
    "missing_values_profile": (
        "missing_share < 0.3",
        "column_name missing row_count",
        [("flow_id", 1, 6), ("incidentreference", 1, 4), ("creationdatetime", 1, 4)],
    ),
    "fault_postcode_impact": (
        "true",
        "*",
        [("N1 1", 2, 0, 17.5), ("N2 2", 2, 0, 17.5)],
    ),
    "stream_fault_state": (
        "true",
        "incidentreference first_seen sightings peak_customers outage_seconds",
        [("x", FRIDAY, 2, 30, 7_200), ("y", MONDAY, 1, 5, 5_400)],
    ),
    "table_history": (
        "true",
        "timestamp version row_count",
        [("2024-10-21 06:00:00", 1, 2), ("2024-10-20 06:00:00", 0, 1)],
    ),
    "lake_table_listing": (
        "true",
        "*",
        [("feed", 1, 1, MONDAY), ("data_roadmap", 0, 1, LATER)],
    ),
    "source_freshness": (
        "true",
        "source_name last_fetched_at days_landed overdue",
        [
            ("gas_flows", LATER, 2, True),
            ("meter_extracts", MONDAY, 1, False),
            ("idle", None, 0, False),
        ],
    ),
    "fault_customer_minutes": (
        "true",
        "*",
        [
            ("Mill", date(2024, 10, 17), 1, 1_800.0, 30),
            ("Mill", date(2024, 10, 18), 2, 2_250.0, 35),
        ],
    ),
    "charger_outage_exposure": (
        "true",
        "*",
        [("x", None, 0, 0, 0), ("y", SUNDAY, 2, 1, 3)],
    ),
    "planning_capacity_by_status": (
        "true",
        "*",
        [("renewable_planning", "wind", "", 2, 1, 2.5)],
    ),
    "late_arrival_catch_up": (
        "source_name = 'feed'",
        "version load_no fetched_at reason row_count",
        [
            (0, 1, SUNDAY, "new", 1),
            (1, 1, MONDAY, "new", 2),
            (2, 2, SUNDAY, "grown", 3),
            (3, 2, MONDAY, "restored", 2),
        ],
    ),
    "gas_response_landing": (
        "true",
        "line_id flow_id value_json violations",
        [(1, "a", '"7"', 0), (2, "7", "1.50", 2), (3, None, None, 1)],
    ),
    "meter_extracts_job": (
        "true",
        "record_no area_code other_meters violations",
        [(1, "A", 6, 2), (2, None, None, 4)],
    ),
    "data_roadmap_typed": (
        "true",
        "pos path data_type",
        [
            (0, "/labels/0", "string"),
            (0, "/plan/a~1b", "double"),
            (0, "/plan/done", "boolean"),
            (1, "/n", "bigint"),
        ]
        + [
            (1, "/labels/0", "string"),
            (1, "/labels/1", "string"),
            (1, "/plan/a~1b", "double"),
        ],
    ),
}


@pytest.fixture(scope="module")
def found_rows(spark, tmp_path_factory):
    landing = Landing(tmp_path_factory.mktemp("worked")).land(**TABLES)

    def run_job(name):
        condition, columns, _ = EXAMPLES[name]
        return rows_of(
            COMMANDS[name](spark, landing.path)
            .filter(condition)
            .select(*columns.split())
        )

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_job, name) for name in EXAMPLES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(found_rows, name):
    assert_same_rows(found_rows[name].result(), EXAMPLES[name][2])


def test_typed_roadmap_is_stored_with_arrays_and_structs(spark, new_landing, lake):
    COMMANDS["data_roadmap_typed"](
        spark, new_landing.land(**TABLES).path, lake.root.path
    )
    assert lake.snapshots("data_roadmap.typed").read().dtypes[3:] == [
        ("labels", "array<string>"),
        ("n", "bigint"),
        ("plan", "struct<a/b:double,done:boolean>"),
    ]
