"""Tests that very wide or deeply nested records, and normal records in the same batch, load without data loss."""

import json

import pytest

from millpond.commands import COMMANDS
from millpond.functions.times import utc
from tests.support.hostile import build_feed_registry
from tests.support.tables import assert_same_rows, rows_of

DEEPLY_NESTED_JSON = '{"k":' * 1_500 + "1.50" + "}" * 1_500
LONG_NUMBER, LONG_KEY = "7" * 1_100, "k" * 60_000
EDGE_CASE_RECORDS = [
    f'{{"plan":{DEEPLY_NESTED_JSON}}}',
    f'{{"votes":{LONG_NUMBER}}}',
    f'{{"ticket":"t","{LONG_KEY}":[true]}}',
]
WIDE_RECORD = {f"key{index:04d}": index for index in range(1_500)}


@pytest.fixture
def run(spark, new_landing, lake):
    """Return a function that lands response bodies, keyed by table, as a single source run and then runs a job."""

    def run_job(job_name, source_name=None, **bodies):
        response = {"source_name": source_name, "fetched_at": utc(2024, 10, 7)}
        for table in (
            "open_feeds",
            "trade_exports",
            "charge_registry",
            "catalogue_exports",
        ):
            rows = [
                response | {"response_id": index, "body": body}
                for index, body in enumerate(bodies.get(table, []))
            ]
            new_landing.land(**{table: rows})
        return COMMANDS[job_name](
            spark, new_landing.land(feed_registry=build_feed_registry()).path
        )

    return run_job


def build_edge_case_bodies(template="%s"):
    return [
        template % f'[{{"ticket":"plain"}},{record}]' for record in EDGE_CASE_RECORDS
    ]


def test_edge_case_bodies_are_readable(run):
    array_bodies = build_edge_case_bodies()
    page_bodies = build_edge_case_bodies('{"barriers":%s}')
    assert run(
        "unreadable_responses",
        catalogue_exports=array_bodies,
        trade_exports=page_bodies,
    ).isEmpty()


def test_edge_case_records_are_fully_flattened(run):
    leaves_df = run(
        "recursive_flatten_long", "data_roadmap", open_feeds=build_edge_case_bodies()
    )
    edge_rows = [
        ("plan" + "_k" * 1_500, "1.50"),
        ("votes", LONG_NUMBER),
        ("ticket", "t"),
        (f"{LONG_KEY}_0", "true"),
    ]
    assert_same_rows(
        leaves_df.select("path", "value"), [("ticket", "plain")] * 3 + edge_rows
    )


def test_edge_case_records_are_stored_without_truncation(run):
    tickets_df = run(
        "data_roadmap_bronze", "data_roadmap", open_feeds=build_edge_case_bodies()
    )
    edge_rows = [
        (None, None, DEEPLY_NESTED_JSON),
        (None, LONG_NUMBER, None),
        ("t", None, None),
    ]
    assert_same_rows(
        tickets_df.select("ticket", "votes", "plan"),
        [("plain", None, None)] * 3 + edge_rows,
    )


def test_edge_case_records_and_envelopes_are_validated(run):
    bodies = [
        f'{{"ChargeDevice":[{record}],{record[1:]}' for record in EDGE_CASE_RECORDS
    ]
    violations_df = run("charge_registry_violations", charge_registry=bodies).select(
        "loc", "code"
    )
    missing_paths = [
        "Scheme",
        *(f"ChargeDevice.0.{key}" for key in ("ChargeDeviceLocation", "Connector")),
    ]
    missing_paths += ["ChargeDevice.0.DeviceController", "ChargeDevice.0.DeviceOwner"]
    extra_key_violations = [
        (key, "extra") for key in ("plan", "votes", "ticket", LONG_KEY)
    ]
    assert_same_rows(
        violations_df,
        [(loc, "missing") for loc in missing_paths] * 3 + extra_key_violations,
    )


def test_json_lines_split_preserves_edge_case_records(run):
    devices_df = run(
        "json_lines_split",
        charge_registry=build_edge_case_bodies('{"ChargeDevice":%s}'),
    )
    assert sorted(row.field_count for row in devices_df.collect()) == [1] * 5 + [2]


def test_wide_flatten_creates_string_column_per_leaf_path(run):
    wide_df = run(
        "recursive_flatten_wide",
        trade_exports=[json.dumps({"barriers": [WIDE_RECORD, {"title": "t"}]})],
    )
    assert wide_df.dtypes[2:] == [(key, "string") for key in (*WIDE_RECORD, "title")]
    assert_same_rows(
        wide_df.select("key1499", "title"), [("1499", "No Data"), ("No Data", "t")]
    )


def test_schema_inference_creates_typed_column_per_key(run):
    typed_df = run(
        "smart_meters_typed",
        "smart_meters",
        open_feeds=[json.dumps([WIDE_RECORD | {"total_meters": 5}])],
    )
    assert typed_df.dtypes[2:] == [
        (key, "bigint") for key in (*WIDE_RECORD, "total_meters")
    ]
    assert rows_of(typed_df.select("key1499", "total_meters")) == [(1499, 5)]


def test_bronze_snapshot_stores_column_per_key(spark, new_landing, lake):
    response = {
        "response_id": 1,
        "source_name": "smart_meters",
        "fetched_at": utc(2024, 10, 7),
    }
    new_landing.land(
        feed_registry=build_feed_registry(),
        open_feeds=[response | {"body": json.dumps([WIDE_RECORD])}],
    )
    assert COMMANDS["smart_meters_bronze"](
        spark, new_landing.path, lake.root.path
    ).count() == len(WIDE_RECORD)
    assert lake.snapshots("smart_meters").read().columns[3:] == list(WIDE_RECORD)


def test_nesting_beyond_spark_depth_limit_is_preserved_as_json(run):
    mixed_nesting = '{"l":[' * 15 + "7" + "]}" * 15
    too_deep = '{"k":' * 152 + "1.50" + "}" * 152
    values_df = run(
        "data_roadmap_typed",
        "data_roadmap",
        open_feeds=[f"[{mixed_nesting},{too_deep}]"],
    )
    assert_same_rows(
        values_df.select("path", "bigint_value", "string_value"),
        [("/l/0" * 15, 7, None), ("/k" * 150, None, '{"k":{"k":1.50}}')],
    )
