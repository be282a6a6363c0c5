"""Expected output schemas that are derived from the data or from a rule, and so are not listed in ``columns.txt``."""

from itertools import count

from tests.expected import plans
from tests.expected.datasets import CONNECTOR_FIELDS, DEVICE_COLUMNS
from tests.expected.reports import group_values_by_field
from tests.support.plain import get_latest_responses, responses

RECORD_ID = [("response_id", "bigint"), ("pos", "int")]


def _deduplicate_column_names(found):
    """Prepend the record ID columns and add a numeric suffix to empty or duplicate names (case-insensitive)."""
    seen_names, columns = {""}, []
    for key, data_type in RECORD_ID + found:
        candidates = (
            key.replace("${", "$_{") + (f"~{suffix}" if suffix > 1 else "")
            for suffix in count(1)
        )
        name = next(name for name in candidates if name.lower() not in seen_names)
        seen_names.add(name.lower())
        columns.append((name, data_type))
    return columns


def national_charge_points_job(tables):
    type_overrides = {
        "RatedOutputkW": "double",
        "TetheredCable": "boolean",
        "Validated": "boolean",
    }
    connector_schema = ",".join(
        f"{name}:{type_overrides.get(name, 'string')}" for name in CONNECTOR_FIELDS
    )
    device_columns = [
        (name, "boolean" if name.endswith(("Flag", "Hours")) else "string")
        for name in DEVICE_COLUMNS
    ]
    return [
        *RECORD_ID,
        *device_columns,
        ("Connectors", f"array<struct<{connector_schema}>>"),
    ]


def recursive_flatten_wide(tables):
    paths = {
        path
        for source, _, _, path, _ in plans.recursive_flatten_long(tables)
        if source == "trade_barriers"
    }
    return _deduplicate_column_names([(path, "string") for path in sorted(paths)])


def smart_meters_typed(tables):
    sql_types = {int: "bigint", float: "double", bool: "boolean", str: "string"}
    columns = list(zip(*plans.smart_meters_typed(tables)))[len(RECORD_ID) :]
    data_types = [
        sql_types[next((type(value) for value in column if value is not None), str)]
        for column in columns
    ]
    keys = sorted(
        group_values_by_field(get_latest_responses(responses(tables, "smart_meters")))
    )
    return _deduplicate_column_names(
        list(zip(keys, data_types)) or [("other_fields", "map<string,string>")]
    )
