"""Pure-Python helpers for parsing JSON, numbers and timestamps, and for schema validation."""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

from millpond.sources.feeds import Feed
from millpond.validation.shapes import ANY, Field, ListOf, MapOf, Object, OneOf
from tests.support.declared import FEEDS

MISSING = type("Absent", (), {})()
BOOLEAN_STRINGS = {
    "true",
    "false",
    "t",
    "f",
    "yes",
    "no",
    "y",
    "n",
    "on",
    "off",
    "0",
    "1",
}


class Number:
    """A JSON number that preserves its original text."""

    def __init__(self, written):
        self.written = written

    def __eq__(self, other):
        return isinstance(other, Number) and self.written == other.written


def _reject_constant(constant):
    raise ValueError(constant)


def load(body):
    """Parse JSON text, returning MISSING unless it is exactly one complete JSON document."""
    try:
        return json.loads(
            body, parse_int=Number, parse_float=Number, parse_constant=_reject_constant
        )
    except (ValueError, TypeError):
        return MISSING


def get(value, *path):
    for key in path:
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def elements(value):
    return value if isinstance(value, list) else []


def as_dict(value):
    return value if isinstance(value, dict) else {}


def first(value):
    return (elements(value) or [MISSING])[0]


def compact(value):
    if isinstance(value, Number):
        return value.written
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                compact(key) + ":" + compact(child) for key, child in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def text(value, *path, default=None):
    value = get(value, *path)
    if value is None or value is MISSING:
        return default
    return value if isinstance(value, str) else compact(value)


def kind(value):
    if isinstance(value, Number):
        return "float" if set(value.written) & set(".eE") else "integer"
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "absent")


def decimal(written):
    return (
        float(written)
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", written or "")
        else None
    )


def whole(written):
    return int(written) if re.fullmatch(r"[+-]?[0-9]{1,15}", written or "") else None


def number(value):
    return float(value.written) if isinstance(value, Number) else None


def coerce_number(value):
    return decimal(value) if isinstance(value, str) else number(value)


def iso_time(written):
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?",
        written or "",
        re.ASCII,
    ):
        try:
            timestamp = datetime.fromisoformat(written)
        except ValueError:
            return None
        return (
            timestamp.astimezone(timezone.utc)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=timezone.utc)
        )
    return None


def matches_scalar_type(expected_type, value, strict):
    actual_type = kind(value)
    is_number = actual_type in ("integer", "float")
    is_numeric = is_number or (actual_type == "string" and decimal(value) is not None)
    if expected_type == "number":
        return is_number if strict else is_numeric or actual_type == "boolean"
    if expected_type == "integer":
        is_integral = (
            is_numeric
            and Decimal(text(value)) == Decimal(text(value)).to_integral_value()
        )
        return (
            actual_type == "integer"
            if strict
            else is_integral or actual_type == "boolean"
        )
    if expected_type == "boolean":
        return (
            actual_type == "boolean"
            or number(value) in (0, 1)
            or (actual_type == "string" and value.lower() in BOOLEAN_STRINGS)
        )
    if expected_type == "time":
        return is_numeric or (actual_type == "string" and iso_time(value) is not None)
    return expected_type == "any" or actual_type == "string"


def iter_violations(shape, value, loc=(), strict=False):
    """Yield ``(loc, code, value)`` for each schema violation in a non-nullable value."""
    field_path = ".".join(map(str, loc))
    if value is None:
        if shape != ANY:
            yield field_path, "null", value
    elif isinstance(shape, OneOf):
        if all(
            list(iter_violations(option, value, strict=strict))
            for option in shape.options
        ):
            yield field_path, "type", value
    elif isinstance(shape, ListOf) and isinstance(value, list):
        for index, child in enumerate(value):
            yield from iter_violations(shape.element, child, (*loc, index), strict)
    elif isinstance(shape, MapOf) and isinstance(value, dict):
        for key, child in value.items():
            yield from iter_violations(shape.element, child, (*loc, key), strict)
    elif isinstance(shape, Object) and isinstance(value, dict):
        for field in shape.fields:
            if field.key not in value:
                if not field.may_be_absent:
                    yield ".".join(map(str, (*loc, field.key))), "missing", MISSING
            elif value[field.key] is not None or not field.may_be_null:
                yield from iter_violations(
                    field.shape, value[field.key], (*loc, field.key), strict
                )
        for key in value.keys() - set(shape.keys) if shape.closed else ():
            yield ".".join(map(str, (*loc, key))), "extra", value[key]
    elif isinstance(shape, (ListOf, MapOf, Object)) or not matches_scalar_type(
        shape.label, value, strict
    ):
        yield field_path, "type", value


def build_body_shape(feed):
    records_shape = feed.record if feed.single else ListOf(feed.record)
    if not feed.record_key:
        return records_shape
    envelope = feed.envelope or Object()
    return Object(
        (*envelope.fields, Field(feed.record_key, records_shape, False, False)),
        envelope.closed,
    )


class Response:
    """A parsed response from the landing zone. ``records`` is None if the body is unreadable."""

    def __init__(self, row, feed):
        self.row, self.feed = row, feed
        self.id = row["response_id"]
        self.fetched_at = row["fetched_at"]
        self.body = row["body"]
        self.value = load(self.body)
        payload = get(self.value, feed.record_key) if feed.record_key else self.value
        if feed.single:
            self.records = [payload] if isinstance(payload, dict) else None
        else:
            self.records = payload if isinstance(payload, list) else None

    def violations(self, strict=None):
        if self.records is None:
            return []
        loc = (self.feed.wrapped_as,) if self.feed.wrapped_as else ()
        return list(
            iter_violations(
                build_body_shape(self.feed),
                self.value,
                loc,
                self.feed.strict if strict is None else strict,
            )
        )


def responses(tables, source_name=None):
    """Return responses in arrival order for one source or, by default, all sources in the open feeds table."""
    if source_name in FEEDS and FEEDS[source_name].table != "open_feeds":
        parsed_responses = [
            Response(row, FEEDS[source_name])
            for row in tables[FEEDS[source_name].table]
        ]
    else:
        rows = [
            row
            for row in tables["open_feeds"]
            if source_name in (None, row["source_name"])
        ]
        parsed_responses = [
            Response(row, FEEDS.get(row["source_name"], Feed(row["source_name"])))
            for row in rows
        ]
    return sorted(parsed_responses, key=lambda response: response.id)


def get_latest_responses(found):
    return [
        response
        for response in found
        if response.fetched_at == max(other.fetched_at for other in found)
    ]


def records(found):
    """Flatten responses into one ``(response, pos, record)`` tuple per record."""
    return [
        (response, pos, record)
        for response in found
        for pos, record in enumerate(response.records or [])
    ]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def group_by_run(found):
    """Group responses by run timestamp, oldest first."""
    return dict(sorted(group_by(found, lambda response: response.fetched_at).items()))


def group_by_source(found):
    return group_by(found, lambda response: response.feed.name)


def get_last_record_per_key(found, key):
    """Return the last record for each text value of the ``key`` field, skipping null or missing keys."""
    return {
        text(record, key): record
        for _, _, record in records(found)
        if text(record, key) is not None
    }
