"""Parse raw JSON responses into records, validate them and identify unreadable responses.

A response is *readable* if its body is a single complete JSON document with the records at the feed's expected path.
Records use the ``millpond.functions.jsonvalue`` representation, and ``spelling`` is passed to that module's ``tag``.
All transformations here are row-wise and require no shuffle.
"""

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions import jsonvalue as js
from millpond.functions.columns import ColumnOrName, project_once, let
from millpond.operators.frames import repartition_small_scan
from millpond.operators.runs import filter_latest_run
from millpond.sources.feeds import Feed, list_shared_feeds
from millpond.sources.landing import LandingZone
from millpond.validation import checks

# Composite key of a record. It also gives arrival order: the record with the highest key is the latest.
RECORD_ID = ["response_id", "pos"]


def _extract_records(document: ColumnOrName, feed: Feed | None) -> Column:
    """Return the records of a tagged body, or null. If ``feed`` is None, resolve their path from ``source_name``."""
    if feed is None:
        return let(document, _extract_records_by_source)
    if feed.single:
        record = js.parse_field(document, feed.record_key)
        return let(record, lambda record: F.when(js.is_object(record), F.array(record)))
    return js.parse_list(document, feed.record_key)


def _extract_records_by_source(document: Column) -> Column:
    records = js.parse_list(document)
    for key in sorted({feed.record_key for feed in list_shared_feeds()} - {None}):
        source_names = [
            feed.name for feed in list_shared_feeds() if feed.record_key == key
        ]
        records = F.when(
            F.col("source_name").isin(source_names), js.parse_list(document, key)
        ).otherwise(records)
    return records


@cache
def _parse_body_records(feed: Feed | None, spelling: bool) -> Column:
    """Build the expression that parses ``body`` into records.

    Cached because building it takes hundreds of JVM calls and most jobs use it more than once.
    """
    return _extract_records(js.tag("body", spelling), feed)


def with_records(
    df: DataFrame, feed: Feed | None = None, spelling: bool = True
) -> DataFrame:
    """Add a ``records`` array column, which is null for unreadable responses."""
    return df.select("*", project_once(records=_parse_body_records(feed, spelling)))


def explode_records(
    df: DataFrame, feed: Feed | None = None, spelling: bool = True
) -> DataFrame:
    """Explode responses into one row per record, replacing ``body`` with ``pos`` (the array index) and ``record``."""
    passthrough_columns = [name for name in df.columns if name != "body"]
    return df.select(
        *passthrough_columns,
        F.posexplode(_parse_body_records(feed, spelling)).alias("pos", "record"),
    )


def read_records(
    landing: LandingZone, feed: Feed, newest_only: bool = False, spelling: bool = True
) -> DataFrame:
    """Read a feed's records from all runs, or from the latest run if ``newest_only`` is set."""
    df = landing.responses(feed)
    return explode_records(
        repartition_small_scan(filter_latest_run(df) if newest_only else df),
        feed,
        spelling,
    )


def with_violations(df: DataFrame, feed: Feed, spelling: bool = True) -> DataFrame:
    """Add ``records`` and ``violations`` array columns, both null for unreadable responses."""
    parsed_df = _with_envelope_violations(df, feed, spelling)
    if feed.single:
        parsed_df = parsed_df.withColumn("record", F.get("records", 0))
        record_violations = checks.violations(
            feed.record, "record", **_validation_options(feed)
        )
    else:
        record_violations = checks.element_violations(
            feed.record, "records", **_validation_options(feed)
        )
    return parsed_df.select(
        *df.columns,
        "records",
        project_once(violations=F.concat("violations", record_violations)),
    )


def validate_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record with its ``violations``, so records can be validated and converted in a single pass.

    Each response also gets a row with a null ``pos``. It holds the envelope violations or, if ``records`` is null,
    the unreadable ``body``.
    """
    parsed_df = _with_envelope_violations(df, feed, spelling=True).withColumns(
        {
            "listed": F.expr("concat(array(NULL), coalesce(records, array()))"),
            "body": F.expr("IF(records IS NULL, body, NULL)"),
            "records": F.slice("records", 1, 0),
        }
    )
    exploded_df = parsed_df.select(
        *df.columns,
        "records",
        "violations",
        F.posexplode("listed").alias("pos", "record"),
    )
    record_violations = checks.violations(
        feed.record, "record", index="pos", **_validation_options(feed)
    )
    return exploded_df.withColumn("pos", F.expr("nullif(pos, 0) - 1")).withColumn(
        "violations",
        F.when(F.isnull("pos"), F.col("violations")).otherwise(record_violations),
    )


def _validation_options(feed: Feed) -> dict:
    path_prefix = feed.record_key or feed.wrapped_as
    return {"strict": feed.strict, "at": [path_prefix] if path_prefix else []}


def _with_envelope_violations(df: DataFrame, feed: Feed, spelling: bool) -> DataFrame:
    """Add ``records`` and the ``violations`` of the response envelope."""
    if not feed.envelope:
        parsed_df = with_records(df, feed, spelling)
        return parsed_df.withColumn(
            "violations", F.when(F.isnotnull("records"), F.array())
        )
    parsed_df = df.select("*", project_once(document=js.tag("body", spelling)))
    parsed_df = parsed_df.select(
        *df.columns,
        project_once(
            records=_extract_records("document", feed),
            document=js.top_level_object("document"),
        ),
    )
    violations = project_once(
        violations=F.when(F.isnotnull("records"), _envelope_violations(feed))
    )
    return parsed_df.select(*df.columns, "records", violations)


def _envelope_violations(feed: Feed) -> Column:
    """Validate the envelope. Its schema omits the records, so the check skips them instead of copying them."""
    field_violations = checks.violations(
        replace(feed.envelope, closed=False), "document", strict=feed.strict
    )
    if not feed.envelope.closed:
        return field_violations
    allowed_keys = [*feed.envelope.keys, feed.record_key]
    return F.concat(field_violations, checks.extra_keys(allowed_keys, "document"))


def explode_validated_records(validated_df: DataFrame) -> DataFrame:
    """Explode the existing ``records`` column into one row per record."""
    return validated_df.select(
        "fetched_at", "response_id", F.posexplode("records").alias("pos", "record")
    )


def explode_violations(validated_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per violation, with the JSON type and text of the offending value."""
    df = validated_df.select(*id_columns, F.inline("violations"))
    return df.select(
        *id_columns,
        "loc",
        "code",
        "expected",
        violation_value_kind(),
        js.to_json("value").alias("found"),
    )


def violation_value_kind() -> Column:
    """Return the JSON type of a violation's value, ``absent`` for a missing field, or null for an extra field."""
    code = F.col("code")
    return (
        F.when(code == "missing", "absent")
        .when(code != "extra", js.kind("value"))
        .alias("found_kind")
    )


def select_unreadable_responses(df: DataFrame) -> DataFrame:
    """Select responses with null ``records``, each with its body and a ``reason``: empty, not_json or no_records."""
    is_blank = F.coalesce(F.btrim("body", F.lit(" \t\r\n")), F.lit("")) == ""
    reason = (
        F.when(is_blank, "empty")
        .when(js.is_json("body"), "no_records")
        .otherwise("not_json")
    )
    return (
        df.filter(F.isnull("records"))
        .drop("records", "violations")
        .withColumn("reason", reason)
    )
