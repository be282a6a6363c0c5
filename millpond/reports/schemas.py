"""Reports on observed feed schemas: field presence, JSON types and schema drift.

Each report aggregates map-side to one row per field in the tasks that parse the records, so shuffle size depends on
the number of fields rather than the number of records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions import jsonvalue as js
from millpond.functions.text import join_sorted
from millpond.operators.changes import compare_runs
from millpond.operators.ddl import FALLBACK_TYPE, LOAD_COLUMNS, type_for_kinds
from millpond.operators.frames import repartition_small_scan, union_by_name
from millpond.operators.keyed import join_lookup
from millpond.operators.numbering import with_offset
from millpond.sources.feeds import (
    CATALOGUE,
    NATIONAL_CHARGE_POINTS,
    SHARED_TABLE,
    TRADE_BARRIERS,
    list_shared_feeds,
)
from millpond.sources.landing import LandingZone
from millpond.sources.responses import RECORD_ID, explode_records, read_records
from millpond.storage.scratch import materialize

RUN_KEY = ["source_name", "fetched_at"]

# Typical number of records a reader samples for schema inference.
HEAD_RECORDS = 100


def _read_field_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the shared feeds as one row per record and top-level ``field``, or one null row if it has no fields."""
    records = explode_records(
        repartition_small_scan(LandingZone(spark, landing_dir).table(SHARED_TABLE)),
        spelling=False,
    )
    return records.select(
        *RUN_KEY,
        *RECORD_ID,
        F.posexplode_outer(js.members("record")).alias("place", "field", "value"),
    )


def _collect_non_null_kinds() -> Column:
    return F.array_remove(F.collect_set("kind"), "null")


def _distinct_field_kinds(field_values: DataFrame, *group_columns: str) -> DataFrame:
    return field_values.select(
        *group_columns, "field", js.kind("value").alias("kind")
    ).distinct()


def field_presence_census(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the records in which each field is absent, null, empty or populated, per feed."""
    field_counts = (
        _read_field_values(spark, landing_dir)
        .groupBy("source_name", "field")
        .agg(
            F.count_if(F.expr("coalesce(place, 0) = 0")).alias("first_in_record"),
            F.count("*").alias("present"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.count_if(js.is_empty("value")).alias("empty_count"),
        )
    )
    field_counts = materialize(field_counts)
    record_counts = field_counts.groupBy("source_name").agg(
        F.sum("first_in_record").alias("records")
    )
    return (
        join_lookup(field_counts, record_counts, ["source_name"])
        .filter(F.isnotnull("field"))
        .selectExpr(
            "source_name",
            "field",
            "records",
            "records - present AS absent_count",
            "null_count",
            "empty_count",
            "present - null_count - empty_count AS filled_count",
        )
    )


def unknown_field_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report record fields that are not in the feed's declared schema, and when they were first and last seen."""
    landing = LandingZone(spark, landing_dir)
    unknown_fields = union_by_name(
        read_records(landing, feed, spelling=False).select(
            F.lit(feed.name).alias("source_name"),
            "fetched_at",
            F.explode(js.keys("record", other_than=feed.record.keys)).alias("field"),
        )
        for feed in (
            *list_shared_feeds(),
            NATIONAL_CHARGE_POINTS,
            CATALOGUE,
            TRADE_BARRIERS,
        )
        if feed.record
    )
    return unknown_fields.groupBy("source_name", "field").agg(
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def schema_inference_depth(
    spark: SparkSession, landing_dir: str, head: int = HEAD_RECORDS
) -> DataFrame:
    """Check whether schema inference on a run's first ``head`` records would see every JSON type of each field."""
    response_key = [*RUN_KEY, "response_id"]
    type_positions = materialize(
        _read_field_values(spark, landing_dir)
        .groupBy(*response_key, "field", js.kind("value").alias("kind"))
        .agg(F.min("pos").alias("pos"), F.max("pos").alias("last_pos"))
    )
    record_counts = type_positions.groupBy(*response_key).agg(
        (F.max("last_pos") + 1).alias("records")
    )
    offsets = with_offset(record_counts, "records", ["response_id"], within=RUN_KEY)

    first_occurrences = type_positions.groupBy(*RUN_KEY, "field", "kind").agg(
        F.min(F.struct(*RECORD_ID)).alias("first")
    )
    ranked = (
        first_occurrences.filter(F.isnotnull("field"))
        .select("*", "first.*")
        .join(offsets, response_key)
    )
    record_number = F.col("offset") + F.col("pos") + 1
    field_types = ranked.groupBy(*RUN_KEY, "field").agg(
        join_sorted(F.collect_set(F.when(record_number <= head, F.col("kind")))).alias(
            "head_kinds"
        ),
        join_sorted(F.collect_set("kind")).alias("all_kinds"),
        F.min(record_number).alias("first_record"),
    )
    return field_types.withColumn(
        "head_suffices", F.col("head_kinds") == F.col("all_kinds")
    )


def schema_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report fields that were added, removed or changed type between consecutive runs of a feed."""
    observed_types = _distinct_field_kinds(
        _read_field_values(spark, landing_dir), *RUN_KEY
    )
    field_types = observed_types.groupBy(*RUN_KEY, "field").agg(
        join_sorted(_collect_non_null_kinds()).alias("kinds")
    )
    return compare_runs(field_types, ["field"], within=["source_name"]).selectExpr(
        *RUN_KEY,
        "field",
        "previous_run",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'retyped' END AS change",
        "old.kinds AS old_kinds",
        "new.kinds AS new_kinds",
    )


def table_ddl_mapping(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Infer a SQL type for each feed field from all records. ``defaulted`` marks columns using the fallback type."""
    observed_types = _distinct_field_kinds(
        _read_field_values(spark, landing_dir), "source_name"
    )
    column_names = F.array_union(
        F.array_compact(F.array("field")), F.lit(list(LOAD_COLUMNS))
    )
    columns = (
        observed_types.select(
            "source_name", "kind", F.explode(column_names).alias("column_name")
        )
        .groupBy("source_name", "column_name")
        .agg(_collect_non_null_kinds().alias("kinds"))
    )
    load_types = [
        F.when(F.col("column_name") == name, sql_type)
        for name, sql_type in LOAD_COLUMNS.items()
    ]
    sql_type = F.coalesce(*load_types, type_for_kinds("kinds"))
    return columns.select(
        "source_name",
        "column_name",
        F.coalesce(sql_type, F.lit(FALLBACK_TYPE)).alias("sql_type"),
        F.isnull(sql_type).alias("defaulted"),
    )
