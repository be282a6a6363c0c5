"""Operational checks that exercise the lake's guarantees with real data on the cluster's own file system.

Each check uses a new lake under the shared folder, so it is safe to run alongside production.
"""

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millpond.errors import LakeError, TableExistsError
from millpond.functions.times import utc
from millpond.operators.frames import create_frame, union_by_name, union_with_schema
from millpond.operators.keyed import join_lookup
from millpond.plans.archive import (
    backfill,
    read_record_rows,
    get_record_store,
    list_registered_runs,
)
from millpond.plans.publishing import publish_records, get_records_table
from millpond.session import map_concurrently
from millpond.sources.feeds import SHARED_TABLE
from millpond.sources.landing import LandingZone
from millpond.storage.lake import Lake
from millpond.storage.snapshots import snapshot_name
from millpond.storage.tables import WRITE_MODES


def table_write_modes(
    spark: SparkSession, landing_dir: str, new_from: datetime = utc(2024, 10, 21)
) -> DataFrame:
    """Write newer fault rows in every mode to a missing table and to one holding older rows, and report the results."""
    faults_df = LandingZone(spark, landing_dir).table("fault_rows")
    lake = Lake(spark)
    is_new = F.col("fetched_at") >= new_from

    def run_case(case: tuple[str, bool]) -> DataFrame:
        mode, table_exists = case
        table = lake.table(f"{mode}_to_{'existing' if table_exists else 'missing'}")
        if table_exists:
            table.write(faults_df.filter(~is_new))
        try:
            outcome = (
                "written" if table.write(faults_df.filter(is_new), mode) else "skipped"
            )
        except TableExistsError:
            outcome = "refused"
        return table.read().agg(
            F.lit(mode).alias("mode"),
            F.lit(table_exists).alias("existed"),
            F.lit(outcome).alias("outcome"),
            F.lit(table.describe().version).cast("bigint").alias("version"),
            F.count("*").alias("row_count"),
            F.min("row_id").alias("min_row_id"),
            F.max("row_id").alias("max_row_id"),
        )

    return union_by_name(
        map_concurrently(spark, run_case, product(WRITE_MODES, (False, True)))
    )


def lake_backfill_resume(
    spark: SparkSession, landing_dir: str, stop_at: datetime = utc(2024, 11, 1)
) -> DataFrame:
    """Simulate a backfill interrupted mid-run, rerun it twice, and report which attempt completed each snapshot."""
    landing = LandingZone(spark, landing_dir)
    lake = Lake(spark)
    runs = list_registered_runs(landing, lake)

    backfill(landing, lake, before=stop_at, note="1")
    remaining_runs = [
        (run, name) for name in runs for run in runs[name] if run.fetched_at >= stop_at
    ]
    if remaining_runs:
        next_run, name = min(remaining_runs)
        get_record_store(lake, name).stage(
            read_record_rows(landing, name, [next_run]), [next_run], note="1"
        )

    backfill(landing, lake, note="2")
    if backfill(landing, lake, note="3"):
        raise LakeError(f"A finished backfill into {lake.root} found work to do")

    stores = {name: get_record_store(lake, name) for name in runs}
    completed_df = create_frame(
        spark,
        [
            (name, snapshot.run.fetched_at, int(snapshot.note))
            for name, store in stores.items()
            for snapshot in store.snapshots()
        ],
        "source_name string, fetched_at timestamp, attempt int",
    )
    stored_dfs = [
        store.read().select(F.lit(name).alias("source_name"), "fetched_at")
        for name, store in stores.items()
    ]
    run_keys = ["source_name", "fetched_at"]
    counts_df = (
        union_with_schema(spark, stored_dfs, "source_name string, fetched_at timestamp")
        .groupBy(*run_keys)
        .count()
    )
    return completed_df.join(counts_df, run_keys, "left").select(
        *completed_df.columns,
        snapshot_name("source_name"),
        F.coalesce("count", F.lit(0)).alias("row_count"),
    )


def late_arrival_catch_up(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the on-time responses, then all responses twice, and report every table version with its stored row count."""
    responses_df = LandingZone(spark, landing_dir).table(SHARED_TABLE)
    lake = Lake(spark)
    for load_no, input_df in enumerate(
        (_filter_on_time_responses(responses_df), responses_df, responses_df), start=1
    ):
        publish_records(input_df, lake, note=str(load_no))

    tables = {
        name: get_records_table(lake, name)
        for (name,) in responses_df.select("source_name").distinct().collect()
    }
    commits = [
        (name, table.describe(version))
        for name, table in tables.items()
        for version in table.versions()
    ]
    versions_df = create_frame(
        spark,
        [
            (
                name,
                commit.version,
                int(commit.note),
                commit.run.fetched_at,
                commit.reason,
            )
            for name, commit in commits
        ],
        "source_name string, version bigint, load_no int, fetched_at timestamp, reason string",
    )
    stored_dfs = [
        tables[name]
        .read(commit.version)
        .select(F.lit(name), F.lit(commit.version))
        .toDF("source_name", "version")
        for name, commit in commits
    ]
    counts_df = (
        union_with_schema(spark, stored_dfs, "source_name string, version bigint")
        .groupBy("source_name", "version")
        .count()
    )
    return versions_df.join(counts_df, ["source_name", "version"], "left").select(
        *versions_df.columns,
        F.coalesce("count", F.lit(0)).alias("row_count"),
        (
            F.col("version") == F.max("version").over(Window.partitionBy("source_name"))
        ).alias("is_current"),
    )


def _filter_on_time_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses that arrived before any response from a later run of the same source."""
    run_keys = ["source_name", "fetched_at"]
    source_window = Window.partitionBy("source_name").orderBy(F.desc("fetched_at"))
    later_runs_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    first_ids_df = responses_df.groupBy(*run_keys).agg(
        F.min("response_id").alias("first_id")
    )
    cutoffs_df = first_ids_df.select(
        *run_keys, F.min("first_id").over(later_runs_window).alias("deadline")
    )
    return (
        join_lookup(responses_df, cutoffs_df, run_keys)
        .filter("(response_id > deadline) IS NOT TRUE")
        .select(*responses_df.columns)
    )
