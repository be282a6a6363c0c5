"""Streaming jobs for JSON responses: per-run snapshots and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millpond.functions import jsonvalue as js
from millpond.functions.times import to_micros
from millpond.operators.frames import (
    empty_frame,
    repartition_small_scan,
    union_by_name,
    union_with_schema,
)
from millpond.operators.runs import runs_by_source
from millpond.session import map_concurrently
from millpond.sources.feeds import FLOOD_FORECAST, SHARED_TABLE
from millpond.sources.landing import LandingZone
from millpond.sources.responses import (
    explode_validated_records,
    select_unreadable_responses,
    explode_violations,
    with_violations,
    with_records,
)
from millpond.storage.lake import BRONZE, QUARANTINE, STREAMS, VIOLATIONS, Lake
from millpond.storage.partitions import PartitionedDataset
from millpond.storage.scratch import workspace
from millpond.storage.tables import VersionedTable
from millpond.streaming.runner import for_each_batch

_RUN_KEY = ["source_name", "fetched_at"]
_OUTPUT_ZONES = (BRONZE, VIOLATIONS, QUARANTINE)
_RUN_COUNTS_SCHEMA = "source_name string, fetched_at timestamp, responses bigint, unreadable bigint, batch_id int"


class FeedSnapshots:
    """Snapshot storage for the stream of feed responses.

    A run's snapshot has one partition per micro-batch that contained its responses, so late responses are added to it.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.tallies = lake.partitions("feed_tallies", STREAMS)
        self.tallies.declare(StructType.fromDDL(_RUN_COUNTS_SCHEMA))
        self._records: dict[str, PartitionedDataset] = {}

    def records(self, source_name: str) -> PartitionedDataset:
        """Return a source's snapshot dataset, cached across batches so that its commit log is read only once."""
        dataset = self.lake.partitions(
            f"{source_name}.stream", keys=("run", "batch_id")
        )
        return self._records.setdefault(source_name, dataset)

    def current(self, source_name: str) -> VersionedTable:
        """Return the table that holds a source's latest run."""
        return self.lake.table(f"{source_name}.current", STREAMS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace() as materialize:
            responses_df = materialize(
                with_records(
                    repartition_small_scan(batch_df, *_RUN_KEY, "response_id")
                ).drop("body")
            )
            counts_df = responses_df.groupBy(*_RUN_KEY).agg(
                F.count("*").alias("responses"),
                F.count_if(F.isnull("records")).alias("unreadable"),
            )
            self.tallies.write(counts_df.withColumn("batch_id", F.lit(batch_id)))

            def write_source(name: str) -> None:
                records_df = explode_validated_records(
                    responses_df.filter(F.col("source_name") == name)
                ).withColumns(
                    {
                        "record": js.to_json("record"),
                        "run": F.unix_micros("fetched_at"),
                        "batch_id": F.lit(batch_id),
                    }
                )
                self.records(name).write(records_df)

            map_concurrently(
                self.lake.spark,
                write_source,
                runs_by_source(self.tallies.read(batch_id)),
            )

    def publish(self) -> None:
        """Publish each source's latest run to its table, if the run is new or has received more responses."""
        source_runs = runs_by_source(self.tallies.read(), weight="responses")

        def publish_source(name: str) -> None:
            table = self.current(name)
            for run in table.pending(source_runs[name][-1:]):
                snapshot_df = (
                    self.records(name)
                    .read(to_micros(run.fetched_at))
                    .drop("run", "batch_id")
                )
                table.write(snapshot_df, "overwrite", run.fetched_at.isoformat(), run)

        map_concurrently(self.lake.spark, publish_source, source_runs)

    def report(self) -> DataFrame:
        counts_df = self.tallies.read()
        source_dfs = [
            self.records(name)
            .read()
            .select(
                F.lit(name).alias("source_name"),
                "fetched_at",
                F.lit(1).alias("records"),
            )
            for (name,) in counts_df.select("source_name").distinct().collect()
        ]
        records_df = union_with_schema(
            self.lake.spark,
            source_dfs,
            "source_name string, fetched_at timestamp, records bigint",
        )
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("responses", "unreadable", "records")
        ]
        is_current = F.col("fetched_at") == F.max("fetched_at").over(
            Window.partitionBy("source_name")
        )
        return (
            union_by_name([counts_df, records_df])
            .groupBy(*_RUN_KEY)
            .agg(*totals)
            .withColumn("is_current", is_current)
        )


def stream_landing_snapshots(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Add newly landed feed responses to their runs' snapshots, publish each source's latest run, and list all runs."""
    lake = Lake(spark, lake_root)
    snapshots = FeedSnapshots(lake)
    for_each_batch(
        LandingZone(spark, landing_dir).stream(SHARED_TABLE),
        lake,
        "feed_snapshots",
        snapshots.store,
    )
    snapshots.publish()
    return snapshots.report()


def route_statements(
    batch_df: DataFrame, batch_id: int, sinks: Mapping[str, PartitionedDataset]
) -> None:
    """Write parseable statements to bronze, their violations to the violations zone, and the rest to quarantine."""
    with workspace() as materialize:
        validated_df = materialize(
            with_violations(repartition_small_scan(batch_df), FLOOD_FORECAST)
        )
        dfs_by_zone = {
            BRONZE: validated_df.filter(F.isnotnull("records")).select(
                "response_id",
                "fetched_at",
                js.to_json(F.get("records", 0)).alias("statement"),
                F.size("violations").cast("bigint").alias("violation_count"),
                F.array_min("violations.loc").alias("first_loc"),
            ),
            VIOLATIONS: explode_violations(
                validated_df, "response_id", "fetched_at"
            ).hint("rebalance"),
            QUARANTINE: select_unreadable_responses(validated_df).hint("rebalance"),
        }

        def write_zone(zone: str) -> None:
            sinks[zone].write(dfs_by_zone[zone].withColumn("batch_id", F.lit(batch_id)))

        map_concurrently(batch_df.sparkSession, write_zone, dfs_by_zone)


def stream_validation_quarantine(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate newly landed flood statements, and return each response's route: clean, flagged or quarantined."""
    lake = Lake(spark, lake_root)
    stream_df = LandingZone(spark, landing_dir).stream(FLOOD_FORECAST.table)
    sinks = {
        zone: lake.partitions(f"{FLOOD_FORECAST.name}.checked", zone)
        for zone in _OUTPUT_ZONES
    }
    for_each_batch(
        stream_df,
        lake,
        "statement_checks",
        lambda batch_df, batch_id: route_statements(batch_df, batch_id, sinks),
    )
    if not sinks[BRONZE].exists():
        route_statements(empty_frame(spark, stream_df.schema), 0, sinks)

    route = F.when(F.col("violation_count") == 0, "clean").otherwise("flagged")
    accepted_df = sinks[BRONZE].read().withColumn("route", route)
    quarantined_df = sinks[QUARANTINE].read().withColumn("route", F.lit("quarantined"))
    return union_by_name([accepted_df, quarantined_df]).select(
        "response_id", "fetched_at", "route", "violation_count", "first_loc"
    )
