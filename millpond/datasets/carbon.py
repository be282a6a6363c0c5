"""Regional carbon intensity. A *poll* fetches each region's current half-hour reading and is validated as a unit.

Polls are small and can be numerous, so they are validated in Spark and partitioned by day. In this dataset's stores,
``fetched_at`` is the start of the poll's day and ``polled_at`` is the arrival time of its last response.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.base import IngestResult, SilverDataset
from millpond.datasets.json_feeds import get_response_findings, drop_parsed_bodies
from millpond.functions import jsonvalue as js
from millpond.functions.arrays import map_from_entries_keep_last
from millpond.functions.columns import struct_of
from millpond.functions.times import day_start
from millpond.operators.cells import get_column_by_key, expand_discovered_keys
from millpond.operators.frames import repartition_small_scan, union_by_name
from millpond.operators.keyed import filter_by_key_range
from millpond.operators.runs import Run, filter_by_runs, list_runs
from millpond.sources.feeds import CARBON_INTENSITY
from millpond.sources.responses import with_violations
from millpond.storage.lake import VIOLATIONS
from millpond.storage.scratch import Materializer, materialize
from millpond.storage.snapshots import Snapshot

KNOWN_FUELS = (
    "biomass",
    "coal",
    "imports",
    "gas",
    "nuclear",
    "other",
    "hydro",
    "solar",
    "wind",
)
MIX_PREFIX = "generationmix_"

# Maps source field names to their silver column names.
SILVER_COLUMN_RENAMES = {
    "regionid": "region_id",
    "dnoregion": "dno_region",
    "shortname": "short_name",
    "from": "start_period",
    "to": "end_period",
}


class CarbonIntensity(SilverDataset):
    name = CARBON_INTENSITY.name
    fail_fast = True
    # No run-level quality gate: ``intake`` rejects individual polls, never an entire day.
    gate_zones = ()

    @cached_property
    def polls(self) -> DataFrame:
        """One row per poll, with its day as ``fetched_at`` and every day its responses arrived on in ``days``."""
        grouped_by_poll = self.landed().groupBy("poll_id")
        polls = grouped_by_poll.agg(
            F.max("fetched_at").alias("polled_at"),
            F.count("*").alias("responses"),
            F.collect_set(day_start("fetched_at")).alias("days"),
        )
        return materialize(polls.withColumn("fetched_at", day_start("polled_at")))

    def landed(self) -> DataFrame:
        return self.landing.responses(CARBON_INTENSITY)

    def runs(self) -> list[Run]:
        """List daily runs. A late response can move a poll to the next day, so count it in both to reload both."""
        return list_runs(
            self.polls.select(F.explode("days").alias("fetched_at"), "responses"),
            weight="responses",
        )

    def is_newest_run_refused(self) -> bool:
        return (
            _get_latest_poll_id(self.polls).first()
            != _get_latest_poll_id(self.read_silver()).first()
        )

    def rows_of(self, runs: Sequence[Run]) -> DataFrame:
        """Return all responses in the runs' poll ID range. Unlike a join, this avoids shuffling response bodies."""
        responses = repartition_small_scan(
            self.landed(), "fetched_at", "response_id"
        ).drop("fetched_at")
        return filter_by_key_range(
            responses, filter_by_runs(self.polls, runs).select("poll_id")
        )

    def intake(self, runs: Sequence[Run], materializer: Materializer) -> IngestResult:
        validated_df = drop_parsed_bodies(
            with_violations(self.rows_of(runs), CARBON_INTENSITY, spelling=False)
        )
        readings = materializer(
            with_first_reading(validated_df).select(
                *validated_df.columns,
                F.isnotnull("reading").alias("has_reading"),
                js.parse_integer("regionid").alias("regionid"),
                js.text_columns("dnoregion", "shortname", "from", "to"),
                js.number("forecast").alias("intensity_forecast"),
                js.text("index").alias("intensity_index"),
                F.transform_keys(
                    build_fuel_share_map(),
                    lambda fuel, _: F.concat(F.lit(MIX_PREFIX), fuel),
                ).alias("cells"),
            )
        )
        poll_results = readings.groupBy("poll_id").agg(
            F.expr("every(has_reading AND array_size(violations) = 0) AS passed"),
            F.array_distinct(F.flatten(F.collect_set(F.map_keys("cells")))).alias(
                "fuels"
            ),
        )
        polls = materializer(
            poll_results.join(
                filter_by_runs(self.polls, runs).select(
                    "poll_id", "polled_at", "fetched_at"
                ),
                "poll_id",
            )
        )
        fuel_counts = dict(
            polls.select(F.explode(F.expr("IF(passed, fuels, array(NULL))")))
            .groupBy("col")
            .count()
            .collect()
        )
        if failed_poll_count := fuel_counts.pop(None, 0):
            self.lake.notify(
                f"Refused {failed_poll_count} {self.name} polls; see their violations and quarantine"
            )

        invalid_df = readings.filter("NOT has_reading OR array_size(violations) > 0")
        invalid_df = invalid_df.join(polls.filter("NOT passed"), "poll_id")
        findings = get_response_findings(
            invalid_df.select("polled_at", "fetched_at", *validated_df.columns),
            "poll_id",
        )
        missing_reading_df = invalid_df.filter("array_size(violations) = 0").selectExpr(
            "fetched_at",
            "response_id",
            "poll_id",
            "'data.0.data.0' AS loc",
            "'missing' AS code",
        )
        findings[VIOLATIONS] = union_by_name([findings[VIOLATIONS], missing_reading_df])

        valid_polls = polls.filter("passed").drop("passed", "fuels")
        bronze_df = valid_polls.join(
            readings.drop("body", "records", "violations", "has_reading"), "poll_id"
        )
        return IngestResult(
            expand_discovered_keys(bronze_df, sorted(fuel_counts)), findings
        )

    def silver_rows(
        self, snapshot: Snapshot, materializer: Materializer
    ) -> DataFrame | None:
        return (
            None if snapshot.is_empty else super().silver_rows(snapshot, materializer)
        )

    def to_silver(self, bronze_df: DataFrame) -> DataFrame:
        return bronze_df.filter(
            F.col("poll_id") == _get_latest_poll_id(bronze_df).scalar()
        ).withColumnsRenamed(SILVER_COLUMN_RENAMES)


def _get_latest_poll_id(df: DataFrame) -> DataFrame:
    return df.agg(F.max_by("poll_id", F.struct("polled_at", "poll_id")))


def with_first_reading(responses: DataFrame) -> DataFrame:
    """Unpack the first region in each response's ``records``, and that region's first period as ``reading``."""
    return (
        responses.select(
            "*",
            js.unpack(
                F.get("records", 0),
                "regionid",
                "dnoregion",
                "shortname",
                periods="data",
            ),
        )
        .withColumn("reading", F.get(js.elements("periods"), 0))
        .select("*", js.unpack("reading", "from", "to", "intensity", "generationmix"))
        .select("*", js.unpack("intensity", "forecast", "index"))
    )


def build_fuel_share_map() -> Column:
    """Convert ``generationmix`` to a map from fuel to percentage, keeping the last entry for duplicate fuels."""

    def to_map_entry(element: Column) -> Column:
        return struct_of(key=js.text(element["fuel"]), value=js.number(element["perc"]))

    entries = F.transform(
        js.extract_element_fields("generationmix", "fuel", "perc"), to_map_entry
    )
    return map_from_entries_keep_last(
        F.filter(entries, lambda entry: F.isnotnull(entry["key"]))
    )


def carbon_intensity_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh carbon intensity and return the readings from all valid polls; ``is_current`` flags those in silver."""
    dataset = CarbonIntensity.run(spark, landing_dir, lake_root)
    readings = dataset.bronze.read().withColumnsRenamed(SILVER_COLUMN_RENAMES)
    current_poll_id = dataset.read_silver().agg(F.max("poll_id")).scalar()
    return readings.select(
        "response_id",
        "poll_id",
        *SILVER_COLUMN_RENAMES.values(),
        "intensity_forecast",
        "intensity_index",
        *[
            get_column_by_key(readings, MIX_PREFIX + fuel)
            .cast("double")
            .alias(MIX_PREFIX + fuel)
            for fuel in KNOWN_FUELS
        ],
        F.col("poll_id").eqNullSafe(current_poll_id).alias("is_current"),
    )
