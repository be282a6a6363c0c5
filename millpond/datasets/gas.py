"""Gas transport flows. Each daily run asks for the physical flows of the watched series over the trailing week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.base import IngestResult, SilverDataset
from millpond.functions import jsonvalue as js
from millpond.functions.columns import project_once
from millpond.functions.text import INTEGER_PATTERN
from millpond.functions.times import utc_date, written_date
from millpond.operators.frames import create_frame, union_by_name
from millpond.operators.reshape import repair_null_columns
from millpond.operators.runs import Run, filter_by_runs
from millpond.storage.lake import VIOLATIONS
from millpond.storage.scratch import Materializer

# Fixed parameters of the daily request.
REQUEST_PARAMS = {
    "indicator_name": "Physical Flow",
    "period_type": "day",
    "data_set": "1",
}
LOOKBACK_DAYS = 7

SERIES_KEY_COLUMNS = ["operator_key", "point_key", "direction_key"]
ALLOWED_JSON_TYPES = ("integer", "string", "null")


def is_daily_physical_flow() -> Column:
    return F.expr(
        " AND ".join(f"{name} <=> '{value}'" for name, value in REQUEST_PARAMS.items())
    )


def point_direction() -> Column:
    """Build the series key used to join to the watchlist; null if any component is null."""
    return F.concat(*SERIES_KEY_COLUMNS)


def parse_gas_day() -> Column:
    """Parse the date in ``period_from``. A gas day follows local time, so the UTC offset is not applied."""
    return written_date("period_from")


def age_in_days() -> Column:
    """Return the number of days from the gas day to the fetch date."""
    return F.datediff(utc_date("fetched_at"), parse_gas_day())


def parse_amount() -> Column:
    """Parse the quoted or unquoted integer in ``value_json``."""
    return F.regexp_extract("value_json", rf'^("?)({INTEGER_PATTERN})\1\z', 2).try_cast(
        "bigint"
    )


def _is_plain_integer() -> Column:
    """Check for an unquoted integer. This fast path lets nearly all values skip JSON parsing."""
    return F.col("value_json").rlike(r"^-?(?:0|[1-9]\d*)\z")


def get_value_json_type() -> Column:
    """Return the JSON type of ``value_json``, or ``invalid`` if it is malformed."""
    return (
        F.when(_is_plain_integer(), "integer")
        .when(F.isnull("value_json"), "null")
        .when(js.is_json("value_json"), js.kind(js.parse("value_json")))
        .otherwise("invalid")
    )


def get_value_text() -> Column:
    return F.when(_is_plain_integer(), F.col("value_json")).otherwise(
        js.text(js.parse("value_json"))
    )


def get_daily_flows(flows: DataFrame) -> DataFrame:
    """The physical flows per day that have a gas day, with ``gas_day`` and ``amount`` added."""
    daily_flows = flows.filter(is_daily_physical_flow()).select(
        "*", project_once(gas_day=parse_gas_day(), amount=parse_amount())
    )
    return daily_flows.filter(F.isnotnull("gas_day"))


def filter_by_watchlist(flows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Semi-join flows to the watchlist. It grows with the network, so Spark picks the join strategy by size."""
    return flows.join(
        watchlist, point_direction() == watchlist["point_direction"], "semi"
    )


def matches_request() -> Column:
    """Check whether a row matches the request parameters and falls within the lookback window."""
    return is_daily_physical_flow() & age_in_days().isin(*range(LOOKBACK_DAYS + 1))


class GasFlows(SilverDataset):
    """A run passes validation if it has requested rows and each one's quantity is an integer, a string or null."""

    name = "gas_flows"
    fail_fast = True
    finding_zones = (VIOLATIONS,)

    def landed(self) -> DataFrame:
        return self.landing.table("gas_flows")

    def rows_of(self, runs: Sequence[Run]) -> DataFrame:
        """Return the rows of the given runs without repartitioning, as they need no expensive decoding."""
        return filter_by_runs(self.landed(), runs)

    def intake(self, runs: Sequence[Run], materialize: Materializer) -> IngestResult:
        """Select and validate the requested rows. Validation aggregates by run and series before the watchlist join."""
        flows = self.rows_of(runs).filter(matches_request())
        watchlist = self.landing.table("gas_watchlist")
        value_types = flows.select(
            "fetched_at",
            *SERIES_KEY_COLUMNS,
            "line_id",
            "value_json",
            project_once(found_kind=get_value_json_type()),
        )
        violation = F.when(
            ~F.col("found_kind").isin(*ALLOWED_JSON_TYPES),
            F.struct("line_id", "found_kind", "value_json"),
        )
        series_counts = materialize(
            filter_by_watchlist(
                value_types.groupBy(
                    "fetched_at", *SERIES_KEY_COLUMNS, violation.alias("flaw")
                ).count(),
                watchlist,
            )
        )

        invalid_rows = series_counts.filter("flaw IS NOT NULL").selectExpr(
            "fetched_at", "inline(array_repeat(flaw, int(count)))"
        )
        type_violations = invalid_rows.selectExpr(
            "fetched_at",
            "line_id",
            "'value' AS loc",
            "'type' AS code",
            "found_kind",
            "value_json AS found",
        )
        run_timestamps = create_frame(
            self.lake.spark, [(run.fetched_at,) for run in runs], "fetched_at timestamp"
        )
        empty_runs = run_timestamps.join(
            series_counts.select("fetched_at").distinct(), "fetched_at", "anti"
        )
        empty_run_violations = empty_runs.selectExpr(
            "fetched_at", "'requested rows' AS loc", "'missing' AS code"
        )
        return IngestResult(
            filter_by_watchlist(flows, watchlist),
            {VIOLATIONS: union_by_name([type_violations, empty_run_violations])},
        )

    def to_silver(self, bronze: DataFrame) -> DataFrame:
        unquoted = bronze.withColumn("value_json", get_value_text()).withColumnRenamed(
            "value_json", "value"
        )
        return repair_null_columns(unquoted)


def gas_flows_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the gas flows and return silver: the requested rows of the latest valid run."""
    return GasFlows.run(spark, landing_dir, lake_root).read_silver()
