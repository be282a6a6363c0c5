"""Trade barriers. Any validation error fails the whole run, and readers continue to see the last valid run."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from millpond.datasets.base import IngestResult, SilverDataset
from millpond.datasets.json_feeds import get_response_findings
from millpond.errors import RunRefusedError
from millpond.functions import jsonvalue as js
from millpond.functions.columns import let
from millpond.functions.text import is_one_of
from millpond.functions.times import written_date
from millpond.operators.frames import repartition_small_scan
from millpond.operators.reshape import cast_to_strings, parse_times
from millpond.operators.runs import Run
from millpond.sources.feeds import TRADE_BARRIERS
from millpond.sources.responses import (
    RECORD_ID,
    explode_validated_records,
    explode_records,
    with_violations,
)
from millpond.storage.scratch import Materializer
from millpond.storage.snapshots import Snapshot, SnapshotStore
from millpond.validation.checks import TRUE_STRINGS

NOT_AVAILABLE = "N/A"
TIMESTAMP_FIELDS = ("last_published_on", "reported_on")

# The columns of a flattened barrier, in table order.
SILVER_COLUMNS = """
    id title summary location status_date is_resolved caused_by_trading_bloc trading_bloc name sectors
    trading_bloc_code trading_bloc_name trading_bloc_short_name
    trading_bloc_overseas_regions trading_bloc_overseas_region_ids last_published_on reported_on
""".split()


class TradeBarriers(SilverDataset):
    """Bronze stores the raw JSON of each run that matches the schema. Silver also requires valid timestamps."""

    name = TRADE_BARRIERS.name
    fail_fast = True

    @cached_property
    def bronze(self) -> SnapshotStore:
        return self.lake.snapshots(self.name, file_format="json")

    def landed(self) -> DataFrame:
        return self.landing.responses(TRADE_BARRIERS)

    def intake(self, runs: Sequence[Run], materialize: Materializer) -> IngestResult:
        validated = with_violations(self.rows_of(runs), TRADE_BARRIERS, spelling=False)
        # Bronze stores the raw bodies, so empty the records array; only whether it is null matters.
        validated = materialize(
            validated.withColumn("records", F.slice("records", 1, 0))
        )
        return IngestResult(
            validated.select("fetched_at", "response_id", "body"),
            get_response_findings(validated),
        )

    def silver_rows(
        self, snapshot: Snapshot, materialize: Materializer
    ) -> DataFrame | None:
        """Revalidate the stored snapshot, as the schema may have become stricter since ingestion, then flatten it."""
        validated = materialize(
            validate_exports(
                repartition_small_scan(self.bronze.read([snapshot])), spelling=True
            ).drop("body")
        )
        try:
            for run_result in evaluate_runs(validated).collect():
                raise_if_run_failed(run_result)
        except RunRefusedError as error:
            self.lake.notify(str(error))
            return None
        return flatten_barriers(explode_validated_records(validated))

    def is_newest_run_refused(self) -> bool:
        """Check whether the latest run failed to reach silver, since a run can also be rejected after bronze."""
        return any(run.label != self.silver.last_note() for run in self.runs()[-1:])

    def to_silver(self, bronze: DataFrame) -> DataFrame:
        return flatten_barriers(explode_records(bronze, TRADE_BARRIERS))


def validate_exports(responses: DataFrame, spelling: bool = False) -> DataFrame:
    """Add ``records``, ``violations`` and ``bad_times`` (the paths of invalid ISO timestamp strings)."""

    def find_invalid_timestamps(record: Column, pos: Column) -> Column:
        def build_error_paths(timestamps: Column) -> Column:
            return F.zip_with(
                F.lit(list(TIMESTAMP_FIELDS)),
                F.array(*[timestamps[key] for key in TIMESTAMP_FIELDS]),
                lambda key, value: F.when(
                    js.is_string(value) & F.isnull(written_date(js.text(value))),
                    F.concat_ws(".", F.lit(TRADE_BARRIERS.record_key), pos, key),
                ),
            )

        return let(js.fields(record, *TIMESTAMP_FIELDS), build_error_paths)

    invalid_timestamp_paths = F.array_compact(
        F.flatten(F.transform("records", find_invalid_timestamps))
    )
    return with_violations(responses, TRADE_BARRIERS, spelling).withColumn(
        "bad_times", invalid_timestamp_paths
    )


def evaluate_runs(validated: DataFrame) -> DataFrame:
    """Return each run's error counts, whether it ``passed``, and the ``serving_run`` that readers see after it."""

    def sum_array_sizes(column: str) -> Column:
        return F.coalesce(F.sum(F.array_size(column)), F.lit(0))

    run_stats = validated.groupBy("fetched_at").agg(
        F.count("*").alias("responses"),
        F.count_if(F.isnull("records")).alias("unreadable"),
        sum_array_sizes("records").alias("barriers"),
        sum_array_sizes("violations").alias("violations"),
        sum_array_sizes("bad_times").alias("bad_times"),
    )
    run_results = run_stats.withColumn(
        "passed", F.expr("unreadable + violations + bad_times = 0")
    )
    last_valid_run = F.max(F.when(F.col("passed"), F.col("fetched_at"))).over(
        Window.orderBy("fetched_at")
    )
    return run_results.withColumn("serving_run", last_valid_run)


def raise_if_run_failed(run_result: Row) -> None:
    """Raise ``RunRefusedError`` for a failing row of ``evaluate_runs``."""
    if not run_result.passed:
        raise RunRefusedError(
            f"Refused the trade run of {run_result.fetched_at}: {run_result.unreadable} unreadable responses, "
            f"{run_result.violations} violations and {run_result.bad_times} bad times"
        )


def is_resolved(column: str) -> Column:
    return F.coalesce(is_one_of(js.text(column), TRUE_STRINGS), F.lit(False))


def extract_field_texts(key: str, array_column: str) -> Column:
    """Extract the given field as a string from each element of a JSON array."""
    return js.to_text_array(js.extract_element_fields(array_column, key)[key])


def flatten_barriers(records: DataFrame) -> DataFrame:
    """Flatten each barrier, its country and trading bloc into one row. All fields but the timestamps are strings."""
    top_level_fields = (
        "id",
        "title",
        "summary",
        "location",
        "status_date",
        "caused_by_trading_bloc",
        "trading_bloc",
    )
    top_level_fields += TIMESTAMP_FIELDS
    bloc_aliases = {
        f"trading_bloc_{key}": key for key in ("code", "name", "short_name")
    }
    barriers = (
        records.select(
            *RECORD_ID,
            js.unpack("record", *top_level_fields, "is_resolved", "sectors", "country"),
        )
        .select("*", js.unpack("country", "name", bloc="trading_bloc"))
        .select("*", js.unpack("bloc", "overseas_regions", **bloc_aliases))
    )
    in_bloc = F.isnotnull("bloc")
    flattened = barriers.select(
        *RECORD_ID,
        js.text_columns(*top_level_fields, "name", *bloc_aliases),
        (is_resolved("is_resolved") | js.number("is_resolved").eqNullSafe(1)).alias(
            "is_resolved"
        ),
        extract_field_texts("name", "sectors").alias("sectors"),
        F.when(in_bloc, extract_field_texts("name", "overseas_regions")).alias(
            "trading_bloc_overseas_regions"
        ),
        F.when(in_bloc, extract_field_texts("id", "overseas_regions")).alias(
            "trading_bloc_overseas_region_ids"
        ),
    )
    typed = parse_times(cast_to_strings(flattened, keep=RECORD_ID), TIMESTAMP_FIELDS)
    return typed.selectExpr(*RECORD_ID, *SILVER_COLUMNS).fillna(NOT_AVAILABLE)


def trade_barriers_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the trade barriers and return silver: the flattened barriers of the latest valid run."""
    return TradeBarriers.run(spark, landing_dir, lake_root).read_silver()
