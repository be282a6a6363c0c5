"""Named jobs for the scheduler, plus run reports for three multi-source jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.base import Dataset, SilverDataset
from millpond.datasets.built_up_areas import BuiltUpAreas
from millpond.datasets.carbon import CarbonIntensity
from millpond.datasets.catalogue import Catalogue
from millpond.datasets.charge_points import CityChargePoints, NationalChargePoints
from millpond.datasets.environment import FloodAreas, FloodForecast, GreenBelt
from millpond.datasets.faults import LiveFaults
from millpond.datasets.gas import GasFlows
from millpond.datasets.gas_responses import GasResponses
from millpond.datasets.schemaless import DataRoadmap, SmartMeters, TypedRoadmap
from millpond.datasets.sheets import HeatNetworks, RenewablePlanning
from millpond.datasets.trade import TradeBarriers
from millpond.functions.times import utc_date
from millpond.operators.frames import create_frame, union_by_name
from millpond.operators.runs import Run
from millpond.session import map_concurrently
from millpond.sources.landing import LandingZone
from millpond.storage.lake import BRONZE, QUARANTINE, REJECTS, VIOLATIONS, Lake


@dataclass(frozen=True)
class Job:
    """Datasets that are refreshed together. With ``version_per_run``, every run is replayed into silver."""

    datasets: tuple[type[Dataset], ...]
    version_per_run: bool = False


JOBS = {
    "environment_daily": Job((FloodAreas, FloodForecast)),
    "environment_monthly": Job((GreenBelt,)),
    "trade_daily": Job((TradeBarriers,)),
    "metadata_weekly": Job((Catalogue,)),
    "energy_daily": Job((CarbonIntensity, GasFlows)),
    "infrastructure_weekly": Job(
        (CityChargePoints, NationalChargePoints), version_per_run=True
    ),
    "infrastructure_daily": Job((LiveFaults,)),
    "location_manual": Job((BuiltUpAreas,)),
    "smart_meters": Job((SmartMeters,)),
    "data_roadmap": Job((DataRoadmap, TypedRoadmap)),
    "gas_responses": Job((GasResponses,)),
    "renewable_planning": Job((RenewablePlanning,)),
    "heat_networks": Job((HeatNetworks,)),
}


def run_job(name: str, landing: LandingZone, lake: Lake) -> list[Dataset]:
    """Refresh a job's datasets concurrently, each bronze then silver. A failure in one does not stop the others."""
    if name not in JOBS:
        raise ValueError(f"Unknown job {name!r}; the jobs are {', '.join(JOBS)}")
    job = JOBS[name]

    def refresh_dataset(dataset: Dataset) -> Dataset:
        if job.version_per_run:
            dataset.load_bronze()
            dataset.replay_silver()
        else:
            dataset.refresh()
        return dataset

    return map_concurrently(
        lake.spark,
        refresh_dataset,
        [dataset_cls(landing, lake) for dataset_cls in job.datasets],
    )


def run_accounts(dataset: SilverDataset) -> DataFrame:
    """Return per-run audit counts for a leniently validated dataset, computed from the data in the lake.

    ``silver_version`` is the latest version published from the run, if any. ``is_current`` flags the current version.
    """
    published_runs = dataset.silver.published_runs()
    current_versions = dataset.silver.versions()[:1]

    def summarize_run(run: Run) -> tuple:
        commit = published_runs.get(run.fetched_at)
        silver_stats = (
            (commit.version, commit.row_count, commit.version in current_versions)
            if commit
            else (None, 0, False)
        )
        return dataset.name, run.fetched_at, run.landed, *silver_stats

    runs = create_frame(
        dataset.lake.spark,
        [summarize_run(snapshot.run) for snapshot in dataset.bronze.snapshots()],
        """source_name string, fetched_at timestamp, responses bigint,
           silver_version bigint, silver_rows bigint, is_current boolean""",
    )
    stores = {BRONZE: dataset.bronze} | dataset.findings
    stored_rows = union_by_name(
        store.read().select("fetched_at", F.lit(zone).alias("zone"))
        for zone, store in stores.items()
    )
    count_cols = {
        QUARANTINE: "unreadable",
        VIOLATIONS: "violations",
        REJECTS: "rejected",
        BRONZE: "bronze_rows",
    }
    counts = stored_rows.groupBy("fetched_at").agg(
        *[
            F.count_if(F.col("zone") == zone).alias(count_cols[zone])
            for zone in count_cols
        ]
    )
    return runs.join(counts, "fetched_at", "left").fillna(0, list(count_cols.values()))


def environment_daily_run(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run the daily environment job and report ingestion counts and current silver row counts per source and day."""
    datasets = run_job(
        "environment_daily", LandingZone(spark, landing_dir), Lake(spark, lake_root)
    )
    runs = union_by_name(map(run_accounts, datasets)).withColumn(
        "silver_rows", F.expr("IF(is_current, silver_rows, 0)")
    )
    count_cols = ("responses", "unreadable", "violations", "bronze_rows", "silver_rows")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return runs.groupBy("source_name", utc_date("fetched_at").alias("run_date")).agg(
        *sum_exprs
    )


def infrastructure_weekly_run(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run the weekly infrastructure job and reconcile each run's record count with its rejected and silver rows."""
    datasets = run_job(
        "infrastructure_weekly", LandingZone(spark, landing_dir), Lake(spark, lake_root)
    )
    return union_by_name(map(run_accounts, datasets)).selectExpr(
        "source_name",
        "fetched_at",
        "silver_version",
        "bronze_rows + rejected AS records",
        "violations",
        "rejected",
        "silver_rows",
    )


def energy_daily_run(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run the daily energy job and count runs, failed runs and bronze rows per source and day."""
    carbon, gas = run_job(
        "energy_daily", LandingZone(spark, landing_dir), Lake(spark, lake_root)
    )

    def count_rows_per_run(
        dataset: Dataset, landed_rows: DataFrame, *run_keys: str
    ) -> DataFrame:
        flagged_dfs = [
            landed_rows.selectExpr(*run_keys, "0 AS stored"),
            dataset.bronze.read().selectExpr(*run_keys, "1 AS stored"),
        ]
        counts = (
            union_by_name(flagged_dfs)
            .groupBy(*run_keys)
            .agg(F.sum("stored").alias("stored"))
        )
        return counts.select(
            F.lit(dataset.name).alias("source_name"), "fetched_at", "stored"
        )

    poll_counts = count_rows_per_run(carbon, carbon.polls, "fetched_at", "poll_id")
    runs = union_by_name(
        [poll_counts, count_rows_per_run(gas, gas.landed(), "fetched_at")]
    )
    # A successful run of either source stores at least one row, so zero rows means failure.
    return runs.groupBy("source_name", utc_date("fetched_at").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("stored") == 0).alias("failed_runs"),
        F.sum("stored").alias("bronze_rows"),
    )
