"""Dataset catalogue reports: snapshot diffs, duplicate resources and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions import jsonvalue as js
from millpond.functions.text import whole_number
from millpond.operators.changes import compare_runs
from millpond.operators.graph import find_roots
from millpond.operators.keyed import last_per_key
from millpond.sources.feeds import CATALOGUE
from millpond.sources.landing import LandingZone
from millpond.sources.responses import RECORD_ID, read_records

COMPARED_FIELDS = ("url", "title", "format", "check_hash", "check_size")


def _read_datasets(landing: LandingZone, field: str, newest_only: bool) -> DataFrame:
    """Read ``field`` from the last record per run and ``dataset_id``. Null IDs collapse to one row per run."""
    id_cols = ["fetched_at", *RECORD_ID]
    unpacked = read_records(landing, CATALOGUE, newest_only).select(
        *id_cols, js.unpack("record", field, dataset_id="id")
    )
    datasets = unpacked.select(*id_cols, js.text_columns("dataset_id"), field)
    return last_per_key(datasets, ["dataset_id", "fetched_at"], RECORD_ID)


def _read_resources(landing: LandingZone, *fields: str, newest_only: bool) -> DataFrame:
    """Read the given fields of each resource as strings. A dataset without resources yields one row of null fields."""
    id_cols = ["fetched_at", "dataset_id", "resource_id"]
    return (
        _read_datasets(landing, "resources", newest_only)
        .select(
            "*",
            F.explode_outer(js.members("resources")).alias("resource_id", "resource"),
        )
        .select(*id_cols, js.unpack("resource", *fields))
        .select(*id_cols, js.text_columns(*fields))
    )


def catalogue_snapshot_diff(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the resources added, removed or changed between consecutive catalogue runs."""
    resources = _read_resources(
        LandingZone(spark, landing_dir), *COMPARED_FIELDS, newest_only=False
    )
    return compare_runs(resources, ["dataset_id", "resource_id"]).selectExpr(
        "fetched_at",
        "dataset_id",
        "resource_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.check_hash AS old_hash",
        "new.check_hash AS new_hash",
    )


def catalogue_duplicate_resources(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find duplicate files in the current catalogue by hash and report their redundant bytes."""
    resources = _read_resources(
        LandingZone(spark, landing_dir), "check_hash", "check_size", newest_only=True
    )
    hashed_resources = resources.filter("dataset_id IS NOT NULL AND check_hash != ''")
    size_bytes = whole_number("check_size")
    file_stats = hashed_resources.groupBy("check_hash").agg(
        F.count("*").alias("copies"),
        F.count_distinct("dataset_id").alias("datasets"),
        F.min("dataset_id").alias("first_dataset_id"),
        F.coalesce(F.sum(size_bytes) - F.max(size_bytes), F.lit(0)).alias(
            "redundant_bytes"
        ),
    )
    return file_stats.filter(F.col("copies") > 1)


def catalogue_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trace each current dataset's lineage to a root, a dangling parent reference or a cycle."""
    datasets = _read_datasets(
        LandingZone(spark, landing_dir), "parent", newest_only=True
    ).filter(F.isnotnull("dataset_id"))
    parent_id = F.when(js.text("parent") != "", js.text("parent"))
    return find_roots(
        datasets.select(F.col("dataset_id").alias("node"), parent_id.alias("parent"))
    ).selectExpr(
        "node AS dataset_id",
        "CASE WHEN top IS NULL THEN 'cycle' WHEN top_parent IS NULL THEN 'rooted' ELSE 'dangling' END AS status",
        "top AS top_id",
        "CAST(depth AS int) AS depth",
    )
