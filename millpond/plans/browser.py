"""Table browser: preview a table version and inspect its column profile, missing values and history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.operators.ddl import create_table_statement
from millpond.operators.frames import union_with_schema
from millpond.operators.profile import PREVIEW_ROWS, profile_columns, missing_values
from millpond.plans.publishing import publish_weekly
from millpond.session import map_concurrently
from millpond.sources.landing import LandingZone
from millpond.storage.lake import MIRROR, REPORTS, SILVER, Lake
from millpond.storage.summary import TableSummary
from millpond.storage.tables import Commit, VersionedTable

_REPORT_SCHEMA = """
    version bigint, column_name string, ordinal int, data_type string,
    row_count bigint, non_null bigint, missing bigint, is_latest boolean"""


@dataclass(frozen=True)
class TableView:
    """A view of one table version. Its DataFrames are lazily evaluated, so only those that are used are computed."""

    name: str
    table: VersionedTable
    commit: Commit

    def rows(self) -> DataFrame:
        return self.table.read(self.commit.version)

    def preview(self) -> DataFrame:
        return self.rows().limit(PREVIEW_ROWS)

    def columns(self) -> DataFrame:
        return profile_columns(self.rows())

    def missing_values(self) -> DataFrame:
        return missing_values(self.rows())

    def files(self) -> DataFrame:
        return self.table.files().filter(F.col("version") == self.commit.version)

    def history(self) -> DataFrame:
        return self.table.history()

    def summary(self) -> TableSummary:
        return TableSummary.of(self.name, self.commit)

    def ddl(self) -> str:
        return create_table_statement(self.name, self.commit.schema)


def browse(
    lake: Lake, name: str, version: int | None = None, zone: str = SILVER
) -> TableView:
    """Open a version of a table, the latest by default. Raises ``NoDataError`` if there is no such version."""
    table = lake.table(name, zone)
    return TableView(name, table, table.describe(version))


def table_browser_report(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str | None = None,
    name: str = "fault_rows",
) -> DataFrame:
    """Publish a landed table week by week, and profile the columns of every version, newest first.

    The latest version's preview and the history are stored as report tables.
    """
    lake = Lake(spark, lake_root)
    publish_weekly(LandingZone(spark, landing_dir), lake, name)
    versions = (
        lake.table(name, MIRROR).versions() if name in lake.table_names(MIRROR) else []
    )
    views = [browse(lake, name, version, MIRROR) for version in versions]
    if views:
        reports = {
            f"{name}.preview": views[0].preview(),
            f"{name}.history": views[0].history(),
        }
        map_concurrently(
            spark,
            lambda table_name: lake.table(table_name, REPORTS).write(
                reports[table_name]
            ),
            reports,
        )
    profile_dfs = [
        view.columns().withColumns(
            {
                "version": F.lit(view.commit.version),
                "is_latest": F.lit(view is views[0]),
            }
        )
        for view in views
    ]
    return union_with_schema(spark, profile_dfs, _REPORT_SCHEMA)
