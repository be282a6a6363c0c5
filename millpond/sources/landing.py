"""The landing zone: Parquet tables where fetchers write raw responses, files and rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millpond.sources.feeds import FAULT_HEADERS, GAS_FIELDS, SHARED_TABLE, Feed
from millpond.storage.folders import Folder

MAX_BYTES_PER_TRIGGER = str(256 * 2**30)


def _string_columns_ddl(column_names) -> str:
    return ", ".join(f"{name.lower()} string" for name in column_names)


_RESPONSE_SCHEMA = "response_id bigint, fetched_at timestamp, body string"

SCHEMAS = {
    "gas_flows": f"line_id bigint, fetched_at timestamp, {_string_columns_ddl(GAS_FIELDS)}",
    "gas_watchlist": "point_direction string, remark string",
    "fault_rows": f"row_id bigint, fetched_at timestamp, {_string_columns_ddl(FAULT_HEADERS)}",
    "area_features": """
        feature_id bigint, gsscode string, name1_text string, name1_language string, name2_text string,
        name2_language string, areahectares double, geometry_area_m double, geom binary""",
    "carbon_responses": "response_id bigint, poll_id bigint, fetched_at timestamp, body string",
    "flood_statements": _RESPONSE_SCHEMA,
    "charge_registry": _RESPONSE_SCHEMA,
    "catalogue_exports": _RESPONSE_SCHEMA,
    "trade_exports": _RESPONSE_SCHEMA,
    "gas_responses": _RESPONSE_SCHEMA,
    SHARED_TABLE: "response_id bigint, source_name string, fetched_at timestamp, body string",
    "landed_files": "file_id bigint, source_name string, fetched_at timestamp, file_name string, content binary",
    "feed_registry": """
        source_name string, url string, asset_group string, job_name string, cadence string, check_mode string,
        sheet_name string""",
}

FLAT_TABLES = ("gas_flows", "fault_rows", "area_features")


class LandingZone:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a folder of files.

    All reads use the declared schema to avoid a schema inference pass.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, str(path))

    def schema(self, name: str) -> str:
        return SCHEMAS[name]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name).path)

    def has_table(self, name: str) -> bool:
        return self._location(name).exists()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, dropping columns that are not in its schema."""
        df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
            self._location(name).path, mode="append"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER
        )
        # Spark streams only folders and globs; the braces form a glob that also matches a single file. Copied files
        # keep their original modification time, and the default maxFileAge would skip those older than a week.
        return reader.option("maxFileAge", "36500d").parquet(
            (self.root / f"{{{name}.parquet}}").path
        )

    def responses(self, feed: Feed) -> DataFrame:
        """Return all responses for a JSON feed."""
        responses_df = self.table(feed.table)
        if feed.table == SHARED_TABLE:
            return responses_df.filter(F.col("source_name") == feed.name).drop(
                "source_name"
            )
        return responses_df

    def files(self, source_name: str) -> DataFrame:
        """Return all downloaded files for a source."""
        return self.table("landed_files").filter(F.col("source_name") == source_name)

    def _location(self, name: str) -> Folder:
        return self.root / f"{name}.parquet"
