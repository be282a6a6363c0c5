"""Load a folder of downloaded files into the landing zone as a single run of a source.

Fetching is left to an external tool suited to the publisher, which must write one file per response or download.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.datasets.gas_responses import extract_gas_fields
from millpond.errors import RunRefusedError
from millpond.operators.keyed import join_lookup
from millpond.operators.numbering import with_offset
from millpond.sources.feeds import CARBON_INTENSITY, FEEDS, GAS_RESPONSES
from millpond.sources.files import content_text
from millpond.sources.landing import LandingZone
from millpond.sources.registry import Registry
from millpond.sources.responses import with_records
from millpond.storage.scratch import workspace


def land_folder(
    landing: LandingZone, source_name: str, folder: str, fetched_at: datetime
) -> None:
    """Append a folder's files to the source's landing table, continuing the table's id sequence in path order.

    The source must be registered. JSON feeds land as responses, gas flows as rows, and all others as files.
    """
    source = Registry(landing)[source_name]
    files_df = landing.spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).withColumns(
        {"source_name": F.lit(source.source_name), "fetched_at": F.lit(fetched_at)}
    )
    if source_name == GAS_RESPONSES.name:
        _land_gas_rows(landing, files_df)
    elif source_name in FEEDS:
        table_name = FEEDS[source_name].table
        responses_df = _assign_ids(
            files_df, "response_id", _next_id(landing, table_name, "response_id")
        )
        if table_name == CARBON_INTENSITY.table:
            responses_df = responses_df.withColumn(
                "poll_id", F.lit(_next_id(landing, table_name, "poll_id"))
            )
        landing.append(table_name, responses_df.withColumn("body", content_text()))
    else:
        numbered_df = _assign_ids(
            files_df, "file_id", _next_id(landing, "landed_files", "file_id")
        )
        landing.append(
            "landed_files",
            numbered_df.withColumn("file_name", F.substring_index("path", "/", -1)),
        )


def _land_gas_rows(landing: LandingZone, files_df: DataFrame) -> None:
    """Append gas records as rows. Reject the whole run if a response is unparseable, as the table cannot store it."""
    with workspace() as materializer:
        responses_df = files_df.select(
            "path", "fetched_at", content_text().alias("body")
        )
        pages_df = materializer(
            with_records(responses_df, GAS_RESPONSES)
            .drop("body")
            .withColumn("rows", F.array_size("records"))
        )
        if invalid_page := pages_df.filter(F.isnull("rows")).select("path").first():
            raise RunRefusedError(
                f"{invalid_page.path} has no list under {GAS_RESPONSES.record_key}"
            )
        numbered_df = _assign_ids(
            pages_df,
            "first_id",
            _next_id(landing, GAS_RESPONSES.name, "line_id"),
            rows="rows",
        )
        records_df = numbered_df.select(
            "first_id", "fetched_at", F.posexplode("records").alias("pos", "record")
        )
        lines_df = records_df.withColumn("line_id", F.col("first_id") + F.col("pos"))
        landing.append(GAS_RESPONSES.name, extract_gas_fields(lines_df))


def _next_id(landing: LandingZone, table_name: str, id_column: str) -> int:
    max_id = (
        landing.table(table_name).agg(F.max(id_column)).first()[0]
        if landing.has_table(table_name)
        else None
    )
    return (max_id or 0) + 1


def _assign_ids(
    files_df: DataFrame, id_column: str, first_id: int, rows: str | None = None
) -> DataFrame:
    """Assign each file a sequential id, or the start of an id range if ``rows`` names a row count column."""
    id_counts_df = files_df.select(
        "path", (F.col(rows) if rows else F.lit(1)).alias("ids")
    )
    ids_df = with_offset(id_counts_df, "ids", ["path"]).select(
        "path", (F.col("offset") + first_id).alias(id_column)
    )
    return join_lookup(files_df, ids_df, ["path"])
