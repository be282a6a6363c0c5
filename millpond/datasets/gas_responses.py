"""Raw responses from the gas source, parsed into rows with the schema of the landed gas flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.base import Dataset, IngestResult
from millpond.datasets.json_feeds import get_record_findings
from millpond.functions import jsonvalue as js
from millpond.operators.keyed import join_lookup
from millpond.operators.numbering import with_offset
from millpond.operators.runs import Run
from millpond.sources.feeds import GAS_FIELDS, GAS_KEYS, GAS_RESPONSES
from millpond.sources.responses import RECORD_ID, validate_records
from millpond.storage.scratch import Materializer


def extract_gas_fields(records: DataFrame) -> DataFrame:
    """Replace ``record`` with a string column per source field. The quantity stays JSON, so "7" differs from 7."""
    passthrough_columns = records.drop("record").columns
    return records.select(*passthrough_columns, js.unpack("record", **GAS_KEYS)).select(
        *passthrough_columns,
        js.text_columns(*[name for name in GAS_FIELDS if name != "value_json"]),
        js.to_json("value_json").alias("value_json"),
    )


class GasResponses(Dataset):
    """Types are validated strictly, but every record of a readable response is stored, even if it has violations."""

    name = GAS_RESPONSES.table

    def landed(self) -> DataFrame:
        return self.landing.responses(GAS_RESPONSES)

    def intake(self, runs: Sequence[Run], materialize: Materializer) -> IngestResult:
        validated = materialize(
            extract_gas_fields(validate_records(self.rows_of(runs), GAS_RESPONSES))
        )
        records = validated.filter(F.isnotnull("pos"))
        rows = join_lookup(
            records, self._lines_before(records, runs), ["response_id"]
        ).select(
            *RECORD_ID,
            (F.col("offset") + F.col("pos") + 1).alias("line_id"),
            "fetched_at",
            *GAS_FIELDS,
            F.size("violations").cast("bigint").alias("violations"),
        )
        return IngestResult(rows, get_record_findings(validated))

    def _lines_before(self, records: DataFrame, runs: Sequence[Run]) -> DataFrame:
        """Return each response's row offset: the number of preceding records across incoming and stored runs.

        A late-arriving response has a higher id than all others, so it never changes the line ids of stored rows.
        """
        response_ids = records.select("response_id")
        run_timestamps = {run.fetched_at for run in runs}
        if other_snapshots := [
            snapshot
            for snapshot in self.bronze.snapshots()
            if snapshot.run.fetched_at not in run_timestamps
        ]:
            response_ids = response_ids.union(
                self.bronze.read(other_snapshots).select("response_id")
            )
        return with_offset(
            response_ids.groupBy("response_id").count(), "count", ["response_id"]
        ).drop("count")


def gas_response_landing(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store the records of all raw gas responses as numbered rows, and return them with their violation counts."""
    return GasResponses.run(spark, landing_dir, lake_root).bronze.read()
