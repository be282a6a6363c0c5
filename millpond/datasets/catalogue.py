"""A city's catalogue of datasets, flattened to one row per downloadable resource."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.datasets.json_feeds import FeedDataset
from millpond.functions import jsonvalue as js
from millpond.functions.times import zulu_date
from millpond.sources.feeds import CATALOGUE
from millpond.sources.responses import RECORD_ID

# Dataset and resource fields to extract, in output column order.
_DATASET_STRING_FIELDS = """
    id title description author author_email maintainer maintainer_email licence licence_notes update_frequency
    slug state createdAt updatedAt london_smallest_geography
""".split()
_LIST_FIELDS = ("tags", "topics")
_RESOURCE_STRING_FIELDS = (
    "title",
    "format",
    "url",
    "description",
    "check_hash",
    "check_size",
    "check_timestamp",
)

_DATE_FIELDS = ("createdAt", "updatedAt")


class Catalogue(FeedDataset):
    feed = CATALOGUE

    def to_bronze(self, records: DataFrame) -> DataFrame:
        """Flatten records to string columns, filling missing values with ''.

        A dataset without resources keeps one row, with null resource columns.
        """
        key_columns = ["fetched_at", *RECORD_ID]
        datasets = records.select(
            *key_columns,
            js.unpack(
                "record", *_DATASET_STRING_FIELDS, *_LIST_FIELDS, "shares", "resources"
            ),
        ).select(
            *key_columns,
            js.text_columns(*_DATASET_STRING_FIELDS, default=""),
            *[
                F.concat_ws(", ", js.to_text_array(js.elements(name))).alias(name)
                for name in _LIST_FIELDS
            ],
            js.text_columns("shares", default=""),
            "resources",
        )
        dataset_columns = [name for name in datasets.columns if name != "resources"]
        resource_columns = {f"resource_{key}": key for key in _RESOURCE_STRING_FIELDS}
        resources = (
            datasets.select(
                *dataset_columns,
                F.explode_outer(js.members("resources")).alias(
                    "resource_id", "resource"
                ),
            )
            .select("*", js.unpack("resource", **resource_columns))
            .select(
                *dataset_columns,
                "resource_id",
                js.text_columns(*resource_columns, default=""),
            )
        )
        return resources.withColumns(
            {
                name: F.expr(f"IF(resource_id IS NULL, NULL, {name})")
                for name in resource_columns
            }
        )

    def to_silver(self, bronze_df: DataFrame) -> DataFrame:
        return bronze_df.withColumns({name: zulu_date(name) for name in _DATE_FIELDS})


def catalogue_job(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the catalogue and return silver: one row per resource in the latest run, with parsed dates."""
    return Catalogue.run(spark, landing_dir, lake_root).read_silver()
