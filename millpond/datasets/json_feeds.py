"""Base classes and helpers for datasets whose source returns JSON with a declared schema."""

from abc import abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.datasets.base import IngestResult, SilverDataset
from millpond.functions import jsonvalue as js
from millpond.functions.columns import quoted
from millpond.functions.text import whole_number
from millpond.operators.cells import expand_map
from millpond.operators.runs import Run
from millpond.sources.feeds import Feed
from millpond.sources.responses import (
    RECORD_ID,
    explode_validated_records,
    select_unreadable_responses,
    explode_violations,
    with_violations,
)
from millpond.storage.lake import QUARANTINE, VIOLATIONS
from millpond.storage.scratch import Materializer
from millpond.validation.shapes import INTEGER, NUMBER, STRING, Object, Shape


def get_response_findings(
    validated: DataFrame, *id_columns: str
) -> dict[str, DataFrame]:
    violations = explode_violations(validated, "fetched_at", "response_id", *id_columns)
    return {VIOLATIONS: violations, QUARANTINE: select_unreadable_responses(validated)}


def get_record_findings(validated: DataFrame) -> dict[str, DataFrame]:
    """Return violations and quarantined responses from ``validate_records`` output, ignoring any extra columns."""
    return get_response_findings(
        validated.select("response_id", "fetched_at", "body", "records", "violations")
    )


def drop_parsed_bodies(responses: DataFrame) -> DataFrame:
    """Set ``body`` to null for parsed responses, since only quarantined responses still need it."""
    return responses.withColumn("body", F.when(F.isnull("records"), F.col("body")))


class FeedDataset(SilverDataset):
    """Validates each response against the feed's schema, quarantines unreadable ones and retains all records."""

    feed: Feed

    @property
    def name(self) -> str:
        return self.feed.name

    @abstractmethod
    def to_bronze(self, records: DataFrame) -> DataFrame:
        """Build bronze rows from the ``fetched_at``, ``response_id``, ``pos`` and ``record`` columns."""

    def landed(self) -> DataFrame:
        return self.landing.responses(self.feed)

    def intake(self, runs: Sequence[Run], materialize: Materializer) -> IngestResult:
        validated = materialize(
            drop_parsed_bodies(with_violations(self.rows_of(runs), self.feed))
        )
        return IngestResult(
            self.to_bronze(explode_validated_records(validated)),
            get_response_findings(validated),
        )


class FlatFeedDataset(FeedDataset):
    """A feed whose tables are derived entirely from its declared schema.

    Bronze has a column per declared field under the source's name, and keeps undeclared fields in ``other_fields``.
    String fields are stored as text and all others as JSON, so no source data is lost. Silver has normalized
    column names, typed numeric columns, and nested objects flattened into columns.
    """

    def to_bronze(self, records: DataFrame) -> DataFrame:
        non_string_keys = [
            field.key for field in self.feed.record.fields if field.shape != STRING
        ]

        def serialize_value(key: Column, value: Column) -> Column:
            return F.when(key.isin(non_string_keys), js.to_json(value)).otherwise(
                js.text(value)
            )

        cells = F.transform_values(js.members("record"), serialize_value)
        rows = records.select("fetched_at", *RECORD_ID, cells.alias("cells"))
        return expand_map(rows, self.feed.record.keys, keep_others=True)

    def to_silver(self, bronze: DataFrame) -> DataFrame:
        columns = []
        for field in self.feed.record.fields:
            if field.shape == STRING:
                columns.append(F.expr(f"{quoted(field.key)} AS {quoted(field.alias)}"))
            else:
                columns.extend(
                    _build_typed_columns(
                        field.shape, js.parse(quoted(field.key)), field.alias
                    )
                )
        return bronze.select("fetched_at", *RECORD_ID, *columns)


def _build_typed_columns(shape: Shape, value: Column, name: str) -> Iterator[Column]:
    if isinstance(shape, Object):
        for field in shape.fields:
            yield from _build_typed_columns(
                field.shape, js.field(value, field.key), f"{name}_{field.alias}"
            )
    elif shape == NUMBER:
        yield js.parse_number_lenient(value).alias(name)
    elif shape == INTEGER:
        yield whole_number(js.text(value)).alias(name)
    else:
        yield js.text(value).alias(name)
