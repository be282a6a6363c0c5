"""JSON file formats: arrays of records in downloaded files, and JSON Lines, which Spark can split across tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions import jsonvalue as js
from millpond.functions.columns import project_once
from millpond.sources.responses import RECORD_ID


def explode_json_lists(df: DataFrame, is_json: Column, json_column: str) -> DataFrame:
    """Explode each JSON file's row in a ``files.TABULAR_SCHEMA`` DataFrame into a report row and data rows.

    A JSON file must contain a single array. Its data rows also carry the array element in ``record``, which is null
    in all other rows.
    """
    parsed_df = df.select(
        "*", project_once(records=js.parse_list(js.tag(json_column)))
    ).drop(json_column)
    # Counting in the same projection as the explode would copy the whole array into every output row.
    counted_df = parsed_df.withColumn(
        "row_count", F.coalesce("row_count", F.array_size("records"))
    )
    # Prepend a null placeholder, which becomes the file's report row.
    entries = F.posexplode(
        F.concat(F.array(F.lit(None)), F.coalesce("records", F.array()))
    )
    parse_error = F.when(
        is_json & F.isnull("row_count"), "no complete JSON list in UTF-8"
    )
    return (
        counted_df.select(
            *counted_df.drop("records").columns, entries.alias("place", "record")
        )
        .withColumns(
            {
                "problem": F.coalesce("problem", parse_error),
                "row_no": F.coalesce("row_no", F.nullif("place", F.lit(0))),
                "cells": F.coalesce("cells", js.member_texts("record")),
            }
        )
        .drop("place")
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one line per record to a new folder. Records are embedded as JSON, preserving all fields and types."""
    record_json = F.coalesce(js.to_json("record"), F.lit("null"))
    df.select(
        F.format_string(
            '{"response_id":%d,"pos":%d,"record":%s}', *RECORD_ID, record_json
        )
    ).write.text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read records written by ``write_json_lines``."""
    parsed_df = spark.read.text(path).select(
        js.unpack(js.parse("value"), *RECORD_ID, "record")
    )
    return parsed_df.selectExpr(
        "bigint(response_id) AS response_id", "int(pos) AS pos", "record"
    )
