"""File format detection and executor-side decoding for downloaded files.

Workbooks and archives are not splittable, so Spark parallelizes across files and decodes each in a single task.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millpond.session import register_pickle_by_value

WORKBOOK_SUFFIXES = (".xlsx", ".xls", ".xlsm")
FILE_ID = ["file_id", "source_name", "fetched_at"]
ROW_ID = ["fetched_at", "file_id", "row_no"]

# Output schema of all tabular readers. Each file has one report row with a null ``row_no`` and either a ``problem``
# or its ``headers`` and ``row_count``. All other rows are data rows, where ``cells`` maps each header to its text.
TABULAR_SCHEMA = """
    problem string, headers array<string>, row_count bigint, row_no int, cells map<string, string>, ragged boolean"""

# Exceptions raised by the zip and XML readers for truncated, corrupt, encrypted or wrong-format content.
CORRUPT_FILE_ERRORS = (
    *(zipfile.BadZipFile, zlib.error, lzma.LZMAError),
    *(
        SyntaxError,
        LookupError,
        ValueError,
        OverflowError,
        EOFError,
        RuntimeError,
        OSError,
    ),
)

_ROWS_PER_BATCH = 5_000


def content_text() -> Column:
    """Return the file content as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("content").cast("string"))


def has_suffix(*suffixes: str) -> Column:
    file_name = F.lower("file_name")
    return F.exists(F.lit(list(suffixes)), lambda suffix: F.endswith(file_name, suffix))


def file_format() -> Column:
    """Infer the format (workbook, csv or json) from the ``file_name`` suffix, ignoring case.

    Defaults to json, because JSON is often served without a suffix.
    """
    return (
        F.when(has_suffix(*WORKBOOK_SUFFIXES), "workbook")
        .when(has_suffix(".csv"), "csv")
        .otherwise("json")
    )


def select_file_reports(decoded_df: DataFrame) -> DataFrame:
    """Select each file's report row from a tabular reader's output."""
    return decoded_df.where(F.isnull("row_no")).drop("row_no", "cells", "ragged")


def select_data_rows(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(F.isnotnull("row_no")).select(*ROW_ID, "cells")


def select_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(F.isnotnull("problem")).select(
        *FILE_ID, F.col("problem").alias("reason")
    )


def open_archive(content: bytes | None) -> zipfile.ZipFile:
    """Open a zip archive and verify the checksum of every member."""
    archive = zipfile.ZipFile(io.BytesIO(content or b""))
    if corrupt_member := archive.testzip():
        raise zipfile.BadZipFile(f"{corrupt_member} is damaged")
    return archive


def iter_validated[Item](read_items: Callable[[], Iterator[Item]]) -> Iterator[Item]:
    """Exhaust ``read_items`` to surface any errors up front, then return an iterator over its items.

    Large files are read twice rather than buffered in memory.
    """
    items = read_items()
    first_batch = list(islice(items, _ROWS_PER_BATCH))
    return read_items() if sum(1 for _ in items) else iter(first_batch)


def decode(
    frame: DataFrame,
    decoder: Callable[..., Iterable[dict]],
    inputs: Sequence[str],
    keep: Sequence[str],
    ddl: str,
) -> DataFrame:
    """Apply ``decoder`` to the ``inputs`` columns of each row.

    Each dict it yields becomes an output row: the ``keep`` columns followed by the fields declared in ``ddl``.
    """
    register_pickle_by_value(decode)
    register_pickle_by_value(decoder)
    decoded_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoder_args = (
                [value.as_py() for value in values]
                for values in zip(*batch.select(inputs).columns)
            )
            rows = (
                (source_index, row)
                for source_index, values in enumerate(decoder_args)
                for row in decoder(*values)
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                source_indices, decoded_rows = zip(*chunk)
                passthrough = batch.select(keep).take(list(source_indices))
                decoded = pa.RecordBatch.from_pylist(decoded_rows, arrow_schema)
                yield pa.RecordBatch.from_arrays(
                    passthrough.columns + decoded.columns, [*keep, *arrow_schema.names]
                )

    output_schema = StructType(
        frame.select(*keep).schema.fields + decoded_schema.fields
    )
    return frame.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(
        decode_batches, output_schema.toNullable()
    )
