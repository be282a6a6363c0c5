"""Helpers for creating small metadata DataFrames and for unioning and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millpond.storage.folders import file_size

_SMALL_BYTES_PER_CORE = 4 * 2**20


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


def create_frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small metadata DataFrame. Using Arrow embeds the rows in the query plan and avoids a Python task."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return (
        spark.createDataFrame(table, schema)
        if table.num_rows
        else empty_frame(spark, schema)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_schema(
    spark: SparkSession, dfs: Sequence[DataFrame], ddl: str
) -> DataFrame:
    """Union DataFrames by name and conform the result to the ``ddl`` schema and column order. ``dfs`` may be empty."""
    return (
        union_by_name(dfs).to(StructType.fromDDL(ddl))
        if dfs
        else empty_frame(spark, ddl)
    )


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are returned unchanged.

    Documents compress so well that a single row group, which Spark cannot split, may take minutes to parse. If
    ``partition_cols`` are given, rows are range-partitioned on them so that a write partitioned by those columns
    produces few files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not _is_small_scan(df, num_cores):
        return df
    return (
        df.repartitionByRange(num_cores, *partition_cols)
        if partition_cols
        else df.repartition(num_cores)
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce sparse partitions to at most one per core to avoid writing many small files."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _is_small_scan(df: DataFrame, num_cores: int) -> bool:
    num_splits = df.rdd.getNumPartitions()
    if not num_cores <= num_splits <= 2 * num_cores:
        return num_splits < num_cores
    # Spark creates one split per core even for a small file, and all but one may be empty.
    files = df.inputFiles()
    sizes = (file_size(df.sparkSession, uri) for uri in files)
    return len(files) < num_cores and sum(sizes) < num_cores * _SMALL_BYTES_PER_CORE
