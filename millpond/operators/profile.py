"""Table profiling. Each profile runs a single aggregation over all columns, regardless of the column count."""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.columns import quoted, sql_string

PREVIEW_ROWS = 100

# 2**14 buckets give a standard error of 0.8% in 16 KB per column.
_SKETCH_BUCKETS_LOG2 = 14


def preview(
    df: DataFrame, order_by: Sequence[Column], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``num_rows`` rows, numbered from 1. Each task keeps only its own top rows, avoiding a full sort."""
    top_df = df.orderBy(*order_by).limit(num_rows)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type, and non-null and missing counts. Null and NaN count as missing."""

    def build_stats_expr(ordinal: int, name: str, data_type: str) -> str:
        value_expr = (
            f"nanvl({quoted(name)}, NULL)"
            if data_type in ("float", "double")
            else quoted(name)
        )
        return f"""struct(
            {sql_string(name)} AS column_name, {ordinal} AS ordinal, {sql_string(data_type)} AS data_type,
            count(*) AS row_count, count({value_expr}) AS non_null)"""

    stats_sql = ", ".join(
        build_stats_expr(ordinal, *column)
        for ordinal, column in enumerate(df.dtypes, start=1)
    )
    profile_df = df.agg(F.expr(f"array({stats_sql})").alias("columns")).select(
        F.inline("columns")
    )
    return profile_df.withColumn("missing", F.col("row_count") - F.col("non_null"))


def missing_values(df: DataFrame) -> DataFrame:
    """Return the count and share of missing values for each column that has any."""
    missing_df = profile_columns(df).filter(F.col("missing") > 0)
    share = F.try_divide("missing", "row_count")
    return missing_df.select(
        "column_name", "data_type", "row_count", "missing", share.alias("missing_share")
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct non-null values."""

    def build_stats_expr(name: str) -> str:
        return f"""struct(
            {sql_string(name)} AS column_name, count({quoted(name)}) AS non_null,
            hll_sketch_estimate(hll_sketch_agg({quoted(name)}, {_SKETCH_BUCKETS_LOG2})) AS approx_distinct)"""

    # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise skip.
    hash_exprs = [
        f"nvl2({name}, xxhash64({name}), NULL) AS {name}"
        for name in map(quoted, df.columns)
    ]
    stats_sql = ", ".join(map(build_stats_expr, df.columns))
    return (
        df.selectExpr(*hash_exprs)
        .agg(F.expr(f"array({stats_sql})").alias("columns"))
        .select(F.inline("columns"))
    )


def find_frequent_values(
    df: DataFrame, min_share: float = 0.02, max_error: float = 0.005
) -> DataFrame:
    """Find the values in each string column that occur in at least ``min_share`` of the rows, in a single pass.

    Each Arrow batch reports only values whose share of the batch exceeds ``max_error``, so counts are underestimated
    by at most ``max_error`` of all rows and never overestimated. Every value at or above ``min_share`` is returned,
    none below ``min_share - max_error`` is, and the shuffle stays small even for a column of unique ids.
    """
    if not 0 <= max_error < min_share:
        raise ValueError("The error must be smaller than the share")

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                counts = column.drop_null().value_counts()
                frequent = counts.filter(
                    pc.greater(counts.field("counts"), max_error * batch.num_rows)
                )
                totals.update(
                    {
                        (name, entry["values"]): entry["counts"]
                        for entry in frequent.to_pylist()
                    }
                )
        if totals:
            rows = [
                {"column_name": name, "value": value, "seen": count}
                for (name, value), count in totals.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    partial_counts_df = df.mapInArrow(
        count_partition_values, "column_name string, value string, seen bigint"
    )
    totals_df = partial_counts_df.groupBy("column_name", "value").agg(
        F.sum("seen").alias("approx_count")
    )
    return totals_df.filter(
        F.col("approx_count") >= (min_share - max_error) * df.agg(F.count("*")).scalar()
    )
