"""Globally ordered running totals and fixed-size batches, without shuffling a whole group to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.columns import let
from millpond.storage.scratch import Materializer, materialize

BATCH_SIZE = 2_000


def with_offset(
    df: DataFrame,
    weight_col: str,
    order_cols: Sequence[str],
    within: Sequence[str] = (),
    keep: Materializer = materialize,
) -> DataFrame:
    """Add ``offset``, the running total of ``weight_col`` over the preceding rows in the same group.

    Rows are range-partitioned, and each partition's local running total is added to the total of earlier partitions.
    The partitions are materialized with ``keep`` because Spark resamples range boundaries for each job that reads them.
    """
    partitioned_df = keep(
        df.repartitionByRange(*within, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    def sum_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(weight_col).over(window), F.lit(0))

    partition_key = [*within, "slice"]
    partition_offsets_df = (
        partitioned_df.groupBy(*partition_key)
        .agg(F.sum(weight_col).alias(weight_col))
        .select(*partition_key, sum_preceding(within, ["slice"]).alias("slice_start"))
    )
    return (
        partitioned_df.join(partition_offsets_df, partition_key)
        .withColumn(
            "offset", F.col("slice_start") + sum_preceding(partition_key, order_cols)
        )
        .select(*df.columns, "offset")
    )


def with_batch_number(
    df: DataFrame,
    order_cols: Sequence[str],
    num_partitions: int,
    size: int = BATCH_SIZE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``batch_number``. Every batch in a group except the last has exactly ``size`` rows.

    ``order_cols`` must be non-null and unique within each group. Only the sort key is ranked, to split the data into
    about ``num_partitions`` ranges aligned to batch boundaries. The full rows are then shuffled once, keeping each
    batch in a single partition.
    """
    if size < 1:
        raise ValueError(f"A batch must hold at least one row, not {size}")
    sort_key = [*within, *order_cols]
    ranked_df = with_offset(
        df.select(*sort_key, F.lit(1).alias("rows")), "rows", order_cols, within
    )
    rows_per_range = size * (df.count() // (size * num_partitions) + 1)
    sorted_starts = F.sort_array(
        F.collect_list(F.struct(F.struct(*sort_key).alias("key"), "offset"))
    )
    # This array has at most one entry per partition plus one per group, regardless of the row count.
    range_bounds = (
        ranked_df.filter(F.col("offset") % rows_per_range == 0)
        .agg(sorted_starts)
        .scalar()
    )

    def find_range(bounds: Column) -> Column:
        def binary_search_step(index: Column, bit: Column) -> Column:
            candidate = index + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                F.get(bounds, candidate)["key"] <= F.struct(*sort_key), candidate
            ).otherwise(index)

        def build_range_info(index: Column) -> Column:
            return F.struct(
                index.alias("stretch"),
                F.get(bounds, index)["offset"].alias("stretch_offset"),
            )

        bits = F.sequence(F.log2(F.size(bounds) + 1).cast("int"), F.lit(0))
        return F.aggregate(bits, F.lit(0), binary_search_step, build_range_info)

    assigned_df = df.withColumn("stretches", range_bounds).withColumn(
        "stretches", let(F.col("stretches"), find_range)
    )
    partitioned_df = (
        assigned_df.select("*", "stretches.*")
        .drop("stretches")
        .repartitionById(num_partitions, "stretch")
    )
    row_index = (
        F.col("stretch_offset")
        + F.row_number().over(Window.partitionBy("stretch").orderBy(*order_cols))
        - 1
    )
    return partitioned_df.withColumn(
        "batch_number", F.floor(row_index / size) + 1
    ).drop("stretch", "stretch_offset")
