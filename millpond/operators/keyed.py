"""Per-key deduplication, filtering and join helpers that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.columns import quoted
from millpond.storage.scratch import materialize


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_cols``. Nulls sort first.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    last_row = F.max(F.struct(*map(quoted, [*order_cols, *value_cols]))).alias("last")
    return (
        df.groupBy(*key_cols)
        .agg(last_row)
        .select(*key_cols, "last.*")
        .select(*map(quoted, df.columns))
    )


def filter_by_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter rows to the min/max range of each column in ``keys_df``. Unlike a join, this pushes down to the scan."""
    for name in keys_df.columns:
        df = df.filter(
            F.col(name).between(
                keys_df.agg(F.min(name)).scalar(), keys_df.agg(F.max(name)).scalar()
            )
        )
    return df


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a matching key in ``keys_df``."""
    return filter_by_key_range(df, keys_df).join(keys_df, keys_df.columns, "semi")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a derived lookup table, such as a per-key aggregate, to a large DataFrame.

    The lookup is materialized first so that Spark knows its size and broadcasts it only if it is under the broadcast
    threshold. Otherwise, both sides are plain shuffles, which AQE's skew join optimization needs to split a hot key.
    """
    return df.join(materialize(lookup_df), list(key_cols), how)


def find_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], threshold: int, weight: Column | None = None
) -> DataFrame:
    """Return keys whose row count or total ``weight`` exceeds ``threshold``, with their salt count as ``parts``."""
    num_salts = F.ceil(F.sum(F.lit(1) if weight is None else weight) / threshold)
    return df.groupBy(*key_cols).agg(num_salts.alias("parts")).filter("parts > 1")


def with_salt(df: DataFrame, skewed_keys_df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a salt column, ``part``, that evenly distributes keys from ``find_skewed_keys``. Other keys get salt 0."""
    joined_df = df.join(skewed_keys_df, skewed_keys_df.columns[:-1], "left")
    return joined_df.withColumn(
        "part", F.pmod(F.xxhash64(*hash_cols), F.coalesce("parts", F.lit(1)))
    ).drop("parts")


def replicate_for_salts(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Replicate each row once per salt value (``part``) of its key, for joining with the output of ``with_salt``."""
    joined_df = df.join(skewed_keys_df, skewed_keys_df.columns[:-1], "left")
    return joined_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    ).drop("parts")
