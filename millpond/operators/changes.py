"""Change detection over full snapshots of a source: run-to-run diffs and SCD Type 2 history.

The input has one row per run and key. A row with a null key is a run marker, which ensures that runs with an empty
snapshot are still represented.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millpond.storage.scratch import materialize


def compare_runs(
    snapshots_df: DataFrame, key_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that were inserted, updated or deleted between consecutive runs.

    ``old`` and ``new`` are structs of the remaining columns. ``old`` is null for inserts and ``new`` for deletes.
    """
    snapshots_df = materialize(snapshots_df)
    state = F.struct(
        *[
            name
            for name in snapshots_df.columns
            if name not in ("fetched_at", *key_cols, *within)
        ]
    )
    previous_run = F.lag("fetched_at").over(
        Window.partitionBy(*within).orderBy("fetched_at")
    )
    runs_df = snapshots_df.select(*within, "fetched_at").distinct()
    run_pairs_df = materialize(
        runs_df.withColumn("previous_run", previous_run).dropna(subset="previous_run")
    )

    def build_join_side(run_col: str, state_col: str) -> DataFrame:
        keyed_df = snapshots_df.dropna(subset=list(key_cols)).select(
            *within,
            *key_cols,
            F.col("fetched_at").alias(run_col),
            state.alias(state_col)
        )
        return keyed_df.join(run_pairs_df, [*within, run_col])

    joined_df = build_join_side("previous_run", "old").join(
        build_join_side("fetched_at", "new"), [*run_pairs_df.columns, *key_cols], "full"
    )
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))


def extend_history(
    open_versions_df: DataFrame | None, snapshots_df: DataFrame, key_col: str
) -> DataFrame:
    """Apply any number of later runs to an SCD Type 2 history and return the new and previously open versions.

    Each version covers consecutive runs in which a key's state is unchanged. ``valid_from`` is its first run;
    ``valid_to`` is the run in which the key changed or was missing, or null for the current version. A key has one
    row per run, so window partition size is bounded by the number of runs. ``snapshots_df`` is scanned twice.
    """
    state_cols = [
        name for name in snapshots_df.columns if name not in ("fetched_at", key_col)
    ]
    observations_df = snapshots_df.dropna(subset=key_col).withColumn(
        "valid_from", F.col("fetched_at")
    )
    if open_versions_df is not None:
        # Treat open versions as a run with a null timestamp, which sorts before all other runs.
        observations_df = observations_df.unionByName(
            open_versions_df.drop("valid_to"), allowMissingColumns=True
        )

    sentinel_run_df = snapshots_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("timestamp")
    )
    runs_df = (
        snapshots_df.select(F.col("fetched_at").alias("run"))
        .distinct()
        .union(sentinel_run_df)
    )
    runs_df = materialize(
        runs_df.withColumn("next_run", F.lead("run").over(Window.orderBy("run")))
    )

    key_window = Window.partitionBy(key_col).orderBy("valid_from")
    state = F.struct(*state_cols)
    is_consecutive = F.lag("next_run").over(key_window) == F.col("fetched_at")
    is_same_version = is_consecutive & F.lag(state).over(key_window).eqNullSafe(state)
    version_start = F.max(
        F.when(is_same_version, None).otherwise(F.col("valid_from"))
    ).over(key_window)
    return (
        observations_df.join(runs_df, F.col("fetched_at").eqNullSafe(F.col("run")))
        .withColumn("stretch_start", version_start)
        .groupBy(key_col, "stretch_start", *state_cols)
        .agg(F.max_by("next_run", "valid_from").alias("valid_to"))
        .select(
            key_col, F.col("stretch_start").alias("valid_from"), "valid_to", *state_cols
        )
    )
