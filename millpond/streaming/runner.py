"""Helpers for running a streaming query until all available input has been processed.

Spark checkpoints each micro-batch's input files in the lake, and replays an incomplete batch with the same batch ID
and files. Every sink in this package is idempotent, so a job can be stopped at any point and restarted without losing
or duplicating data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millpond.operators.frames import empty_frame
from millpond.operators.keyed import filter_by_keys
from millpond.storage.lake import STREAMS, Lake
from millpond.storage.scratch import workspace
from millpond.storage.snapshots import Transform


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch`` on each batch of new or updated rows since the named stream's last checkpoint, then stop."""
    checkpoint_dir = lake.folder(STREAMS, f"{name}.progress")
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir.path)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class Rollup:
    """An incrementally maintained summary table that stays exact with late or duplicate input.

    A watermark would drop late data, and without one the executors' streaming state would grow unbounded, so state is
    kept in a table instead. ``reduce`` returns one detail row per ``detail_key``, and its result must not depend on
    duplicates or row order. After each micro-batch, ``summarise`` recomputes the affected groups.
    """

    name: str
    extract: Transform
    detail_key: Sequence[str]
    reduce: Transform
    group_key: Sequence[str]
    summarise: Transform

    def apply(self, batch_df: DataFrame, lake: Lake) -> None:
        detail_table = lake.table(f"{self.name}.details", STREAMS)
        with workspace() as materialize:
            updates_df = materialize(self.reduce(self.extract(batch_df)))
            detail_table.upsert(updates_df, self.detail_key, combine=self.reduce)
            affected_df = filter_by_keys(
                detail_table.read(), updates_df.select(*self.group_key).distinct()
            )
            lake.table(self.name).upsert(self.summarise(affected_df), self.group_key)

    def run(self, stream_df: DataFrame, lake: Lake) -> DataFrame:
        """Process all available input from the stream and return the summary table."""
        for_each_batch(
            stream_df, lake, self.name, lambda batch_df, _: self.apply(batch_df, lake)
        )
        summary_table = lake.table(self.name)
        if not summary_table.exists():
            self.apply(empty_frame(lake.spark, stream_df.schema), lake)
        return summary_table.read()
