"""Batch sets: snapshots split into numbered, fixed-size batches for consumers that read one small file at a time."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.errors import NoDataError
from millpond.functions.times import stamp
from millpond.operators.numbering import BATCH_SIZE, with_batch_number
from millpond.operators.runs import Run, filter_by_runs
from millpond.storage.snapshots import SnapshotStore


class BatchSet(SnapshotStore):
    """A snapshot store with one file per batch, partitioned by run date and batch number: ``batch=20241104_0001``."""

    def write_batches(
        self,
        df: DataFrame,
        runs: Iterable[Run],
        order: Sequence[Column],
        size: int = BATCH_SIZE,
    ) -> None:
        """Write each pending run in batches of ``size`` rows. ``order`` must uniquely identify each row in a run."""
        pending = self.pending(runs)
        if not pending and self.exists():
            return
        sort_keys = {
            f"batch_order_{index}": column for index, column in enumerate(order)
        }
        pending_df = filter_by_runs(df, pending, self.run_column).withColumns(sort_keys)
        name = F.format_string("%.8s_%04d", stamp(self.run_column), "batch_number")
        batched_df = with_batch_number(
            pending_df,
            list(sort_keys),
            self._writer_count(),
            size,
            within=[self.run_column],
        )
        self.commit(
            self.stage(
                batched_df.drop(*sort_keys).withColumn("batch", name),
                pending,
                split_by=["batch"],
            )
        )

    def read_batches(self, runs: Iterable[Run] | None = None) -> DataFrame:
        """Read the batches of ``runs`` (all by default) as one DataFrame. Raises ``NoDataError`` if there are none."""
        run_timestamps = self.moments_with_rows()
        if runs is not None:
            run_timestamps &= {run.fetched_at for run in runs}
        if not run_timestamps:
            raise NoDataError(f"{self.folder} has no batches")
        return self.read(
            snapshot
            for snapshot in self.snapshots()
            if snapshot.run.fetched_at in run_timestamps
        )

    def _writer_count(self) -> int:
        """Return the number of write tasks.

        Per-file overhead dominates when writing many small files, so Spark must not coalesce these tasks by size.
        """
        spark = self.folder.spark
        return max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
