"""Intermediate results, materialized as Parquet in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from millpond.errors import LakeError
from millpond.session import is_local
from millpond.storage.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


class ScratchFolder(Folder):
    """A uniquely named temporary folder. Only this folder type supports deletion, because it has a single owner."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a new scratch folder under the cluster's checkpoint folder, accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise LakeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millpond-")
        sc.setCheckpointDir(checkpoint_dir)
    return ScratchFolder(Folder(spark, checkpoint_dir), prefix)


def unmarked_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the ``_SUCCESS`` marker, for writes whose completion is recorded elsewhere."""
    return frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _materialize(frame, create_scratch_folder(frame.sparkSession, "step"))


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a ``materialize`` function for DataFrames reused by several writes. Its folders are deleted on exit."""
    with ExitStack() as cleanup:

        def materialize_scoped(frame: DataFrame) -> DataFrame:
            scratch_folder = create_scratch_folder(frame.sparkSession, "work")
            cleanup.callback(scratch_folder.remove)
            return _materialize(frame, scratch_folder)

        yield materialize_scoped


@contextmanager
def relay() -> Iterator[Materializer]:
    """Like ``workspace``, but for iterative algorithms: materializing a DataFrame deletes the previous one's files."""
    with ExitStack() as cleanup:

        def materialize_iteration(frame: DataFrame) -> DataFrame:
            with cleanup.pop_all():
                return cleanup.enter_context(workspace())(frame)

        yield materialize_iteration


def _materialize(frame: DataFrame, folder: Folder) -> DataFrame:
    unmarked_writer(frame).parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
