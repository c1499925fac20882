"""Intermediate tables stored in the cluster's shared folder, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stationcast.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark's own checkpoints then use too.

    A single-machine session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stationcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return (
        f"{_block_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch files on exit, so long-running streams don't accumulate them."""
    with filesystem.temporary_folder(spark, _get_run_folder(spark), "block-") as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so that several steps can reuse it.

    Unlike a cache, the copy survives executor loss, needs no unpersisting, and gives Spark accurate
    size statistics for downstream joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_run_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    if parent not in _run_folders:
        _run_folders[parent] = filesystem.create_temp_folder(
            spark, parent, "stationcast-"
        )
    return _run_folders[parent]
