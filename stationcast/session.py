"""Spark session setup with recommended defaults. The library also works with any other session."""

import math
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no column statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Required to read Parquet files with nanosecond timestamps, such as those written by pandas.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_SIZE_SETTING = "spark.stationcast.taskSize"

# Readings compress so well that a default 128 MB Parquet partition takes about 2 GB to sort.
_TASK_SIZE = "16m"
_SHUFFLE_EXPANSION_FACTOR = 4
_MAX_PARTITIONS = 10_000

_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("stationcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def configure_task_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune partitioning so a large Parquet table gets more tasks rather than larger ones. No-op for small tables.

    Scan and shuffle partition sizes are capped at ``TASK_SIZE_SETTING``. These settings are session-scoped
    and read at query execution time, so they are not restored. Existing finer-grained settings are preserved.
    """
    task_bytes = _parse_byte_size(spark.conf.get(TASK_SIZE_SETTING, _TASK_SIZE))
    n_tasks = math.ceil(table_bytes * _SHUFFLE_EXPANSION_FACTOR / task_bytes)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return
    for setting in _SIZE_SETTINGS:
        current_size = spark.conf.get(setting, None)
        if current_size is None or _parse_byte_size(current_size) > task_bytes:
            spark.conf.set(setting, str(task_bytes))
    n_partitions = min(n_tasks, _MAX_PARTITIONS)
    if n_partitions > int(
        spark.conf.get(_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_PARTITIONS_SETTING, str(n_partitions))


def _parse_byte_size(size: str) -> int:
    if not (match := re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())):
        raise ValueError(f"Expected a size such as 16m, not {size!r}")
    return int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b")
