"""Parallelism helpers for workloads where data size is a poor proxy for compute cost."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.joins import estimate_size_bytes

Item = TypeVar("Item")
Result = TypeVar("Result")

_SMALL_TABLE_BYTES_PER_CORE = 16 * 2**20
_MAX_CONCURRENT_JOBS = 8


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's code with the tasks that use it, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy shuffle that AQE would otherwise coalesce by size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small, compute-heavy DataFrame across all cores. Large ones already have enough splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) > n_cores * _SMALL_TABLE_BYTES_PER_CORE:
        return df
    return df.repartition(n_cores)


def run_concurrently(
    *actions: Callable[[], Any], at_once: int = _MAX_CONCURRENT_JOBS
) -> list:
    """Run independent Spark actions concurrently, and return their results in order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(at_once) as pool:
        # Each call copies the caller's job group and other local properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    items: Iterable[Item],
    action: Callable[[Item], Result],
    at_once: int = _MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Run a Spark action per item concurrently. Tree model fits, being chains of short jobs, benefit most."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(
                *(partial(action, item) for item in items), at_once=at_once
            ),
        )
    )
