"""Tests that larger tables increase the task count rather than the task size."""

from pathlib import Path

import pytest

from stationcast.plans import features, ingest, quality, steps
from stationcast.plans.catalog import Catalog
from tests.support import assert_same_rows

TASK_SIZE_SETTING = "spark.stationcast.taskSize"
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(autouse=True)
def restored_sizes(spark):
    original_conf = {
        name: spark.conf.get(name, None)
        for name in (
            TASK_SIZE_SETTING,
            SPLIT_SIZE_SETTING,
            SHUFFLE_SIZE_SETTING,
            PARTITIONS_SETTING,
        )
    }
    yield
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (steps.time_order, "observations"),
        (quality.daily_as_known, "observations"),
        (steps.preview, "observations"),
        (ingest.clean_observations, "observations"),
        (features.latest_features, "observations"),
    ],
)
def test_large_table_uses_more_tasks_without_changing_results(
    spark, awkward_dir, query, table
):
    path = Path(awkward_dir, f"{table}.parquet")
    n_tasks = max(spark.sparkContext.defaultParallelism, 2)
    expected = query(spark, awkward_dir).toArrow()
    assert spark.conf.get(PARTITIONS_SETTING, None) is None

    task_bytes = path.stat().st_size // n_tasks
    spark.conf.set(TASK_SIZE_SETTING, str(task_bytes))
    assert_same_rows(query(spark, awkward_dir).toArrow(), expected)
    assert spark.read.parquet(str(path)).rdd.getNumPartitions() >= n_tasks
    assert (
        spark.conf.get(SHUFFLE_SIZE_SETTING) == str(task_bytes)
        and int(spark.conf.get(PARTITIONS_SETTING)) >= 4 * n_tasks
    )


def test_finer_grained_session_partition_settings_are_preserved(spark, awkward_dir):
    session_conf = {
        TASK_SIZE_SETTING: "2k",
        SPLIT_SIZE_SETTING: "1KB",
        PARTITIONS_SETTING: "20000",
    }
    for name, value in session_conf.items():
        spark.conf.set(name, value)
    Catalog(spark, awkward_dir).stream("observations")
    assert {
        name: spark.conf.get(name) for name in session_conf
    } == session_conf and spark.conf.get(SHUFFLE_SIZE_SETTING) == "2048"
