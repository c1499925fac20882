from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from stationcast.jobs.archive_merge import MergedHistory
from stationcast.plans import ingest_sql
from stationcast.plans.catalog import Catalog
from stationcast.sources import workspace
from tests.support import Stopped, assert_same_rows, run_sql, stopping_before

SCHEMA = "key int, day date, version int, value string"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def values(table):
    return sorted(map(tuple, table.read().select("key", "value").collect()))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_merge_result_is_independent_of_batch_order_and_retries(
    spark, awkward_dir, tmp_path, order
):
    catalog = Catalog(spark, awkward_dir)
    responses_df = catalog.table("archive_responses")
    MergedHistory(spark, str(tmp_path)).start_from(catalog.table("observations"))
    for batch_id, failure_point in zip(
        order, ("readings/commits", "ledger/commits", "ledger/commits")
    ):
        batch_df = responses_df.filter(f"response_id % 3 = {batch_id}")
        with stopping_before(failure_point), pytest.raises(Stopped):
            MergedHistory(spark, str(tmp_path)).merge(batch_df)
        MergedHistory(spark, str(tmp_path)).merge(batch_df)

    history = MergedHistory(spark, str(tmp_path))
    history.start_from(catalog.table("observations"))
    # Already processed response IDs are skipped; otherwise these modified responses would overwrite rows.
    history.merge(responses_df.withColumn("station_id", responses_df.station_id + 1))
    assert_same_rows(
        history.read().toArrow(), run_sql(awkward_dir, ingest_sql.UPSERT_ARCHIVE)
    )
    expected_rejected = run_sql(
        awkward_dir,
        f"SELECT response_id, status FROM ({ingest_sql.ARCHIVE_SCAN}) WHERE status != 'ok'",
    )
    assert_same_rows(
        history.quarantine().select("response_id", "status").toArrow(),
        expected_rejected,
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    folder = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    assert materialized_df.count() == 3 and all(
        str(folder) in file for file in materialized_df.inputFiles()
    )


def test_scratch_block_deletes_only_its_own_files(spark):
    def list_part_files():
        folder = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
        return {path for path in folder.rglob("part-*") if path.is_file()}

    outer_df = workspace.materialize(spark.range(3))
    existing_files = list_part_files()
    with workspace.scratch_block(spark):
        assert workspace.materialize(spark.range(4)).count() == 4
        scratch_files = list_part_files() - existing_files
    assert (
        scratch_files
        and not scratch_files & list_part_files()
        and outer_df.count() == 3
    )


def make_fake_cluster_session(conf):
    """Return a stub SparkSession that appears to run on a YARN cluster."""
    checkpoint_state = {}
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_state.get("dir"),
        setCheckpointDir=lambda path: checkpoint_state.update(dir=path),
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))
