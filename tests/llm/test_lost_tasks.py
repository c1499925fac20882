"""Tests for retrying tasks that fail partway through writing their own output files."""

import os
import time
from datetime import UTC, datetime

from pyspark import TaskContext

from stationcast.llm import queries, token_store
from stationcast.llm.warc_reader import read_index, read_records
from stationcast.llm.warc_writer import write_packages
from stationcast.sources.tables import create_small_dataframe
from tests.llm.support import sort_by_repr, generate_text, collect_sorted_tuples


def inject_task_failure(df, output_dir, pattern):
    """Pass rows through, but fail the first attempt to write them to ``output_dir`` once a file matches ``pattern``."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0 and any(
            output_dir.rglob("_temporary")
        ):
            deadline = time.monotonic() + 30
            while not any(output_dir.rglob(pattern)) and time.monotonic() < deadline:
                time.sleep(0.05)
            raise ConnectionError("The executor is gone")

    return df.coalesce(1).mapInArrow(fail_first_attempt, df.schema)


def test_packages_from_failed_attempt_are_ignored(spark, tmp_path, set_option):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rows = [
        (n, f"http://example.org/{n}", generate_text(n, 100) * 200) for n in range(100)
    ]
    pages = inject_task_failure(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string"),
        tmp_path,
        "*.wacz",
    )
    packages = write_packages(
        pages, str(tmp_path), datetime(2025, 3, 1, tzinfo=UTC), package_bytes=20_000
    )
    assert len(list(tmp_path.glob("*.wacz"))) > packages.count()
    stored_records = collect_sorted_tuples(
        read_records(read_index(packages)), "url", "payload"
    )
    assert stored_records == sort_by_repr((url, html.encode()) for _, url, html in rows)


def test_token_files_from_failed_attempt_are_ignored(
    spark, tmp_path, set_option, monkeypatch
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    monkeypatch.setattr(token_store, "_BYTES_AT_ONCE", 2**16)
    docs = create_small_dataframe(
        spark,
        [(n, generate_text(n, 100) * 200) for n in range(100)],
        "doc_id bigint, text string",
    )
    baseline_df = queries.store_tokens(docs, f"{tmp_path}/undisturbed", [])
    retried_df = queries.store_tokens(
        inject_task_failure(docs, tmp_path / "retried", "*.pfor"),
        f"{tmp_path}/retried",
        [],
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())
    indexed_paths = (
        token_store.read_document_index(spark, f"{tmp_path}/retried")
        .select("path")
        .distinct()
    )
    assert len(os.listdir(tmp_path / "retried" / "ids")) > indexed_paths.count()
