"""Tests for the jobs that read and write files. The malformed payloads and files are synthetic."""

import hashlib
import json
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationcast.jobs import ingest
from stationcast.plans import ingest_sql
from stationcast.sources import archive, csv_files, lineage
from stationcast.sources.history import History
from stationcast.sources.reports import read_names
from stationcast.sources.tables import SCHEMAS, create_small_dataframe
from stationcast.variables import VARIABLES
from tests.awkward_tables import CSV_TEXTS, payload
from tests.support import assert_same_rows, make_observation, run_sql, utc, write_tables


def file_number():
    return F.regexp_extract("file_id", r"(\d+)\.csv$", 1).cast("long")


@pytest.fixture
def csv_folder(tmp_path):
    for file_id, text in enumerate(CSV_TEXTS):
        path = (
            tmp_path
            / "some exports"
            / f"station_id={file_id % 3}"
            / f"a+b c{file_id}.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "some exports")


def test_ingest_writes_csv_parquet_quarantine_and_report(spark, awkward_dir, tmp_path):
    paths = (
        f"{awkward_dir}/archive_responses.parquet",
        str(tmp_path),
        f"{awkward_dir}/stations.parquet",
    )
    ingest.ingest_archive(spark, *paths)
    ingested = ingest.ingest_archive(spark, *paths, by_year=True).toArrow()
    assert_same_rows(ingested, run_sql(awkward_dir, ingest_sql.INGEST_ARCHIVE))

    for folder in ("csv", "parquet"):
        reloaded = (
            History(spark, str(tmp_path / folder))
            .observations()
            .drop("loaded_at")
            .toArrow()
        )
        assert_same_rows(reloaded, ingested.select(reloaded.column_names), tolerance=0)

    rejected = run_sql(
        awkward_dir,
        f"SELECT response_id, status FROM ({ingest_sql.ARCHIVE_SCAN}) WHERE status != 'ok'",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine"))
        .select("response_id", "status")
        .toArrow(),
        rejected,
    )

    report = json.loads((tmp_path / "report.json").read_text())
    assert report["missing"] == dict.fromkeys(ingested.column_names, 0)
    earliest_times = ingested.sort_by("ts")["local_time"][:5].to_pylist()
    assert [row["local_time"] for row in report["preview"]] == earliest_times


def test_strict_jsonl_ingest_reports_array_length_mismatch(spark, tmp_path):
    metadata = {
        "request_id": 1,
        "station_id": 1,
        "landed_at": "2025-01-01T00:00:00",
        "http_status": 200,
    }
    lines = [
        json.dumps(metadata | {"response_id": response_id, "payload": text})
        for response_id, text in enumerate(
            [payload(3), payload(3, dew_point_2m=[1.0, 2.0])]
        )
    ]
    (tmp_path / "landed.jsonl").write_text("\n".join(lines))
    paths = (str(tmp_path / "landed.jsonl"), str(tmp_path / "out"))
    with pytest.raises(
        ValueError, match="dew_point_2m has length 2, but the time axis has length 3"
    ):
        ingest.ingest_archive(spark, *paths, strict=True)
    assert not (tmp_path / "out").exists()
    assert (
        ingest.ingest_archive(spark, *paths).toArrow()["landed_at"].to_pylist()
        == [utc("2025-01-01")] * 3
    )


def test_csv_folder_ingest_matches_table_scan_with_small_input_splits(
    spark, awkward_dir, csv_folder, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", "100")
    ingested_df = ingest.ingest_csv_folder(
        spark, csv_folder, str(tmp_path / "out")
    ).withColumn("file_id", file_number())
    set_option("spark.sql.files.maxPartitionBytes", "128m")
    # Exclude the file ending in CR: only a whole-file read can distinguish a trailing CR from CRLF.
    file_filter = f"file_id != {next(file_id for file_id, text in enumerate(CSV_TEXTS) if text.endswith(chr(13)))}"
    expected = run_sql(awkward_dir, f"FROM ({ingest_sql.CSV_SCAN}) WHERE {file_filter}")
    assert_same_rows(ingested_df.where(file_filter).toArrow(), expected)
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine")).withColumn(
        "file_id", file_number()
    )
    assert_same_rows(
        quarantine_df.toArrow(), run_sql(awkward_dir, ingest_sql.CSV_QUARANTINE)
    )


def test_folder_fingerprints_include_empty_files(spark, csv_folder):
    fingerprints = lineage.fingerprint_folder(spark, csv_folder).collect()
    assert {
        (row.file_name, row.n_bytes, row.data_md5, row.n_copies) for row in fingerprints
    } == {
        (
            f"a+b c{file_id}.csv",
            len(text.encode()),
            hashlib.md5(text.encode()).hexdigest(),
            CSV_TEXTS.count(text),
        )
        for file_id, text in enumerate(CSV_TEXTS)
    }


def test_content_digest_depends_on_values_but_not_row_order(spark):
    def compute_digest(*rows):
        return lineage.content_digest(
            create_small_dataframe(spark, rows, "a int, b int")
        )

    assert compute_digest((1, None), (2, 3)) == compute_digest((2, 3), (1, None))
    assert (
        len(
            {
                compute_digest(),
                compute_digest((1, None)),
                compute_digest((None, 1)),
                compute_digest((1, None), (1, None)),
            }
        )
        == 4
    )


def test_large_station_is_exported_as_ordered_part_files(spark, tmp_path, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_observation(1, utc("2024-11-01") + timedelta(minutes=20 * n), n / 7)
        for n in range(400)
    ]
    output_dir = str(tmp_path / "out")
    previous_data_dir = write_tables(
        tmp_path, observations=[make_observation(2, utc("2020-01-01"))]
    )
    ingest.export_history(History.in_folder(spark, previous_data_dir), output_dir)
    history = History.in_folder(spark, write_tables(tmp_path, observations=rows))
    exported_df = ingest.export_history(history, output_dir, lines_per_file=40)

    assert sorted(exported_df.select("line_no", "temperature_2m").collect()) == [
        (n + 1, n / 7) for n in range(400)
    ]
    part_files = sorted((tmp_path / "out" / "csv").glob("*/*.csv"))
    assert len(part_files) >= 10 and {path.parent.name for path in part_files} == {
        "station_id=1"
    }
    csv_rows = pd.concat(map(pd.read_csv, part_files))
    assert list(csv_rows.columns) == ["date", *VARIABLES]
    assert list(pd.to_datetime(csv_rows["date"], utc=True)) == [
        row["ts"] for row in rows
    ]


def test_detects_time_column_even_without_data_rows(spark):
    texts = ["time,date", "\r\n\nx,time\r\n1,2", "stamp,x\n", "\n"]
    result_df = csv_files.detect_time_columns(
        create_small_dataframe(spark, enumerate(texts), "file_id int, file_text string")
    )
    assert sorted(result_df.collect()) == [
        (0, 2, "date"),
        (1, 2, "time"),
        (2, 1, "stamp"),
        (3, None, None),
    ]


def test_explodes_time_axis_of_any_length(spark):
    def explode_axis(end_s):
        text = json.dumps({"start_s": 600, "end_s": end_s, "step_s": 600})
        response_df = create_small_dataframe(
            spark,
            [(1, 1, 1, utc("2025-01-01"), 200, text)],
            SCHEMAS["archive_responses"],
        )
        return archive.explode_time_axis(
            archive.parse_responses(response_df)
        ).selectExpr("unix_seconds(ts) div 600 AS n")

    count = 2_500_000
    assert explode_axis(600 * count + 1).selectExpr("count(*)", "sum(n)").first() == (
        count,
        count * (count + 1) // 2,
    )
    # An end time in milliseconds implies billions of timestamps, which exceeds the maximum array size.
    assert len(explode_axis(1_750_000_000_000).take(3)) == 3


def test_path_md5_handles_large_files_and_folders(spark, tmp_path):
    contents = {
        "large": b"0123456789" * 7_000_000,
        "inner/small": b"x",
        "_SUCCESS": b"ignored",
    }
    (tmp_path / "inner").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    large_md5, small_md5, _ = (
        hashlib.md5(content).hexdigest() for content in contents.values()
    )
    assert lineage.path_md5(spark, str(tmp_path / "large")) == large_md5
    assert (
        int(lineage.path_md5(spark, str(tmp_path)), 16)
        == (int(large_md5, 16) + int(small_md5, 16)) % 2**128
    )


def test_single_station_csv_does_not_require_station_id_or_load_time(spark, tmp_path):
    path = tmp_path / "city.csv"
    path.write_text(
        "obs.time,temperature_2m,weather_code\n2024-01-01 23:00:00-06:00, 41.5,3.0\n2024-01-02 06:00:00,x,3\n"
    )
    readings_df = (
        History(spark, str(path))
        .readings()
        .selectExpr("station_id", "temperature_2m", "string(local_day)")
    )
    assert readings_df.collect() == [(0, 41.5, "2024-01-01")]


def test_history_raises_on_unparseable_timestamp(spark, tmp_path):
    (tmp_path / "city.csv").write_text(
        "date,temperature_2m\n2024-01-01 00:00:00,1\nnoon,2\n"
    )
    with pytest.raises(PySparkException, match="Unreadable time: 'noon'"):
        History(spark, str(tmp_path)).readings().collect()


def test_read_names_ignores_whitespace_and_blank_lines(spark, tmp_path):
    (tmp_path / "names.txt").write_bytes(b"\n  doy \r\n\n\t\nweather_code_10")
    assert read_names(spark, str(tmp_path / "names.txt")) == ["doy", "weather_code_10"]
