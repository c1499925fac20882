"""Tests for reading per-station exports: scanned row counts and line numbering."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stationcast.jobs.ingest import export_history
from stationcast.operators.sequences import with_running_totals
from stationcast.sources import exports
from stationcast.sources.history import History
from stationcast.sources.tables import read_table
from tests.support import make_observation, utc, write_tables


def hourly(station_id, n_hours):
    return [
        make_observation(
            station_id, utc("2024-11-01") + timedelta(hours=hour), float(hour)
        )
        for hour in range(n_hours)
    ]


def expected_numbered_rows(row_counts):
    return sorted(
        (station_id, hour + 1, float(hour))
        for station_id, n_hours in row_counts.items()
        for hour in range(n_hours)
    )


def rows_scanned(df):
    """Return the number of rows read by the executed plan's file scans. Requires AQE to be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if node.nodeName().startswith("Scan")
    )


@pytest.mark.parametrize(("lines_per_file", "read_twice"), [(1_000, 0), (40, 100)])
def test_only_stations_with_multiple_files_are_scanned_twice(
    spark, tmp_path, set_option, lines_per_file, read_twice
):
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "1")
    row_counts = {-1: 100, 2: 40, 3: 30, 4: 1}
    data_dir = write_tables(
        tmp_path,
        observations=[row for item in row_counts.items() for row in hourly(*item)],
    )
    exported_df = export_history(
        History.in_folder(spark, data_dir),
        str(tmp_path / "station_id=2"),
        lines_per_file,
    )
    lines_df = exported_df.select("station_id", "line_no", "temperature_2m")
    assert sorted(lines_df.collect()) == expected_numbered_rows(row_counts)
    assert rows_scanned(lines_df) == sum(row_counts.values()) + read_twice


def test_line_numbers_are_continuous_when_file_exceeds_split_size(
    spark, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", "4096")
    data_dir = write_tables(tmp_path, observations=hourly(1, 300) + hourly(2, 200))
    exported_df = export_history(
        History.in_folder(spark, data_dir), str(tmp_path / "out")
    )
    assert sorted(
        exported_df.select("station_id", "line_no", "temperature_2m").collect()
    ) == expected_numbered_rows({1: 300, 2: 200})


def test_export_numbers_duplicate_readings_and_drops_null_station_ids(spark, tmp_path):
    data_dir = write_tables(tmp_path, observations=2 * hourly(1, 2) + hourly(None, 5))
    readings_df = read_table(spark, data_dir, "observations").selectExpr(
        "*", "'UTC' AS tz"
    )
    exports.write_station_csv(readings_df, str(tmp_path / "csv"), lines_per_file=3)
    lines_df = exports.read_station_csv(spark, str(tmp_path / "csv")).select(
        "station_id", "line_no", "temperature_2m"
    )
    assert sorted(lines_df.collect()) == [
        (1, 1, 0.0),
        (1, 2, 0.0),
        (1, 3, 1.0),
        (1, 4, 1.0),
    ]


def test_running_totals_match_when_only_split_keys_are_preaggregated(spark):
    rows = [
        (1, 0, 1),
        (1, 1, 2),
        (1, 1, 3),
        (2, 5, 4),
        (2, 5, 5),
        (None, 0, 6),
        (3, None, 7),
    ]
    df = spark.createDataFrame(rows, "key int, part int, n int")
    for split_keys_df in (None, df.filter("key = 1")):
        totals_df = with_running_totals(
            df, ["key"], "part", "n", {"total": F.col("n")}, split_keys_df
        )
        assert sorted(totals_df.select("n", "total").collect()) == [
            (1, 1),
            (2, 3),
            (3, 6),
            (4, 4),
            (5, 9),
        ]
