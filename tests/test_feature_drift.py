"""Tests that feature drift is exact for small and large stations and pre-aggregates counts before the shuffle."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from stationcast.operators import monitoring
from stationcast.plans import quality, quality_sql
from stationcast.variables import MEASURES
from tests.support import (
    assert_same_rows,
    make_observation,
    run_sql,
    stage_totals,
    utc,
    write_tables,
)


def test_value_counts_are_aggregated_before_shuffle(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Each of the 20 partitions holds 100 readings per station, all with distinct values.
    readings_df = spark.range(0, 20_000, numPartitions=20).select(
        F.expr("id % 10 AS station_id"),
        F.expr("timestamp_seconds(3600 * (id div 10)) AS ts"),
        *(F.expr(f"double(id div 10 % 100) AS {measure}") for measure in MEASURES),
    )
    with stage_totals(spark) as totals:
        drift = monitoring.feature_drift(readings_df).collect()
    assert len(drift) == 10 * len(MEASURES) and {
        (row.n_earlier, row.n_recent) for row in drift
    } == {(1_280, 720)}
    assert 20_000 <= totals["rows_shuffled"] < 2 * 20_000


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_binned_and_unbinned_stations_match_reference_sql(
    spark, tmp_path, set_option, monkeypatch, broadcast_limit
):
    set_option("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(monitoring, "SECTION_ROWS", 300)
    rng = Random(1)
    # Station 3 has one reading in the earlier period, exactly on the boundary; station 4 has none.
    rows = [
        make_observation(
            station_id,
            utc("2024-01-01") + timedelta(hours=6 * i),
            round(rng.gauss(i / 50, 9), 1),
        )
        for station_id, n_readings in {1: 900, 2: 300, 3: 121, 4: 120}.items()
        for i in range(n_readings)
    ]
    null_revision = rows[899] | {"temperature_2m": None, "loaded_at": utc("2030-01-01")}
    data_dir = write_tables(tmp_path, observations=[*rows, *rows[:50], null_revision])
    expected = run_sql(data_dir, quality_sql.FEATURE_DRIFT)
    assert set(expected["station_id"].to_pylist()) == {1, 2, 3}
    assert_same_rows(quality.feature_drift(spark, data_dir).toArrow(), expected)


def test_ignores_readings_with_null_station_or_timestamp(spark, tmp_path):
    timestamps = [utc("2024-01-01"), utc("2024-01-02"), utc("2024-06-01")]
    rows = [
        make_observation(station_id, ts, float(i))
        for station_id in (1, None)
        for i, ts in enumerate(timestamps)
    ]
    null_ts_rows = [
        rows[0] | {"ts": None, "station_id": station_id, "temperature_2m": 99.0}
        for station_id in (1, 2)
    ]
    drift_df = quality.feature_drift(
        spark, write_tables(tmp_path, observations=rows + null_ts_rows)
    )
    assert drift_df.filter("measure = 'temperature_2m'").collect() == [
        (1, "temperature_2m", 2, 1, 0.5, 2.0, 1.0)
    ]
