"""Tests that a single shuffle both deduplicates readings and partitions them for lag features."""

from datetime import timedelta

import pytest

from stationcast.operators.cleaning import clean_in_slices, clean_readings
from stationcast.plans import features
from stationcast.sources.tables import read_table
from stationcast.variables import READING_KEY, VARIABLES
from tests.support import assert_same_rows, make_observation, utc, write_tables
from tests.test_execution_plans import rows_shuffled


def hourly(count):
    return [
        make_observation(1, utc("1969-12-01") + timedelta(hours=n), float(n))
        for n in range(count)
    ]


def test_row_features_shuffles_readings_as_arrays_without_materializing(
    spark, tmp_path, set_option
):
    set_option("spark.sql.adaptive.enabled", "false")
    features_df = features.row_features(
        spark, write_tables(tmp_path, observations=hourly(2_000)[::-1])
    )
    assert sorted(row.label for row in features_df.collect()) == list(range(30, 2_000))
    assert all(str(tmp_path) in path for path in features_df.inputFiles())
    # Each of the four slices is shuffled as one row, and its 60 boundary readings are shuffled again.
    assert 0 < rows_shuffled(features_df) <= 4 * (1 + 60)


@pytest.mark.parametrize("absent", [[], ["loaded_at"]])
@pytest.mark.parametrize("columns", [VARIABLES, ["weather_code"]])
def test_clean_in_slices_matches_clean_readings(
    spark, tmp_path, set_option, absent, columns
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    rows = hourly(800)
    later_load = {"loaded_at": utc("1971-01-01 00:00:00.000001")}
    versions = [
        *rows[::3],
        *(
            row
            | later_load
            | {"temperature_2m": 900.0, "precipitation": None, "weather_code": 1}
            for row in rows[::7]
        ),
        *(row | later_load | {"dew_point_2m": float("nan")} for row in rows[1::7]),
        *(row | later_load | {"weather_code": None} for row in rows[2::7]),
        *(row | {"loaded_at": None, "weather_code": 61} for row in rows[3::7]),
    ]
    observations_df = read_table(
        spark, write_tables(tmp_path, observations=rows + versions), "observations"
    ).drop(*absent)
    assert_same_rows(
        clean_in_slices(observations_df, columns).drop("_slice").toArrow(),
        clean_readings(observations_df).select(*READING_KEY, *columns).toArrow(),
        tolerance=0,
    )
