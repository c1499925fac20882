"""Tests that CSV and Parquet histories are read by column name and give the same results. All data is synthetic."""

from datetime import date

import pandas as pd
import pytest

from stationcast.jobs.history_import import import_files
from stationcast.sources.history import History
from tests.support import assert_same_rows, utc

TIMES = pd.date_range("2024-03-10 04:00", periods=4, freq="h", tz="UTC")
PARTIAL_READINGS = pd.DataFrame(
    {"date": TIMES, "temperature_2m": [40.5, None, 42, 43], "weather_code": 3.0}
)


def readings(spark, path, **options):
    return History(spark, str(path), **options).readings().toArrow()


def temperatures(table):
    return table.sort_by([("station_id", "ascending"), ("ts", "ascending")])[
        "temperature_2m"
    ].to_pylist()


@pytest.mark.parametrize("time_column", [None, "date"])
@pytest.mark.parametrize(
    "times", [TIMES, TIMES.as_unit("us").tz_localize(None), TIMES.astype(str)]
)
def test_csv_and_parquet_readings_match_with_missing_measures(
    spark, tmp_path, times, time_column
):
    PARTIAL_READINGS.to_csv(tmp_path / "city.csv", index=False)
    PARTIAL_READINGS.assign(date=times).to_parquet(tmp_path / "city.parquet")
    parquet_readings = readings(
        spark, tmp_path / "city.parquet", time_column=time_column
    )
    assert temperatures(parquet_readings) == [40.5, 42, 43]
    assert_same_rows(
        parquet_readings,
        readings(spark, tmp_path / "city.csv", time_column=time_column),
    )


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_column_order_and_time_column_name_can_differ_per_file(spark, tmp_path, kind):
    first = pd.DataFrame(
        {"station_id": 1, "ts": TIMES[:2].as_unit("us"), "temperature_2m": [1.0, 2]}
    )
    second = pd.DataFrame(
        {
            "note": "a, b",
            "temperature_2m": [3.0, 4],
            "time": first["ts"],
            "station_id": 2,
        }
    )
    for name, table in {"first": first, "second": second}.items():
        getattr(table, f"to_{kind}")(tmp_path / f"{name}.{kind}", index=False)
    actual = readings(spark, tmp_path)
    assert temperatures(actual) == [1, 2, 3, 4] and set(
        actual["ts"].to_pylist()
    ) == set(TIMES[:2])


@pytest.mark.parametrize("values", [("7", "9", "junk"), ("junk", "9", "7")])
def test_timestamp_deduplication_is_independent_of_row_order(spark, tmp_path, values):
    (tmp_path / "city.csv").write_text(
        "date,temperature_2m\n" + "".join(f"2024-01-01 00:00:00,{v}\n" for v in values)
    )
    assert temperatures(readings(spark, tmp_path)) == [9]


def test_single_station_uses_configured_time_zone(spark, tmp_path):
    PARTIAL_READINGS[:1].to_csv(tmp_path / "city.csv", index=False)
    assert readings(spark, tmp_path)["local_day"].to_pylist() == [date(2024, 3, 9)]
    assert readings(spark, tmp_path, zone="Asia/Tokyo")["local_day"].to_pylist() == [
        date(2024, 3, 10)
    ]


def test_import_prefers_existing_history_and_accepts_files_with_missing_measures(
    spark, tmp_path
):
    PARTIAL_READINGS[:2].to_parquet(tmp_path / "old.parquet")
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        f"precipitation,time,temperature_2m\n,{TIMES[0]},44\n,{TIMES[1]},45\n"
    )
    (tmp_path / "csv" / "b.csv").write_text(f"date,temperature_2m\n{TIMES[1]},47\n")
    (tmp_path / "csv" / "c.csv").write_text(
        f"date,temperature_2m\n{TIMES[2]},1\nnoon,2\n"
    )
    paths = (
        str(tmp_path / "csv"),
        [str(tmp_path / "old.parquet")],
        str(tmp_path / "out"),
    )
    actual = (
        import_files(spark, *paths, zone="Asia/Tokyo")
        .toArrow()
        .sort_by("ts")
        .to_pydict()
    )
    assert actual["ts"] == [utc("2024-03-10 04:00"), utc("2024-03-10 05:00")]
    assert (actual["temperature_2m"], actual["precipitation"]) == (
        [40.5, 45],
        [None, 0],
    )
    assert (actual["n_candidates"], actual["temperature_spread"]) == ([2, 2], [3.5, 2])
    assert set(actual["local_day"]) == {date(2024, 3, 10)}
    assert pd.read_parquet(tmp_path / "out" / "quarantine")["bad_time"].tolist() == [
        "noon"
    ]
