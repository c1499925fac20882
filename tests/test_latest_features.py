"""Tests that the latest features use weather codes from the full history but only recent measurements."""

from datetime import timedelta

from pyspark.sql import DataFrameWriter

from stationcast.plans import features
from tests.support import make_observation, utc, write_tables
from tests.test_execution_plans import get_shuffles


def test_shuffles_only_recent_measurements(spark, tmp_path, set_option, monkeypatch):
    set_option("spark.sql.adaptive.enabled", "false")
    rows = [
        make_observation(1, utc("2024-01-01") + timedelta(hours=n), float(n))
        for n in range(1_000)
    ]
    rows[0]["weather_code"] = 61
    null_revisions = [
        row | {"temperature_2m": None, "loaded_at": utc("2024-06-01")}
        for row in rows[950:]
    ]
    data_dir = write_tables(tmp_path, observations=2 * rows + null_revisions)
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def write_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    result_df = features.latest_features(spark, data_dir)
    (latest_row,) = result_df.collect()
    assert (
        latest_row.persistence,
        latest_row.temperature_2m_roll30,
        latest_row.weather_code_61,
    ) == (949, 934.5, 0)
    shuffles = [
        shuffle for df in (*written_dfs, result_df) for shuffle in get_shuffles(df)
    ]
    assert (
        max(
            shuffle.execute().count()
            for shuffle in shuffles
            if "temperature_2m" in shuffle.schema().names()
        )
        == 30 + 50
    )
