"""Tests that the preview returns the earliest readings without sorting the full history."""

from datetime import timedelta

import pytest

from stationcast.operators import cleaning
from stationcast.plans import steps
from tests.support import make_observation, utc, write_tables
from tests.test_execution_plans import rows_shuffled


def hourly(count):
    return [
        make_observation(1, utc("2024-01-01") + timedelta(hours=n), float(n))
        for n in range(count)
    ]


def test_later_readings_are_not_shuffled(spark, tmp_path, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    preview_df = steps.preview(
        spark, write_tables(tmp_path, observations=hourly(5_000)[::-1])
    )
    assert [row.temperature_2m for row in preview_df.collect()] == [0, 1, 2, 3, 4]
    assert rows_shuffled(preview_df) < 500


@pytest.mark.parametrize("withdrawn", [1, 6, 30, 38, 40])
def test_duplicates_and_null_revisions_do_not_shorten_preview(
    spark, tmp_path, monkeypatch, withdrawn
):
    monkeypatch.setattr(cleaning, "_SPARE_ROWS", (8, 32))
    rows = hourly(40)
    null_revisions = [
        row | {"temperature_2m": None, "loaded_at": utc("2024-06-01")}
        for row in rows[:withdrawn]
    ]
    preview_df = steps.preview(
        spark, write_tables(tmp_path, observations=2 * rows + null_revisions)
    )
    assert [row.temperature_2m for row in preview_df.collect()] == list(
        range(withdrawn, 40)
    )[:5]
