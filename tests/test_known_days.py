"""Tests for point-in-time daily aggregates and their final values."""

from stationcast.plans import quality
from tests.support import make_observation, utc, write_tables
from tests.test_execution_plans import get_shuffles


def test_daily_as_known_shuffles_once_without_map_side_aggregate_or_sort(
    spark, tmp_path, set_option
):
    set_option("spark.sql.adaptive.enabled", "false")
    # Both timestamps fall on 1 January in Chicago. That day's as-of cutoff is 18:00 UTC on 2 January.
    noon = utc("2024-01-01 18:00")
    night = utc("2024-01-02 05:00")
    rows = [
        *[make_observation(1, noon, 40.0)] * 3,
        make_observation(1, noon, 44.0, loaded_at=utc("2024-01-02 18:00")),
        make_observation(1, night, 20.0),
        make_observation(1, night, 10.0, loaded_at=utc("2024-01-02 18:01")),
    ]
    daily_df = quality.daily_as_known(spark, write_tables(tmp_path, observations=rows))
    assert [tuple(day[2:]) for day in daily_df.collect()] == [
        (2, 44, 20, 32, 2, 44, 10, 27)
    ]
    (shuffle,) = get_shuffles(daily_df)
    assert "Aggregate" not in shuffle.toString() and "Sort" not in shuffle.toString()
