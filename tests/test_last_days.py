"""Tests that each station's most recent days are computed without shuffling older readings."""

from datetime import timedelta
from unittest.mock import patch

from stationcast.sources import history
from tests.support import make_observation, utc, write_tables


def test_last_days_matches_full_history_and_cleans_only_recent_readings(
    spark, tmp_path, set_option
):
    timestamps = [
        utc("2024-03-14 03:00") - timedelta(hours=6 * step) for step in range(2_000)
    ]
    revised_at = utc("2024-04-01 00:00")
    rows = [
        *(
            make_observation(1, ts, float(step % 17))
            for step, ts in enumerate(timestamps)
        ),
        *[make_observation(1, timestamps[30], 99.0, loaded_at=revised_at)] * 2,
        # Station 2 stopped reporting long ago. Null revisions invalidate the last 20 days of station 3.
        *(make_observation(2, ts) for ts in timestamps[900::7]),
        *(
            make_observation(3, ts, float(step))
            for step, ts in enumerate(timestamps[:150])
        ),
        *(
            make_observation(3, ts, None, loaded_at=revised_at)
            for ts in timestamps[:80]
        ),
        make_observation(4, timestamps[0], None),
    ]
    full_history = history.History.in_folder(
        spark, write_tables(tmp_path, observations=rows)
    )
    days = sorted(full_history.days().collect())
    last_day_by_station = {day.station_id: day.local_day for day in days}
    expected = [
        day
        for day in days
        if (last_day_by_station[day.station_id] - day.local_day).days < 8
    ]

    with patch.object(
        history, "clean_readings", wraps=history.clean_readings
    ) as clean_readings_spy:
        assert sorted(full_history.last_days(8).collect()) == expected
    assert (
        sum(call.args[0].count() for call in clean_readings_spy.call_args_list)
        < len(rows) / 5
    )

    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert sorted(full_history.last_days(8).collect()) == expected
