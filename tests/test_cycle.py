import json
import shutil
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from stationcast.jobs.cycle import CycleSettings, KnownDaysStream, run_cycle
from stationcast.models.boosting import BoostingSettings
from stationcast.plans.catalog import Catalog
from stationcast.sources.tables import SCHEMAS
from stationcast.streaming.base import combine
from tests.support import (
    Stopped,
    make_arrow_table,
    make_observation,
    stopping_before,
    to_pandas,
    utc,
    write_tables,
)

SETTINGS = CycleSettings(weather=BoostingSettings(2, 3))
FRIDAY = date(2025, 11, 7)
MONDAY = date(2025, 11, 10)


@pytest.fixture(scope="module")
def folder(tiny_dir, tmp_path_factory):
    """Create the root for inputs and outputs. Each input table is a directory, so tests can add files to it."""
    folder = tmp_path_factory.mktemp("cycle")
    for name in SCHEMAS:
        table_dir = folder / "data" / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        shutil.copyfile(Path(tiny_dir) / table_dir.name, table_dir / "first.parquet")
    return folder


@pytest.fixture(scope="module")
def cycle(spark, folder):
    def run(day, output_dir="out", settings=SETTINGS):
        signals_df = run_cycle(
            spark,
            str(folder / "data"),
            str(folder / output_dir),
            day,
            "autumn",
            settings,
        )
        return to_pandas(signals_df).set_index("hub_id").sort_index()

    return run


def stage_output_path(folder, day, stage):
    return folder / "out" / "cycles" / str(day) / stage


def test_interrupted_cycle_resumes_and_next_cycle_ingests_new_data(cycle, folder):
    day = FRIDAY - timedelta(1)
    with stopping_before("market_features.done"), pytest.raises(Stopped):
        cycle(day)
    files_before_resume = sorted(
        stage_output_path(folder, day, "weather_forecasts").iterdir()
    )
    signals = cycle(day)
    assert (
        sorted(stage_output_path(folder, day, "weather_forecasts").iterdir())
        == files_before_resume
    )
    assert set(signals.index) == set(
        pd.read_parquet(folder / "data" / "hub_prices.parquet")["hub_id"]
    )
    assert set(signals["trade_day"]) == {day} and signals["position"].abs().max() <= 1
    assert not signals[signals["pause_reasons"].map(len) > 0]["position"].any()

    new_rows = [
        make_observation(500, utc("2025-11-08") + timedelta(hours=hour))
        for hour in range(48)
    ]
    pq.write_table(
        make_arrow_table("observations", new_rows),
        folder / "data/observations.parquet/second.parquet",
    )
    cycle(MONDAY)
    first, second = (
        pd.read_parquet(stage_output_path(folder, d, "weather_forecasts"))
        for d in (day, MONDAY)
    )
    assert 500 in set(second["station_id"]) - set(first["station_id"])
    assert [forecasts["forecast_day"].max() for forecasts in (first, second)] == [
        FRIDAY,
        MONDAY + timedelta(1),
    ]

    logs = [
        json.loads(stage_output_path(folder, d, "log.json").read_text())
        for d in (day, MONDAY)
    ]
    assert logs[0]["model_versions"] == logs[1]["model_versions"]
    assert [log["inputs"]["observations"]["n_files"] for log in logs] == [1, 2]


def test_revision_after_decision_time_is_deferred_to_next_cycle(spark, tmp_path):
    ts = utc("2025-11-06T18:00")
    decision_time = utc("2025-11-07T18:00")
    on_time = make_observation(1, ts, 60.0, loaded_at=decision_time)
    late = make_observation(1, ts, 90.0, loaded_at=decision_time + timedelta(seconds=1))
    catalog = Catalog(
        spark,
        write_tables(
            tmp_path, observations=[make_observation(1, ts), on_time, late, late]
        ),
    )

    def get_highs_and_pending_count(day):
        stream = KnownDaysStream(spark, str(tmp_path / "history"), None, day)
        daily_df = stream.catch_up(
            combine(catalog.stream("observations"), catalog.stream("archive_responses"))
        )
        return [row.tmax_f for row in daily_df.collect()], stream.waiting.read().count()

    assert get_highs_and_pending_count(FRIDAY) == ([60], 1)
    assert get_highs_and_pending_count(MONDAY) == ([90], 0)


def test_signal_inputs_depend_on_weather_model(cycle):
    baseline = cycle(FRIDAY)
    alternative = cycle(FRIDAY, "other", CycleSettings(weather=BoostingSettings(1, 1)))
    surprise_columns = ["hdd_surprise", "cdd_surprise"]
    assert (baseline[surprise_columns] - alternative[surprise_columns]).abs().max(
        axis=None
    ) > 0.01


def test_all_hubs_pause_when_all_prices_are_stale(cycle):
    def get_stale_price_flags(day):
        return cycle(day)["pause_reasons"].map(
            lambda reasons: "stale_prices" in reasons
        )

    assert (
        not get_stale_price_flags(FRIDAY).all()
        and get_stale_price_flags(FRIDAY + timedelta(6)).all()
    )
