import hashlib
import json
import math
from datetime import timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from stationcast.__main__ import main
from stationcast.variables import VARIABLES
from tests.support import utc

SMALL_MODEL_ARGS = ["--n-estimators", "2", "--max-depth", "3"]


@pytest.fixture
def city_csv(tmp_path):
    """Write a CSV of synthetic readings for one station, with no station ID, spanning a DST transition."""
    lines = [",".join(["date", *VARIABLES])]
    for hour in range(24 * 40):
        local_ts = (utc("2024-02-20") + timedelta(hours=hour)).astimezone(
            ZoneInfo("America/Chicago")
        )
        temperature = round(
            55 + 10 * math.sin(hour / 90) + 5 * math.sin(hour * math.tau / 24), 1
        )
        lines.append(
            f"{local_ts.isoformat(' ')},{temperature},60,40,,{hour % 9},{temperature - 2},{hour % 3}.0"
        )
    (tmp_path / "city.csv").write_text("\n".join(lines))
    return str(tmp_path / "city.csv")


def test_train_and_predict_from_single_csv(spark, city_csv, tmp_path):
    target_args = ["--target", "wind_speed_10m"]
    main(["train", city_csv, str(tmp_path / "run"), *target_args, *SMALL_MODEL_ARGS])
    report = json.loads((tmp_path / "run" / "report.json").read_text())
    assert (report["data_file"], report["target"]) == ("city.csv", "wind_speed_10m")
    assert report["params"]["max_depth"] == 3
    assert report["data_md5"] == hashlib.md5(Path(city_csv).read_bytes()).hexdigest()
    since_args = ["--since", "2024-03-28"]
    main(
        [
            "predict",
            city_csv,
            str(tmp_path / "run" / "model"),
            *since_args,
            "--save",
            str(tmp_path / "next"),
        ]
    )
    (forecast,) = spark.read.parquet(str(tmp_path / "next")).collect()
    assert (forecast.station_id, forecast.wind_speed_10m) == (0, 959 % 9)


def test_train_and_predict_daily(spark, city_csv, tmp_path, capsys):
    main(["train-daily", city_csv, str(tmp_path / "run"), *SMALL_MODEL_ARGS])
    main(["predict-daily", city_csv, str(tmp_path / "run" / "models")])
    assert "|2024-03-30|2024-03-31" in capsys.readouterr().out


def test_runs_query_by_name(spark, tiny_dir, capsys):
    main(["query", "training_window_span", tiny_dir])
    assert "cutoff_day" in capsys.readouterr().out
