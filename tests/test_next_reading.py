import json
from dataclasses import replace
from pathlib import Path

import pytest
from stationcast.models.boosting import BoostedModel
from stationcast.operators import splits
from stationcast.plans import features_sql, models, validation, validation_sql
from stationcast.sources.history import History
from tests.support import (
    FAST_BOOSTING_SETTINGS,
    assert_same_rows,
    mae,
    rmse,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    return models.train_next_reading(spark, sample_dir, FAST_BOOSTING_SETTINGS)


def test_predictions_cover_all_training_rows_and_match_grouped_split(
    spark, sample_dir, run
):
    columns = (
        "station_id, ts, temperature_2m_next AS label, temperature_2m AS persistence"
    )
    expected = run_sql(
        sample_dir, f"SELECT {columns} FROM ({validation_sql.TRAINING_ROWS})"
    )
    predictions = run.predictions.toArrow()
    assert_same_rows(predictions.select(expected.column_names), expected)
    expected_split = validation.grouped_split(spark, sample_dir).toArrow()
    assert_same_rows(predictions.select(expected_split.column_names), expected_split)


def test_model_beats_mean_baseline_and_saved_report_matches(sample_dir, run):
    model_dir = Path(run.model_path.removeprefix("file:"))
    report = json.loads((model_dir.parent / "report.json").read_text())
    rows_by_split = dict(list(to_pandas(run.predictions).groupby("split")))
    for split in ("val", "test"):
        labels = rows_by_split[split]["label"]
        errors = rows_by_split[split]["prediction"] - labels
        assert mae(errors) < mae(labels - rows_by_split["train"]["label"].mean()) / 4
        assert report[split] == pytest.approx(
            {
                "MAE": mae(errors),
                "RMSE": rmse(errors),
                "persistence_MAE": mae(rows_by_split[split]["persistence"] - labels),
            }
        )
    feature_names = (
        run_sql(sample_dir, features_sql.FEATURE_MANIFEST)
        .sort_by("position")["name"]
        .to_pylist()
    )
    assert (model_dir / "features.txt").read_text().splitlines() == feature_names
    assert (report["data_file"], report["n_features"]) == (
        "observations.parquet",
        len(feature_names),
    )


def test_load_rejects_feature_count_mismatch(spark, run, tmp_path):
    (tmp_path / "features.txt").write_text("doy\n")
    with pytest.raises(ValueError, match="features, not 1"):
        BoostedModel.load(spark, run.model_path, str(tmp_path / "features.txt"))


def test_rolling_origin_cv_has_expected_folds_and_beats_mean_baseline(spark, tiny_dir):
    folds = to_pandas(
        models.rolling_origin_cv(spark, tiny_dir, FAST_BOOSTING_SETTINGS)
    ).sort_values("fold")
    blocks = run_sql(tiny_dir, validation_sql.CHRONOLOGICAL_BLOCKS).to_pandas()
    rows = (
        run_sql(tiny_dir, validation_sql.TRAINING_ROWS)
        .to_pandas()
        .merge(blocks, on="local_day")
    )
    assert list(folds["fold"]) == [1, 2, 3, 4]
    for fold in folds.itertuples():
        train = rows[rows["block"] <= fold.fold]
        val = rows[rows["block"] == fold.fold + 1]
        assert (fold.train_rows, fold.val_rows) == (len(train), len(val))
        assert (fold.val_first_day, fold.val_last_day) == (
            val["local_day"].min(),
            val["local_day"].max(),
        )
        assert fold.constant_mae == pytest.approx(
            mae(val["temperature_2m_next"] - train["temperature_2m_next"].mean())
        )
        assert fold.mean_mae == pytest.approx(folds["mae"].mean())
    assert folds["mae"].mean() < folds["constant_mae"].mean() / 2


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="enough complete readings"):
        models.train_evaluate(spark, empty_dir)
