from datetime import date, timedelta

import pytest
from stationcast.operators.daily_features import DAILY_FEATURES
from stationcast.operators.row_features import (
    latest_features,
    learn_feature_names,
    row_features,
)
from stationcast.plans import features, features_sql, steps, validation
from stationcast.sources.history import History
from tests.support import (
    assert_same_rows,
    make_observation,
    run_sql,
    to_pandas,
    utc,
    write_tables,
)


def make_increasing_series(count, station_id=1):
    return [
        make_observation(station_id, utc("2024-06-01") + timedelta(hours=n), float(n))
        for n in range(1, count + 1)
    ]


def expected_encoded_rows(data_dir, condition, without=""):
    """Compute the expected row features in SQL, with the one-hot columns listed in the SQL feature manifest."""
    feature_names = (
        run_sql(data_dir, features_sql.FEATURE_MANIFEST)
        .sort_by("position")["name"]
        .to_pylist()
    )
    one_hot_exprs = [
        f"""({column} IS NOT DISTINCT FROM {level.replace("nan", "NULL")})::INT AS "{column}_{level}" """
        for column, _, level in (name.rpartition("_") for name in feature_names[68:])
    ]
    return run_sql(
        data_dir,
        f"""SELECT * EXCLUDE (weather_code, weather_code_lag1, {without}), {", ".join(one_hot_exprs)}
            FROM ({features_sql.UNENCODED_ROW_FEATURES}) WHERE {condition}""",
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_row_features_and_latest_features_match_sql(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        features.row_features(spark, data_dir).toArrow(),
        expected_encoded_rows(data_dir, "label IS NOT NULL"),
    )
    expected_latest = expected_encoded_rows(data_dir, "label IS NULL", without="label")
    assert_same_rows(
        features.latest_features(spark, data_dir).toArrow(), expected_latest
    )


def test_thirty_readings_suffice_for_scoring_but_not_training(spark, tmp_path):
    rows = (
        make_increasing_series(40)
        + make_increasing_series(30, station_id=2)
        + make_increasing_series(29, station_id=3)
    )
    readings_df = History.in_folder(
        spark, write_tables(tmp_path, observations=rows)
    ).readings()
    feature_names = learn_feature_names(readings_df)

    def collect_persistence(df):
        return sorted(map(tuple, df.select("station_id", "persistence").collect()))

    assert collect_persistence(row_features(readings_df, feature_names)) == [
        (1, n) for n in range(30, 40)
    ]
    assert collect_persistence(row_features(readings_df, feature_names, horizon=8)) == [
        (1, 30),
        (1, 31),
        (1, 32),
    ]
    assert collect_persistence(latest_features(readings_df, feature_names)) == [
        (1, 40),
        (2, 30),
    ]
    assert collect_persistence(
        latest_features(readings_df, feature_names, require_label=True)
    ) == [(1, 39)]


def test_feature_names_depend_on_target_and_available_measures(spark, tmp_path):
    readings_df = History.in_folder(
        spark, write_tables(tmp_path, observations=make_increasing_series(35))
    ).readings()
    feature_names = learn_feature_names(readings_df, "wind_speed_10m")
    assert "temperature_2m" in feature_names and "wind_speed_10m" not in feature_names
    assert feature_names[68:] == [
        "weather_code_3",
        "weather_code_lag1_3",
        "weather_code_lag1_nan",
    ]
    assert (
        learn_feature_names(readings_df, include_current_target=True)[0]
        == "temperature_2m"
    )

    partial_df = readings_df.drop("dew_point_2m", "weather_code")
    assert len(learn_feature_names(partial_df)) == 68 - 11
    assert row_features(partial_df, learn_feature_names(partial_df)).count() == 5
    with pytest.raises(ValueError, match="dew_point_2m"):
        learn_feature_names(partial_df, "dew_point_2m")


def test_daily_features_exclude_missing_day_and_adjacent_days(spark, tmp_path):
    rain_by_day = {1: 1, 2: 0, 3: 2, 5: 1, 6: 0, 7: 3, 8: 0}
    rows = [
        make_observation(
            1, utc(f"2024-01-0{day} 18:00"), 48.0 + 2 * day, precipitation=float(inches)
        )
        for day, inches in rain_by_day.items()
    ]
    data_dir = write_tables(tmp_path, observations=rows)
    features_df = features.daily_features(spark, data_dir)
    assert (
        tuple(features_df.columns[2:-2]) == DAILY_FEATURES and len(DAILY_FEATURES) == 28
    )
    actual_df = features_df.select(
        "local_day", "tmax_lag1", "tmax_f_d1", "tmax_roll3", "rain_roll3"
    )
    assert sorted(actual_df.collect()) == [
        (date(2024, 1, 2), 50, 54, 50, 1),
        (date(2024, 1, 6), 58, 62, 56, 3),
        (date(2024, 1, 7), 60, 64, 59, 1),
    ]
    scores = validation.persistence_daily(spark, data_dir).collect()
    assert {(row.baseline_lag, row.mae) for row in scores} == {(0, 2), (1, 4)}


def test_one_hot_columns_are_sorted_lexicographically_and_include_null_level(
    spark, tmp_path
):
    rows = [
        row | {"weather_code": code}
        for row, code in zip(make_increasing_series(3), (3, 10, None))
    ]
    encoded = to_pandas(
        steps.one_hot(spark, write_tables(tmp_path, observations=rows))
    ).sort_values("ts")
    assert list(encoded.columns[2:]) == [
        "weather_code_10",
        "weather_code_3",
        "weather_code_nan",
    ]
    assert encoded.iloc[:, 2:].values.tolist() == [[0, 1, 0], [1, 0, 0], [0, 0, 1]]


def test_all_codes_are_unseen_without_stored_levels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, observations=[make_observation(1, utc("2025-01-01"))]
    )
    assert features.align_features(spark, data_dir).select(
        "code_flags", "unseen"
    ).collect() == [([], True)]
