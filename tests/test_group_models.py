"""Tests of per-station and per-provider models and estimates against brute-force NumPy implementations."""

import itertools
import math
import tracemalloc
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from stationcast.models import mos, student_t
from stationcast.models.ensembles import solve_blend_weights
from stationcast.plans import catalog_sql, climate, forecasts, forecasts_sql, models
from stationcast.sources.tables import create_small_dataframe
from stationcast.sources.workspace import materialize
from tests.support import mae, run_sql, to_pandas

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def observed_highs(data_dir):
    return (
        run_sql(data_dir, forecasts_sql.HIGH_FORECASTS)
        .to_pandas()
        .dropna()
        .sort_values("target_day")
    )


def reference_min_blend_mse(errors):
    """Solve the optimal blend for every provider subset and return the lowest MSE with non-negative weights."""
    min_mse = math.inf
    for size in range(1, errors.shape[1] + 1):
        for subset in itertools.combinations(errors.T, size):
            matrix = np.column_stack(subset)
            kkt_matrix = np.block(
                [
                    [matrix.T @ matrix / len(matrix), np.ones((size, 1))],
                    [np.ones(size), 0],
                ]
            )
            weights = np.linalg.lstsq(kkt_matrix, np.eye(size + 1)[-1])[0][:size]
            if weights.min() >= -1e-12:
                min_mse = min(min_mse, np.mean((matrix @ weights) ** 2))
    return min_mse


@pytest.mark.parametrize("seed", range(40))
def test_blend_weights_minimize_mse_over_all_subsets(seed):
    rng = np.random.default_rng(seed)
    n_days = rng.integers(2, 12)
    errors = rng.normal(size=(n_days, 4)) @ rng.normal(size=(4, 5)) + rng.normal(0, 3)
    errors = np.column_stack([errors, errors[:, 0]])
    weights = solve_blend_weights(errors)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.mean((errors @ weights) ** 2) == pytest.approx(
        reference_min_blend_mse(errors), abs=1e-9
    )


@parametrize_datasets
def test_ensemble_weights_per_station(spark, data_dir):
    actual = dict(
        list(
            to_pandas(forecasts.ensemble_weights(spark, data_dir)).groupby("station_id")
        )
    )
    errors_by_station = {
        station: rows.pivot(
            index="target_day", columns="provider", values="error"
        ).dropna()
        for station, rows in observed_highs(data_dir).groupby("station_id")
    }
    assert actual and set(actual) == {
        station for station, errors in errors_by_station.items() if len(errors) >= 10
    }
    for station, rows in actual.items():
        errors, rows = (
            errors_by_station[station],
            rows.set_index("provider").sort_index(),
        )
        assert set(rows["n_days"]) == {len(errors)}
        np.testing.assert_allclose(rows["provider_mse"], errors.pow(2).mean())
        np.testing.assert_allclose(
            rows["blend_mse"], (errors @ rows["weight"]).pow(2).mean()
        )
        np.testing.assert_allclose(
            rows["blend_mse"], reference_min_blend_mse(errors.to_numpy())
        )


@parametrize_datasets
def test_mos_corrections_match_least_squares(spark, data_dir):
    expected = []
    for _, rows in observed_highs(data_dir).groupby(["station_id", "provider"]):
        n_train = len(rows) * 4 // 5
        if n_train >= 20:
            angle = math.tau * pd.to_datetime(rows["target_day"]).dt.dayofyear / 365.25
            design = np.column_stack(
                [np.ones(len(rows)), rows["forecast"], np.sin(angle), np.cos(angle)]
            )
            fitted = (
                design @ np.linalg.lstsq(design[:n_train], rows["actual"][:n_train])[0]
            )
            expected.append(rows.assign(train_rows=n_train, corrected=fitted)[n_train:])
    actual = to_pandas(forecasts.mos_regression(spark, data_dir))
    actual = actual.sort_values(
        ["station_id", "provider", "target_day"], ignore_index=True
    )
    pd.testing.assert_frame_equal(
        actual, pd.concat(expected, ignore_index=True)[actual.columns], rtol=1e-9
    )


def test_mos_regression_drops_constant_forecast_predictor(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(40)]
    rows = [
        (1, "p", day, 70.1, 50 + 9 * math.sin(math.tau * (n + 1) / 365.25))
        for n, day in enumerate(days)
    ]
    schema = "station_id bigint, provider string, target_day date, forecast double, actual double"
    corrected = to_pandas(
        mos.mos_regression(create_small_dataframe(spark, rows, schema))
    )
    assert len(corrected) == 8
    np.testing.assert_allclose(corrected["corrected"], corrected["actual"], rtol=1e-9)


def reference_t_fit(errors, dof):
    location, scale = np.median(errors), errors.std()
    for _ in range(1_500):
        weights = (dof + 1) / (dof + ((errors - location) / scale) ** 2)
        location = np.average(errors, weights=weights)
        scale = math.sqrt(np.mean(weights * (errors - location) ** 2))
    peak_density = (
        math.gamma((dof + 1) / 2)
        / math.gamma(dof / 2)
        / math.sqrt(dof * math.pi)
        / scale
    )
    return (
        location,
        scale,
        np.mean(
            np.log(peak_density)
            - (dof + 1) / 2 * np.log(1 + ((errors - location) / scale) ** 2 / dof)
        ),
    )


def assert_t_fits_match_reference(actual, errors):
    groups = {
        key: rows["error"] for key, rows in errors.groupby(["provider", "measure"])
    }
    fittable_keys = {
        key
        for key, values in groups.items()
        if 2 * values.round(6).value_counts().max() < len(values)
    }
    assert (
        fittable_keys
        and set(zip(actual["provider"], actual["measure"])) == fittable_keys
    )
    for key, fits in actual.groupby(["provider", "measure"]):
        assert sorted(fits["dof"]) == [3, 5, 10, 30] and set(fits["n_errors"]) == {
            len(groups[key])
        }
        assert list(fits[fits["best"]].index) == [fits["mean_log_density"].idxmax()]
        for fit in fits.itertuples():
            expected = reference_t_fit(groups[key].to_numpy(), fit.dof)
            assert (fit.location, fit.scale, fit.mean_log_density) == pytest.approx(
                expected, rel=1e-7, abs=1e-8
            )


@parametrize_datasets
def test_student_t_fit_matches_reference_fit_on_all_errors(spark, data_dir):
    assert_t_fits_match_reference(
        to_pandas(forecasts.student_t_fit(spark, data_dir)),
        run_sql(data_dir, forecasts_sql.ERRORS).to_pandas(),
    )


def test_student_t_fit_handles_small_scale_outliers_and_repeated_values(spark):
    samples = np.random.default_rng(5).standard_t(4, 20_000)
    groups = {
        "narrow": 40 + samples / 1_000,
        "wild": np.append(samples[:500], [1e7, -1e9]),
        "half constant": np.append(samples[:50], np.full(50, 0.25)),
        "nearly half constant": np.append(samples[:51], np.full(49, 0.25)),
    }
    rows = [
        (name, "tmax", float(error))
        for name, errors in groups.items()
        for error in errors
    ]
    errors_df = create_small_dataframe(
        spark, rows, "provider string, measure string, error double"
    )
    assert_t_fits_match_reference(
        to_pandas(student_t.fit_student_t(errors_df)), to_pandas(errors_df)
    )


@parametrize_datasets
def test_climate_percentiles_are_within_rank_error_bound(spark, data_dir):
    query = f"SELECT *, month(local_day) AS month FROM ({catalog_sql.READINGS})"
    readings = run_sql(data_dir, query).to_pandas()
    groups = dict(list(readings.groupby(["station_id", "month"])))
    actual = climate.approx_climate_percentiles(spark, data_dir).collect()
    assert len(actual) == 3 * len(groups)
    for row in actual:
        values = groups[row.station_id, row.month][row.measure]
        assert (row.n_readings, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_value <= row.p10 <= row.p50 <= row.p90 <= row.max_value
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_student_t_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(student_t, "_MAX_SWEEPS", 3)
    with pytest.raises(ArithmeticError, match="did not converge"):
        student_t.fit_location_scale(np.array([0.0, 1, 2, 50]), np.ones(4), 3)
