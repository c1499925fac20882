"""Tests that operators which partition large groups match a single sort of each whole group."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationcast.operators.quantiles import exact_percentiles, count_values
from stationcast.operators.rolling import LookbackSpec
from stationcast.operators.row_features import with_window_features
from stationcast.sources.tables import create_small_dataframe
from tests.support import to_pandas, utc

MEASURES = ["temperature_2m", "dew_point_2m"]

hypothesis_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def generate_irregular_series(rng):
    """Yield readings with bursts, long gaps, nulls, a stuck sensor and skewed row counts per station."""
    for station_id, count in enumerate([400, 60, 3, 1]):
        ts = utc("1969-10-01")
        for step in range(count):
            ts += timedelta(
                seconds=rng.choice([1, 60, *[3_600] * 12, 86_400, 86_400 * 70])
            )
            values = [
                None if rng.random() < 0.02 else rng.uniform(-20, 110) for _ in MEASURES
            ]
            yield station_id, ts, *([1e6 + 0.1] * 2 if 100 < step < 150 else values)


@hypothesis_settings
@given(
    seed=st.integers(0, 1_000),
    lags=st.sets(st.integers(1, 12), max_size=2),
    frames=st.sets(st.integers(2, 40), min_size=1, max_size=2),
    horizon=st.integers(1, 5),
    measures=st.sampled_from([MEASURES[:1], MEASURES]),
)
def test_window_features_match_single_window_per_station(
    spark, set_option, seed, lags, frames, horizon, measures
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    schema = (
        "station_id bigint, ts timestamp, temperature_2m double, dew_point_2m double"
    )
    readings_df = create_small_dataframe(
        spark, generate_irregular_series(Random(seed)), schema
    )
    features_df = with_window_features(
        readings_df, measures, LookbackSpec(tuple(lags), tuple(frames)), horizon
    )
    result = to_pandas(features_df).sort_values("ts")
    assert len(result) == len(result.drop_duplicates(["station_id", "ts"])) == 464
    for _, station_rows in result.groupby("station_id"):
        for measure in measures:
            values = station_rows[measure]
            expected = {"next": values.shift(-horizon)} | {
                f"lag{lag}": values.shift(lag) for lag in lags
            }
            for size in frames:
                expected[f"roll{size}"] = values.rolling(size).apply(np.mean, raw=True)
                expected[f"std{size}"] = values.rolling(size).apply(
                    lambda v: np.std(v - v[0], ddof=1), raw=True
                )
            for suffix, expected_values in expected.items():
                np.testing.assert_allclose(
                    station_rows[f"{measure}_{suffix}"],
                    expected_values,
                    rtol=1e-12,
                    atol=1e-12,
                )


@pytest.mark.parametrize("sizes", [{"lags": (0,)}, {"frames": (1,)}])
def test_lookback_spec_rejects_sizes_below_minimum(sizes):
    with pytest.raises(ValueError, match="at least"):
        LookbackSpec(**sizes)


@hypothesis_settings
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False)
        | st.floats(1, 1.001)
        | st.just(0.5),
        min_size=1,
    )
)
def test_exact_percentiles_match_nearest_rank(spark, values):
    percentiles = [1, 50, 80, 100]
    groups = {"some": values, "tripled": values * 3 + [-7.0]}
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    value_counts_df = count_values(
        create_small_dataframe(spark, rows, "key string, x double"), ["key"], "x"
    )
    actual = exact_percentiles(value_counts_df, ["key"], percentiles).collect()
    assert sorted((row.key, row.percentile, row.value) for row in actual) == [
        (key, percentile, sorted(group)[math.ceil(percentile * len(group) / 100) - 1])
        for key, group in groups.items()
        for percentile in percentiles
    ]
