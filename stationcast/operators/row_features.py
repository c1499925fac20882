"""Feature and label generation for the next-reading model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.calendar import seasonal_encoding
from stationcast.operators.cleaning import existing_columns
from stationcast.operators.encoding import (
    CODE_COLUMNS,
    align_features,
    indicator_counts,
    levels_in,
    one_hot,
)
from stationcast.operators.rolling import (
    DEFAULT_LOOKBACK,
    LookbackSpec,
    add_lag_rolling_features,
)
from stationcast.operators.sequences import (
    has_neighbours,
    time_ordered_window,
    latest_per_key,
    with_neighbour_columns,
)
from stationcast.variables import DEFAULT_TARGET, MEASURES, READING_KEY

# Non-feature columns of a feature table. `persistence` is the target's current value.
ROW_COLUMNS = (*READING_KEY, "local_day", "label", "persistence")


def numeric_feature_names(
    measures: Sequence[str] = MEASURES,
    target: str = DEFAULT_TARGET,
    include_current_target: bool = False,
) -> list[str]:
    """Return the feature names that do not depend on the data (68 for all six measures)."""
    current_features = [
        name for name in measures if include_current_target or name != target
    ]
    lookback_features = [
        name for measure in measures for name in DEFAULT_LOOKBACK.names(measure)
    ]
    return [*current_features, "doy", "sin_doy", "cos_doy", *lookback_features]


def learn_feature_names(
    readings: DataFrame,
    target: str = DEFAULT_TARGET,
    include_current_target: bool = False,
    codes: DataFrame | None = None,
) -> list[str]:
    """Return the ordered feature names: numeric features, then one-hot weather code indicators.

    If ``readings`` is a subset of the history, ``codes`` supplies the key and code of every reading in the full history.
    """
    measures = existing_columns(readings, MEASURES)
    if target not in measures:
        raise ValueError(f"The target must be one of {measures}, not {target!r}")
    codes = readings if codes is None else codes
    indicators = indicator_counts(codes) if "weather_code" in codes.columns else {}
    return [
        *numeric_feature_names(measures, target, include_current_target),
        *indicators,
    ]


def with_window_features(
    readings: DataFrame,
    measures: Sequence[str],
    lookback: LookbackSpec = DEFAULT_LOOKBACK,
    horizon: int = 1,
    slice_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add lag, lead and rolling features without dropping any rows.

    Adds the lags and rolling statistics of ``measures``, ``weather_code_lag1``, every measure's
    value ``horizon`` rows ahead as ``{measure}_next``, and a ``usable`` flag for readings with
    enough preceding and following rows to compute all of these. Pass ``slice_sizes`` to
    repartition the result for date-partitioned writes.
    """
    lookback_rows = max(lookback.depth, 1)

    def add_features(df: DataFrame, series: Sequence[str]) -> DataFrame:
        return _add_window_features(df, series, measures, lookback, horizon)

    return with_neighbour_columns(
        readings, add_features, lookback_rows, horizon, slice_sizes
    )


def usable_readings(readings: DataFrame) -> DataFrame:
    """Return the readings eligible for the feature table, without computing the features."""
    return with_window_features(readings, measures=()).filter("usable").drop("usable")


def row_features(
    readings: DataFrame,
    feature_names: Sequence[str],
    target: str = DEFAULT_TARGET,
    horizon: int = 1,
) -> DataFrame:
    """Build the training table with ``ROW_COLUMNS`` and the requested features.

    ``readings`` must be cleaned and include ``local_day``. The label is the target ``horizon``
    readings ahead, so a series of n readings yields n - 29 - horizon rows.
    """
    inputs = _select_input_columns(readings)
    features = with_window_features(
        inputs, existing_columns(inputs, MEASURES), horizon=horizon
    )
    return _encode(features.filter("usable"), feature_names, target)


def latest_features(
    readings: DataFrame,
    feature_names: Sequence[str],
    target: str = DEFAULT_TARGET,
    require_label: bool = False,
) -> DataFrame:
    """Return the feature row for each station's latest reading, using only the required lookback.

    With ``require_label``, use the previous reading instead, whose label is already known.
    """
    required_rows = DEFAULT_LOOKBACK.depth + 1
    recent = latest_per_key(
        _select_input_columns(readings),
        ["station_id"],
        ["ts"],
        required_rows + require_label,
    )
    numbered = recent.withColumn(
        "_place", F.row_number().over(time_ordered_window(["station_id"]))
    )
    features = _add_window_features(
        numbered,
        ["station_id"],
        existing_columns(recent, MEASURES),
        DEFAULT_LOOKBACK,
        1,
    )
    return _encode(
        features.filter("usable" if require_label else f"_place = {required_rows}"),
        feature_names,
        target,
    )


def lookback_starts(readings: DataFrame) -> DataFrame:
    """Return the ``start`` timestamp of the lookback window for each station's latest reading."""
    lookback_readings = latest_per_key(
        readings.select(*READING_KEY),
        ["station_id"],
        ["ts"],
        DEFAULT_LOOKBACK.depth + 1,
    )
    return lookback_readings.groupBy("station_id").agg(F.min("ts").alias("start"))


def _select_input_columns(readings: DataFrame) -> DataFrame:
    return readings.select(
        *READING_KEY,
        "local_day",
        *existing_columns(readings),
        *existing_columns(readings, ["_slice"]),
    )


def _add_window_features(
    df: DataFrame,
    series: Sequence[str],
    measures: Sequence[str],
    lookback: LookbackSpec,
    horizon: int,
) -> DataFrame:
    window = time_ordered_window(series)
    columns = {
        **{
            f"{name}_next": F.lead(name, horizon).over(window)
            for name in existing_columns(df, MEASURES)
        },
        **{
            f"{name}_lag1": F.lag(name).over(window)
            for name in existing_columns(df, ["weather_code"])
        },
        "usable": has_neighbours(window, lookback.depth, horizon),
    }
    return add_lag_rolling_features(df.withColumns(columns), series, measures, lookback)


def _encode(
    features: DataFrame, feature_names: Sequence[str], target: str
) -> DataFrame:
    encoded = features.withColumns(
        {
            **seasonal_encoding("local_day"),
            "label": F.col(f"{target}_next"),
            "persistence": F.col(target),
        }
    )
    for column in existing_columns(encoded, CODE_COLUMNS):
        encoded = one_hot(encoded, column, levels_in(feature_names, column))
    return align_features(encoded, feature_names, keep=ROW_COLUMNS)
