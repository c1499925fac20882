"""Features and labels for the next-day models.

Window frames are ranges of calendar days, so the input does not need gap filling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.calendar import calendar_fields
from stationcast.operators.daily import DAILY_VALUES, TRAINING_YEARS, trailing_years
from stationcast.variables import DAY_KEY

# Maps feature name prefixes to the daily columns used for lags and rolling means.
_ROLLING_MEAN_COLUMNS = {
    "tavg": "tavg_f",
    "tmax": "tmax_f",
    "tmin": "tmin_f",
    "rh": "rh_mean",
    "wind": "wind_mean",
}
_LAG_COLUMNS = {**_ROLLING_MEAN_COLUMNS, "precip": "precip_sum"}
_ROLLING_WINDOW_DAYS = (3, 7)

# Days of history needed to compute one day's features, including the current day.
FEATURE_HISTORY_DAYS = max(_ROLLING_WINDOW_DAYS) + 1

DAILY_FEATURES = (
    *DAILY_VALUES,
    *(f"{prefix}_lag1" for prefix in _LAG_COLUMNS),
    *(
        f"{prefix}_roll{days}"
        for prefix in (*_ROLLING_MEAN_COLUMNS, "rain")
        for days in _ROLLING_WINDOW_DAYS
    ),
    "dow",
    "doy",
    "month",
)


def prior_rolling_means(
    window_days: Sequence[int] = _ROLLING_WINDOW_DAYS,
) -> dict[str, Column]:
    """Build ``{prefix}_roll{n}``, the mean over the previous n days. Only one non-null value is required."""
    windows = {days: _prior_days_window(days) for days in window_days}
    return {
        f"{prefix}_roll{days}": F.avg(source_col).over(window)
        for prefix, source_col in _ROLLING_MEAN_COLUMNS.items()
        for days, window in windows.items()
    }


def prior_rain_sums(
    window_days: Sequence[int] = _ROLLING_WINDOW_DAYS,
) -> dict[str, Column]:
    """Build ``rain_roll{n}``, the total precipitation over the previous n days."""
    return {
        f"rain_roll{days}": F.sum("precip_sum").over(_prior_days_window(days))
        for days in window_days
    }


def daily_features(
    daily: DataFrame,
    years: int = TRAINING_YEARS,
    targets: Sequence[str] = ("tmax_f", "tmin_f"),
    horizon: int = 1,
) -> DataFrame:
    """Build the training table of ``DAILY_FEATURES`` and ``{target}_d{horizon}`` labels, ``horizon`` days ahead.

    A row is kept if every day from the previous day to the label date is in the training window and has readings.
    """
    day_window = _station_day_window()
    labels = {
        f"{target}_d{horizon}": F.lead(target, horizon).over(day_window)
        for target in targets
    }
    days_to_label = F.datediff(
        F.lead("local_day", horizon).over(day_window), "local_day"
    )
    return (
        _build_daily_features(daily, years, labels | {"_reach": days_to_label})
        .filter(F.col("_reach") == horizon)
        .select(*DAY_KEY, *DAILY_FEATURES, *labels)
    )


def unlabelled_daily_features(
    daily: DataFrame, years: int = TRAINING_YEARS
) -> DataFrame:
    """Build features for days whose previous day has readings. ``is_last`` flags each station's latest day."""
    is_last = F.lead("local_day").over(_station_day_window()).isNull()
    return _build_daily_features(daily, years, {"is_last": is_last}).select(
        *DAY_KEY, *DAILY_FEATURES, "is_last"
    )


def _build_daily_features(
    daily: DataFrame, years: int, extra_cols: dict[str, Column]
) -> DataFrame:
    day_window = _station_day_window()
    columns = {
        **{
            f"{prefix}_lag1": F.lag(source_col).over(day_window)
            for prefix, source_col in _LAG_COLUMNS.items()
        },
        **prior_rolling_means(),
        **prior_rain_sums(),
        **calendar_fields("local_day"),
        **extra_cols,
        "_days_from_previous": F.datediff(
            "local_day", F.lag("local_day").over(day_window)
        ),
    }
    return (
        with_day_number(trailing_years(daily.filter("n_readings > 0"), years))
        .withColumns(columns)
        .filter("_days_from_previous = 1")
    )


def with_day_number(daily: DataFrame) -> DataFrame:
    """Add ``day_number``, the common sort key that lets all windows in this module share one sort."""
    return daily.withColumn("day_number", F.unix_date("local_day"))


def _station_day_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("day_number")


def _prior_days_window(days: int) -> WindowSpec:
    return _station_day_window().rangeBetween(-days, -1)
