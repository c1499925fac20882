"""Individual steps of the ingest and feature jobs, exposed as standalone queries for inspection or reuse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions import calendar, times
from stationcast.operators import (
    cleaning,
    daily,
    daily_features,
    encoding,
    sequences,
    splits,
)
from stationcast.operators.reshape import alias_columns
from stationcast.operators.rolling import DEFAULT_LOOKBACK, LookbackSpec
from stationcast.operators.row_features import with_window_features
from stationcast.plans.catalog import Catalog
from stationcast.sources import csv_files
from stationcast.variables import DAY_KEY, MEASURES, READING_KEY

_NO_LOOKBACK = LookbackSpec(lags=(), frames=())


def resolve_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-based index and name of the timestamp column in each CSV export."""
    return csv_files.detect_time_columns(Catalog(spark, data_dir).table("csv_files"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV line's timestamp, handling any UTC offset. Unparseable values become null."""
    return csv_files.parse_typed_rows(_load_csv_lines(spark, data_dir)).select(
        "file_id", "line_no", "ts"
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each CSV line's six measures to numbers. Invalid values become null."""
    return csv_files.parse_typed_rows(_load_csv_lines(spark, data_dir)).select(
        "file_id", "line_no", *MEASURES
    )


def narrow_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each CSV line's weather code to a small integer where valid."""
    return csv_files.parse_typed_rows(_load_csv_lines(spark, data_dir)).select(
        "file_id", "line_no", "weather_code"
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing precipitation with 0 in the latest version of each reading, keeping incomplete rows."""
    return cleaning.fill_missing(_load_deduplicated_readings(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings missing any of the seven variables, without imputing values first."""
    return cleaning.drop_incomplete(_load_deduplicated_readings(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each reading's weather code, including an indicator column for missing codes."""
    codes = _load_deduplicated_readings(spark, data_dir).select(
        *READING_KEY, "weather_code"
    )
    return encoding.one_hot(codes, "weather_code", encoding.code_levels(codes))


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's timestamp to its station's local time."""
    catalog = Catalog(spark, data_dir)
    readings = cleaning.with_time_zone(catalog.readings(), catalog.table("stations"))
    return readings.select(
        *READING_KEY, "tz", times.to_local_time("ts", F.col("tz")).alias("local_time")
    )


def local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's date in its station's time zone."""
    return (
        Catalog(spark, data_dir).history().readings().select(*READING_KEY, "local_day")
    )


def seasonal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day of year with its sine and cosine encoding."""
    return local_day(spark, data_dir).withColumns(
        calendar.seasonal_encoding("local_day")
    )


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per local day across all stations."""
    return splits.distinct_days(local_day(spark, data_dir))


def rows_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings taken on holidays, as an example of filtering by a set of local days."""
    catalog = Catalog(spark, data_dir)
    holidays = catalog.table("holidays").selectExpr("holiday_date AS local_day")
    return splits.rows_for_days(catalog.history().readings(), holidays)


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each station's readings in timestamp order."""
    return sequences.with_time_position(
        Catalog(spark, data_dir).readings().select(*READING_KEY)
    )


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned reading for each station."""
    return sequences.latest_per_key(
        Catalog(spark, data_dir).readings(), ["station_id"], ["ts"]
    )


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the earliest ``n`` cleaned readings across all stations."""
    readings = cleaning.earliest_readings(
        Catalog(spark, data_dir).table("observations"), n
    )
    return sequences.preview(readings, "ts", n)


def lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure lagged by 1, 2, 3 and 7 readings."""
    lookback = LookbackSpec(frames=())
    columns = [name for measure in MEASURES for name in lookback.names(measure)]
    return _build_window_features(spark, data_dir, lookback).select(
        *READING_KEY, *columns
    )


def category_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous weather code for each reading."""
    return _build_window_features(spark, data_dir, _NO_LOOKBACK).select(
        *READING_KEY, *encoding.CODE_COLUMNS
    )


def lead_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's value at the next reading as a candidate label."""
    label_columns = [f"{measure}_next" for measure in MEASURES]
    return _build_window_features(spark, data_dir, _NO_LOOKBACK).select(
        *READING_KEY, *label_columns
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's rolling mean over the last 7, 14 and 30 readings."""
    return _build_rolling_features(spark, data_dir, "roll")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's rolling sample standard deviation over the last 7, 14 and 30 readings."""
    return _build_rolling_features(spark, data_dir, "std")


def trailing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten years of each station's daily calendar."""
    return daily.trailing_years(_load_daily_calendar(spark, data_dir))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of week, day of year and month for each station and day."""
    return _load_daily_calendar(spark, data_dir).select(
        *DAY_KEY, *alias_columns(calendar.calendar_fields("local_day"))
    )


def prior_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily values over the previous 3 and 7 days, excluding the current day."""
    days = daily_features.with_day_number(_load_daily_calendar(spark, data_dir))
    return days.select(*DAY_KEY, *alias_columns(daily_features.prior_rolling_means()))


def prior_rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum precipitation over the previous 3 and 7 days, excluding the current day."""
    days = daily_features.with_day_number(_load_daily_calendar(spark, data_dir))
    return days.select(*DAY_KEY, *alias_columns(daily_features.prior_rain_sums()))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table as a design matrix (feature array and labels) for use with other estimators."""
    features_df = daily_features.daily_features(Catalog(spark, data_dir).days())
    label_columns = ["tmax_f_d1", "tmin_f_d1"]
    feature_columns = encoding.select_features(
        features_df, exclude=[*DAY_KEY, *label_columns]
    )
    return features_df.select(
        *DAY_KEY, F.array(*feature_columns).alias("features"), *label_columns
    )


def _load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.extract_data_lines(Catalog(spark, data_dir).table("csv_files"))


def _load_deduplicated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_readings(Catalog(spark, data_dir).table("observations"))


def _load_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.fill_calendar_gaps(Catalog(spark, data_dir).days())


def _build_window_features(
    spark: SparkSession, data_dir: str, lookback: LookbackSpec
) -> DataFrame:
    return with_window_features(
        Catalog(spark, data_dir).readings().drop("loaded_at"), MEASURES, lookback
    )


def _build_rolling_features(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    columns = [
        f"{measure}_{kind}{size}"
        for measure in MEASURES
        for size in DEFAULT_LOOKBACK.frames
    ]
    return _build_window_features(
        spark, data_dir, LookbackSpec(lags=(), statistics=(kind,))
    ).select(*READING_KEY, *columns)
