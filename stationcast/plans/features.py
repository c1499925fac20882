"""Queries that build the models' feature tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.numbers import finite
from stationcast.jobs import feature_lists
from stationcast.jobs.next_day import build_daily_features
from stationcast.operators import cleaning, daily
from stationcast.operators import row_features as rows
from stationcast.operators.rolling import DEFAULT_LOOKBACK, LookbackSpec
from stationcast.plans.catalog import Catalog
from stationcast.sources.workspace import materialize, scratch_path
from stationcast.variables import DEFAULT_TARGET, READING_KEY

LEVELS_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-day training table: 28 daily features, labelled with the next day's high and low."""
    return build_daily_features(
        Catalog(spark, data_dir).history(), scratch_path(spark, "daily")
    )


def training_window_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds, size and completeness of each station's ten-year training window."""
    return daily.window_span(Catalog(spark, data_dir).days())


def lags_rolls_with_nulls(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_TARGET,
    lookback: LookbackSpec = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Compute lags, rolling statistics and the next-value label without dropping null readings."""
    deduplicated_df = cleaning.deduplicate_readings(
        Catalog(spark, data_dir).table("observations")
    )
    series_df = deduplicated_df.select(
        *READING_KEY, finite(measure).alias(measure), "weather_code"
    )
    return rows.with_window_features(series_df, [measure], lookback).selectExpr(
        *READING_KEY,
        measure,
        *(
            f"{name} AS {name.removeprefix(f'{measure}_')}"
            for name in lookback.names(measure)
        ),
        f"{measure}_next AS label",
        "weather_code_lag1",
    )


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-reading training table: 68 numeric features, one-hot weather codes and the label."""
    history = Catalog(spark, data_dir).history()
    readings_df = history.sliced_readings()
    codes_df = history.sliced_readings(["weather_code"])
    return rows.row_features(
        readings_df, rows.learn_feature_names(readings_df, codes=codes_df)
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring features for each station's latest reading."""
    history = Catalog(spark, data_dir).history()
    readings_df = history.readings()
    # Older readings are only needed for the weather code levels, so avoid sorting or materializing their measures.
    codes_df = materialize(
        readings_df.select(
            *READING_KEY, *cleaning.existing_columns(readings_df, ["weather_code"])
        )
    )
    recent_df = history.readings_from(materialize(rows.lookback_starts(codes_df)))
    return rows.latest_features(
        recent_df, rows.learn_feature_names(recent_df, codes=codes_df)
    ).drop("label")


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next-reading model's ordered feature list and read it back."""
    readings_df = Catalog(spark, data_dir).readings()
    return feature_lists.store_feature_manifest(
        readings_df, scratch_path(spark, "features")
    )


def align_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = LEVELS_CUTOFF
) -> DataFrame:
    """One-hot encode readings at or after the cutoff using the weather codes seen before it."""
    readings_df = Catalog(spark, data_dir).readings()
    levels_path = scratch_path(spark, "levels")
    feature_lists.store_code_levels(readings_df, cutoff, levels_path)
    return feature_lists.encode_new_readings(readings_df, cutoff, levels_path)
