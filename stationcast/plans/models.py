"""Queries that train, score and inspect the weather models, using production settings by default."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.times import utc_day
from stationcast.jobs import cycle, next_day, next_reading, release
from stationcast.models import diagnostics, probabilistic
from stationcast.models.boosting import BoostingSettings
from stationcast.models.next_day import NEXT_DAY_SETTINGS, Holdout, NextDayModels
from stationcast.models.next_reading import (
    FITS_AT_ONCE,
    NEXT_READING_SETTINGS,
    SEARCH_GRID,
    WALK_FORWARD_SETTINGS,
)
from stationcast.models.outlook import OFFICIAL_PROVIDER
from stationcast.operators.daily_features import DAILY_FEATURES
from stationcast.plans.catalog import Catalog
from stationcast.sources.history import History
from stationcast.sources.workspace import scratch_path
from stationcast.tasks import run_concurrently


def train_evaluate(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = NEXT_READING_SETTINGS,
) -> DataFrame:
    """Train the next-reading model and return its predictions for the train, validation and test splits."""
    return train_next_reading(spark, data_dir, settings).predictions


def predict_latest(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = NEXT_READING_SETTINGS,
) -> DataFrame:
    """Train, save and reload the next-reading model, then predict each station's next temperature."""
    model_path = train_next_reading(spark, data_dir, settings).model_path
    return next_reading.predict_latest(History.in_folder(spark, data_dir), model_path)


def grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: Mapping[str, Sequence] = SEARCH_GRID,
    fits_at_once: int = FITS_AT_ONCE,
) -> DataFrame:
    """Rank boosting hyperparameters by five-fold cross-validation grouped by day. The full grid takes hours."""
    history = History.in_folder(spark, data_dir)
    output_path = scratch_path(spark, "search")
    return next_reading.grid_search(
        history, output_path, grid=grid, fits_at_once=fits_at_once
    )


def learning_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preliminary search over the grid's learning rates, using only its shallowest trees."""
    grid = {
        "n_estimators": SEARCH_GRID["n_estimators"][:2],
        "max_depth": SEARCH_GRID["max_depth"][:1],
        "learning_rate": SEARCH_GRID["learning_rate"],
    }
    return grid_search(spark, data_dir, grid)


def rolling_origin_cv(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = WALK_FORWARD_SETTINGS,
    fits_at_once: int = FITS_AT_ONCE,
) -> DataFrame:
    """Evaluate the next-reading model on each block of days after training on the preceding blocks."""
    history = History.in_folder(spark, data_dir)
    return next_reading.rolling_origin_cv(
        history, settings=settings, fits_at_once=fits_at_once
    )


def next_day_extremes(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Return holdout forecasts of the next-day high and low, with the persistence baseline."""
    return _train_next_day(spark, data_dir, settings).predictions


def predict_next_day(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Train, save and reload the next-day models, then predict each station's next high and low."""
    models_path = _train_next_day(spark, data_dir, settings).models_path
    return next_day.predict_next_day(History.in_folder(spark, data_dir), models_path)


def validation_curve(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = NEXT_DAY_SETTINGS,
    extreme: str = "tmax",
) -> DataFrame:
    """Return training and holdout error per boosting iteration for the next-day high or low model."""
    holdout = Holdout.of(Catalog(spark, data_dir).days())
    return diagnostics.validation_curve(
        holdout.fit(extreme, settings), holdout, f"{extreme}_f_d1"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Rank the 28 daily features by importance in the next-day high and low models."""
    holdout = Holdout.of(Catalog(spark, data_dir).days())
    return diagnostics.feature_importance(
        spark, NextDayModels.fit(holdout, settings), holdout.train.count()
    )


def partial_dependence(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Compute the partial dependence of the next-day high forecast at five percentiles of each feature."""
    holdout = Holdout.of(Catalog(spark, data_dir).days())
    model, percentiles = run_concurrently(
        lambda: holdout.fit("tmax", settings),
        lambda: diagnostics.feature_percentiles(holdout.train, DAILY_FEATURES),
    )
    return diagnostics.partial_dependence(model, holdout.train, percentiles)


def seasonal_models(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Compare holdout high forecasts from a year-round model and separate summer and winter models."""
    history = History.in_folder(spark, data_dir)
    return next_day.compare_seasonal_models(
        history, scratch_path(spark, "seasons"), settings
    )


def quantile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout P10, P50 and P90 forecasts of the next-day high."""
    history = History.in_folder(spark, data_dir)
    return next_day.forecast_quantiles(history, scratch_path(spark, "quantiles"))


def rain_wind_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts of next-day rain probability and mean wind speed."""
    holdout = Holdout.of(
        Catalog(spark, data_dir).days(), targets=probabilistic.RAIN_WIND_TARGETS
    )
    return probabilistic.rain_wind_forecasts(holdout)


def walk_forward_station_models(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = NEXT_DAY_SETTINGS
) -> DataFrame:
    """Correct external forecasts with one model per station and target, retrained quarterly."""
    features = Catalog(spark, data_dir).decision_features()
    return next_day.backtest_station_models(
        features, scratch_path(spark, "stations"), settings
    )


def two_day_outlook(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = NEXT_DAY_SETTINGS,
    provider: str = OFFICIAL_PROVIDER,
) -> DataFrame:
    """Forecast holdout high, low and degree days one and two days ahead, with the surprise against ``provider``."""
    catalog = Catalog(spark, data_dir)
    output_path = scratch_path(spark, "outlook")
    inputs = (
        catalog.table("nwp_forecasts"),
        catalog.known_days(),
        catalog.table("stations"),
    )
    return next_day.forecast_two_days(*inputs, output_path, provider, settings)


def model_release(
    spark: SparkSession,
    data_dir: str,
    reading_settings: BoostingSettings = NEXT_READING_SETTINGS,
    daily_settings: BoostingSettings = NEXT_DAY_SETTINGS,
) -> DataFrame:
    """Publish the three production models as a new store's first version and return their validation errors."""
    history = History.in_folder(spark, data_dir)
    store_path = scratch_path(spark, "releases")
    return release.release_models(history, store_path, reading_settings, daily_settings)


def forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    settings: cycle.CycleSettings = cycle.CycleSettings(),
    decision_day: date | None = None,
) -> DataFrame:
    """Run an initial production cycle and return the signal for each hub.

    ``decision_day`` defaults to the UTC date of the latest reading.
    """
    if decision_day is None:
        decision_day = (
            Catalog(spark, data_dir)
            .table("observations")
            .agg(F.max(utc_day("ts")))
            .first()[0]
        )
    return cycle.run_cycle(
        spark, data_dir, scratch_path(spark, "cycle"), decision_day, settings=settings
    )


def train_next_reading(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = NEXT_READING_SETTINGS,
) -> next_reading.TrainingRun:
    """Train and save the next-reading model used by several queries."""
    history = History.in_folder(spark, data_dir)
    output_path = scratch_path(spark, "next-reading")
    return next_reading.train_evaluate(history, output_path, settings=settings)


def _train_next_day(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> next_day.NextDayRun:
    history = History.in_folder(spark, data_dir)
    output_path = scratch_path(spark, "next-day")
    return next_day.train_extremes(history, output_path, settings=settings)
