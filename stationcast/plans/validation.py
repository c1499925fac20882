"""Queries that build data splits and cross-validation folds, and evaluate persistence baselines on them."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import baselines, splits
from stationcast.operators.daily_features import daily_features
from stationcast.operators.row_features import usable_readings
from stationcast.plans.catalog import Catalog
from stationcast.variables import DAY_KEY, READING_KEY


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the training rows to train, validation and test splits, grouped by day."""
    readings = _training_rows(spark, data_dir).select(*READING_KEY, "local_day")
    day_splits = splits.grouped_split(splits.distinct_days(readings))
    return splits.with_day_labels(readings, day_splits).select(
        *readings.columns, "split"
    )


def grouped_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the days with training rows to five folds of nearly equal size."""
    return splits.grouped_kfold(splits.distinct_days(_training_rows(spark, data_dir)))


def chronological_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the days with training rows into five chronological blocks."""
    return splits.chronological_blocks(
        splits.distinct_days(_training_rows(spark, data_dir))
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation days for each walk-forward fold."""
    folds = splits.expanding_folds(chronological_blocks(spark, data_dir))
    return folds.select("fold", "local_day", "block", "role", "n_rows")


def chronological_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's usable days chronologically, holding out the latest 20%."""
    return _daily_holdout(spark, data_dir).select(
        *DAY_KEY, "position", "n_days", "split"
    )


def persistence_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the persistence baseline error (next reading equals the current one) per station and measure."""
    return baselines.reading_persistence(
        usable_readings(Catalog(spark, data_dir).readings())
    )


def persistence_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of naive next-day high and low forecasts on each station's holdout set."""
    return baselines.daily_persistence(
        _daily_holdout(spark, data_dir).filter("split = 'val'")
    )


def persistence_rolling_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the persistence baseline error for each walk-forward fold."""
    return baselines.walk_forward_persistence(_training_rows(spark, data_dir))


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_readings(Catalog(spark, data_dir).history().readings())


def _daily_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.chronological_holdout(daily_features(Catalog(spark, data_dir).days()))
