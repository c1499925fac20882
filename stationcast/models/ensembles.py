"""Ensembles of provider forecasts, with equal weights or weights optimised per station."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.tasks import register_module_by_value
from stationcast.variables import TARGET_KEY

register_module_by_value(__name__)

_WEIGHTS_SCHEMA = """
    station_id bigint, provider string, n_days bigint, weight double, provider_mse double,
    blend_mse double"""
_RELATIVE_GAIN = 1e-12


def ensemble_forecast(errors_df: DataFrame) -> DataFrame:
    """Return the mean, median and spread of provider forecasts per station, day and measure."""
    sorted_sql = "sort_array(collect_list(forecast))"
    median = F.expr(
        f"({sorted_sql}[(count(*) - 1) div 2] + {sorted_sql}[count(*) div 2]) / 2"
    )
    return errors_df.groupBy(*TARGET_KEY, "measure").agg(
        F.count("*").cast("int").alias("n_members"),
        F.avg("forecast").alias("ensemble_mean"),
        median.alias("ensemble_median"),
        F.stddev_samp("forecast").alias("spread"),
        F.max("actual").alias("actual"),
        F.expr("avg(forecast) - max(actual) AS error"),
    )


def fit_ensemble_weights(highs_df: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit per-station provider weights that minimise the squared error of the daily high.

    Only days on which all of a station's providers have a non-null error are used. Each group has
    one row per such day, so its size is bounded by the date range.
    """
    daily_df = (
        highs_df.filter("error IS NOT NULL")
        .groupBy(*TARGET_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("provider", "error"))).alias("members")
        )
        .selectExpr(
            *TARGET_KEY, "members.provider AS providers", "members.error AS errors"
        )
    )
    station_window = Window.partitionBy("station_id")
    all_providers = F.array_distinct(
        F.flatten(F.collect_set("providers").over(station_window))
    )
    complete_days_df = (
        daily_df.withColumn("shared", F.size("providers") == F.size(all_providers))
        .filter("shared")
        .withColumn("n_days", F.count("*").over(station_window))
        .filter(F.col("n_days") >= min_days)
        .select("station_id", "providers", "errors")
    )
    return complete_days_df.groupBy("station_id").applyInArrow(
        _blend_station, _WEIGHTS_SCHEMA
    )


def solve_blend_weights(errors: np.ndarray) -> np.ndarray:
    """Return non-negative weights, summing to 1, that minimise the norm of ``errors @ weights``.

    Uses the algorithm of Wolfe (1976) for the minimum-norm point of a polytope.
    """
    weights = np.zeros(errors.shape[1])
    weights[np.square(errors).sum(axis=0).argmin()] = 1.0
    while True:
        blend_errors = errors @ weights
        active_mask = weights > 0
        active_mask[(blend_errors @ errors).argmin()] = True
        candidate_weights = _optimize_active_set(errors, weights, active_mask)
        if not np.square(errors @ candidate_weights).sum() < (1 - _RELATIVE_GAIN) * (
            blend_errors @ blend_errors
        ):
            return weights
        weights = candidate_weights


def _optimize_active_set(
    errors: np.ndarray, weights: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    """Step towards the active set's sum-to-one optimum, dropping providers whose weight reaches 0."""
    while True:
        first, *others = np.flatnonzero(active_mask)
        optimum = np.zeros_like(weights)
        optimum[others] = np.linalg.lstsq(
            errors[:, [first]] - errors[:, others], errors[:, first]
        )[0]
        optimum[first] = 1 - optimum.sum()
        negative_indices = np.flatnonzero(optimum < 0)
        if not negative_indices.size:
            return optimum
        step_sizes = weights[negative_indices] / (
            weights[negative_indices] - optimum[negative_indices]
        )
        weights = np.maximum(weights + step_sizes.min() * (optimum - weights), 0.0)
        active_mask[negative_indices[step_sizes.argmin()]] = False


def _blend_station(days: pa.Table) -> pa.Table:
    providers = days["providers"][0].as_py()
    errors = np.vstack(days["errors"].to_numpy())
    weights = solve_blend_weights(errors)
    provider_mse = np.square(errors).mean(axis=0)
    blend_mse = min(np.square(errors @ weights).mean(), provider_mse.min())
    return pa.table(
        {
            "station_id": pa.repeat(days["station_id"][0], len(providers)),
            "provider": providers,
            "n_days": np.full(len(providers), days.num_rows),
            "weight": weights,
            "provider_mse": provider_mse,
            "blend_mse": np.full(len(providers), blend_mse),
        }
    )
