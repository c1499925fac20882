"""Probabilistic forecasts: prediction intervals, rain probability and market range probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.calendar import seasonal_encoding
from stationcast.functions.numbers import clamp
from stationcast.functions.statistics import MIN_SIGMA, rounded_range_probability
from stationcast.models.linear import LinearModel, fit_logistic, fit_ridge
from stationcast.models.next_day import Holdout
from stationcast.operators import splits
from stationcast.operators.daily_features import DAILY_FEATURES
from stationcast.operators.forecasts import LAST_COMPLETE_DAY_LAG
from stationcast.operators.joins import join_lookup
from stationcast.sources.workspace import materialize
from stationcast.tasks import run_concurrently
from stationcast.variables import DAY_KEY, TARGET_KEY

RAIN_WIND_TARGETS = ("precip_sum", "wind_mean")

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_QUANTILE_RANK_ERROR = 1e-4

# Forecast standard deviations in degrees Fahrenheit, narrow to wide. The range classifier learns their weights.
_CANDIDATE_SIGMAS = (1, 2, 4)
_MIN_PROBABILITY = 1e-3


def quantile_forecasts(holdout: Holdout) -> DataFrame:
    """Predict P10, P50 and P90 of the next-day high for the validation set.

    One model predicts the high and a second its absolute error. The bounds are quantiles of the training
    residuals scaled by that predicted error, so they widen on uncertain days and never cross.
    """
    point_forecast = fit_ridge(holdout.train, DAILY_FEATURES, "tmax_f_d1").value()
    residuals_df = holdout.train.withColumn("miss", F.col("tmax_f_d1") - point_forecast)
    predicted_abs_error = fit_ridge(
        residuals_df.withColumn("size", F.abs("miss")), DAILY_FEATURES, "size"
    ).value()
    spread = F.greatest(predicted_abs_error, F.lit(MIN_SIGMA))
    residual_quantiles = residuals_df.select(
        (F.col("miss") / spread).alias("multiple")
    ).approxQuantile("multiple", list(_QUANTILES.values()), _QUANTILE_RANK_ERROR)
    bounds = [
        (F.col("level") + quantile * F.col("spread")).alias(name)
        for name, quantile in zip(_QUANTILES, residual_quantiles)
    ]
    return (
        holdout.val.withColumns({"level": point_forecast, "spread": spread})
        .select(*DAY_KEY, F.col("tmax_f_d1").alias("actual"), *bounds)
        .withColumn("inside", F.expr("actual BETWEEN p10 AND p90"))
    )


def rain_wind_forecasts(holdout: Holdout) -> DataFrame:
    """Predict next-day rain probability and mean wind for a holdout with ``RAIN_WIND_TARGETS``."""
    rain_label = F.expr("precip_sum_d1 > 0 AS rained")
    rain_model, wind_model = run_concurrently(
        lambda: fit_logistic(
            holdout.train.select("*", rain_label), DAILY_FEATURES, "rained"
        ),
        lambda: fit_ridge(holdout.train, DAILY_FEATURES, "wind_mean_d1"),
    )
    return holdout.val.select(
        *DAY_KEY,
        rain_label,
        rain_model.probability().alias("rain_probability"),
        F.col("wind_mean_d1").alias("wind_actual"),
        F.greatest(wind_model.value(), F.lit(0.0)).alias("wind_pred"),
    )


def range_classifier(settled_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Predict the probability of "yes" for markets in the latest 20% of target days.

    Features come from the range bounds, the calendar and the decision-time forecasts. A gap between
    training and holdout days prevents label leakage. With no training rows, the probability is 0.5.
    """
    markets_df, features = _build_range_examples(settled_df, runs_df)
    days_df = splits.chronological_holdout(
        splits.distinct_days(markets_df, "target_day"), (), "target_day"
    )
    holdout_start = F.lit(
        days_df.filter("split = 'val'").agg(F.min("target_day")).first()[0]
    ).cast("date")
    train_df = markets_df.filter(
        F.date_add("target_day", LAST_COMPLETE_DAY_LAG) <= holdout_start
    )
    train_rows = train_df.count()
    model = (
        fit_logistic(train_df, features, "won") if train_rows else LinearModel(0.0, {})
    )
    return markets_df.filter(F.col("target_day") >= holdout_start).select(
        *("market_id", "target_day", "outcome"),
        model.probability().alias("probability"),
        F.lit(train_rows).cast("long").alias("train_rows"),
    )


def _build_range_examples(
    settled_df: DataFrame, runs_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    consensus_df = (
        runs_df.filter("tmax_f IS NOT NULL")
        .groupBy(*TARGET_KEY)
        .agg(
            F.avg("tmax_f").alias("centre"),
            F.stddev_pop("tmax_f").alias("disagreement"),
        )
    )
    low = F.col("low_f")
    high = F.col("high_f")
    mean = F.col("centre")
    features = {}
    for sigma in _CANDIDATE_SIGMAS:
        probability = rounded_range_probability(
            low, high, mean, F.hypot("disagreement", F.lit(sigma))
        )
        probability = clamp(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
        features[f"log_odds_{sigma}"] = -F.log(1 / probability - 1)
    # Encode whether the range is above or below the consensus, so the model can learn a seasonal bias.
    side = F.when(low > mean, 1.0).when(high < mean, -1.0).otherwise(0.0)
    season = seasonal_encoding("target_day")
    features |= {
        "side": side,
        "side_sin": side * season["sin_doy"],
        "side_cos": side * season["cos_doy"],
    }
    examples_df = (
        join_lookup(
            settled_df.filter("outcome != 'open'"),
            consensus_df,
            TARGET_KEY,
            "market_id",
        )
        .withColumns({**features, "won": F.col("outcome") == "yes"})
        .select("market_id", "target_day", "outcome", "won", *features)
    )
    return materialize(examples_df), list(features)
