"""Forecast uncertainty: rolling error moments, tail statistics and prediction interval coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.statistics import MIN_SIGMA, weighted_mean
from stationcast.operators.forecasts import LAST_COMPLETE_DAY_LAG
from stationcast.operators.joins import join_lookup
from stationcast.operators.quantiles import (
    find_percentile_bins,
    exact_percentiles,
    count_values,
    values_at_ranks,
)
from stationcast.operators.verification import with_actuals
from stationcast.sources.workspace import materialize
from stationcast.variables import FORECAST_KEY

ERROR_GROUP = ("provider", "measure")

# Below this standard deviation, errors are treated as constant and shape statistics are undefined.
_FLAT_SIGMA = 1e-9


def known_errors_window(days: int) -> WindowSpec:
    """Return a window over the last ``days`` target days complete at decision time, per station and provider.

    The input must have a ``day_number`` column holding the target day as days since the epoch.
    """
    by_day = Window.partitionBy("station_id", "provider").orderBy("day_number")
    return by_day.rangeBetween(1 - LAST_COMPLETE_DAY_LAG - days, -LAST_COMPLETE_DAY_LAG)


def rolling_error_moments(highs: DataFrame, days: int = 30) -> DataFrame:
    """Model each forecast high as a normal distribution, using the provider's recent errors at that station.

    ``mu`` is the bias-corrected forecast and ``sigma`` is the rolling standard deviation of the
    errors. Both require at least two errors.
    """
    window = known_errors_window(days)
    has_enough_errors = F.count("error").over(window) >= 2
    stddev = F.greatest(F.stddev_samp("error").over(window), F.lit(MIN_SIGMA))
    return highs.withColumn("day_number", F.unix_date("target_day")).select(
        *FORECAST_KEY,
        "forecast",
        F.count("error").over(window).cast("int").alias("n_errors"),
        F.when(
            has_enough_errors, F.col("forecast") - F.avg("error").over(window)
        ).alias("mu"),
        F.when(has_enough_errors, stddev).alias("sigma"),
    )


def error_tails(
    errors: DataFrame, percents: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Compute shape statistics and exact percentiles of the errors per provider and measure.

    For reference, a normal distribution has zero skewness and excess kurtosis, with 4.55 and 0.27
    percent of its mass beyond two and three standard deviations.
    """
    value_counts = materialize(count_values(errors, ERROR_GROUP, "error"))
    value, n = F.col("value"), F.col("n")
    biases = value_counts.groupBy(*ERROR_GROUP).agg(
        weighted_mean(value, n).alias("bias")
    )
    centred_error = value - F.col("bias")
    moments = (
        join_lookup(value_counts, biases, ERROR_GROUP, "value")
        .groupBy(*ERROR_GROUP, "bias")
        .agg(
            *(
                weighted_mean(centred_error**power, n).alias(f"m{power}")
                for power in (2, 3, 4)
            )
        )
        .withColumn("sigma", F.sqrt("m2"))
    )
    moments = materialize(moments)
    sigma = F.when(F.col("sigma") >= _FLAT_SIGMA, F.col("sigma"))
    tail_stats = (
        join_lookup(value_counts, moments, ERROR_GROUP, "value")
        .groupBy(*moments.columns)
        .agg(
            F.sum(n).alias("n_errors"),
            *(
                weighted_mean((F.abs(centred_error) > k * sigma).cast("int"), n).alias(
                    f"share_beyond_{k}"
                )
                for k in (2, 3)
            ),
        )
    )
    column_names = {percent: f"p{percent:02d}" for percent in percents}
    percentiles = (
        exact_percentiles(value_counts, ERROR_GROUP, percents)
        .groupBy(*ERROR_GROUP)
        .agg(
            *(
                F.max(F.when(F.col("percentile") == p, value)).alias(column_names[p])
                for p in percents
            )
        )
    )
    return tail_stats.join(percentiles, list(ERROR_GROUP)).select(
        *ERROR_GROUP,
        "n_errors",
        "bias",
        "sigma",
        (F.col("m3") / sigma**3).alias("skewness"),
        (F.col("m4") / sigma**4 - 3).alias("excess_kurtosis"),
        "share_beyond_2",
        "share_beyond_3",
        *column_names.values(),
    )


def interval_coverage(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the fraction of observed highs within the P10 to P90 interval, per provider and month.

    Intervals with crossed quantiles (P10 > P90) count towards ``n_crossed`` and no other metric.
    """
    low = F.col("tmax_p10")
    high = F.col("tmax_p90")
    actual = F.col("tmax_actual")
    is_valid = low <= high
    return (
        with_actuals(runs.dropna(subset=["tmax_p10", "tmax_p90"]), daily, how="inner")
        .groupBy("provider", F.trunc("target_day", "month").alias("month_start"))
        .agg(
            F.count_if(~is_valid).alias("n_crossed"),
            F.count_if(is_valid).alias("n_scored"),
            F.count_if(is_valid & (actual < low)).alias("n_below"),
            F.count_if(is_valid & (actual > high)).alias("n_above"),
            F.avg(F.when(is_valid, actual.between(low, high).cast("int"))).alias(
                "coverage"
            ),
            F.avg(F.when(is_valid, high - low)).alias("mean_width"),
        )
    )


def recalibrate_intervals(
    runs: DataFrame, daily: DataFrame, percent: int = 80
) -> DataFrame:
    """Adjust each interval's bounds by the margin that would have covered ``percent`` of past observations.

    This is conformalized quantile regression (Romano, Patterson and Candès, 2019), recalibrated
    monthly per provider. The nonconformity score is the signed distance of the actual outside the interval.
    """
    scored = materialize(
        with_actuals(runs.filter("tmax_p10 <= tmax_p90"), daily).selectExpr(
            *FORECAST_KEY,
            "trunc(target_day, 'month') AS month",
            "tmax_p10",
            "tmax_p90",
            "tmax_actual AS actual",
            "round(greatest(tmax_p10 - tmax_actual, tmax_actual - tmax_p90), 6) AS score",
        )
    )
    return (
        join_lookup(
            scored,
            materialize(_monthly_margins(scored, percent)),
            ["provider", "month"],
            "station_id",
            "left",
        )
        .fillna({"n_history": 0, "margin": 0.0})
        .selectExpr(
            *FORECAST_KEY,
            "n_history",
            "margin",
            "tmax_p10 - margin AS low_f",
            "tmax_p90 + margin AS high_f",
            "actual",
            "score <= margin AS covered",
        )
    )


def _monthly_margins(scored: DataFrame, percent: int) -> DataFrame:
    """Compute the exact percentile of all scores known at the start of each month, per provider.

    Cumulative bin counts avoid duplicating each score for every month it contributes to.
    """
    keys = ["provider", "month"]
    last_unknown_day = F.date_add("target_day", LAST_COMPLETE_DAY_LAG - 1)
    dated_scores = scored.withColumn(
        "known_from", F.add_months(F.trunc(last_unknown_day, "month"), 1)
    )
    score_counts = count_values(dated_scores, ["provider", "known_from"], "score")
    months = scored.groupBy("provider").agg(F.collect_set("month").alias("months"))

    bin_window = Window.partitionBy("provider", "bin").orderBy("known_from")
    cumulative_counts = (
        score_counts.groupBy("provider", "bin", "known_from")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "n": F.sum("n").over(bin_window),
                "until": F.lead("known_from").over(bin_window),
            }
        )
    )
    monthly_bins = (
        cumulative_counts.join(months, "provider")
        .withColumn("month", F.explode("months"))
        .filter("month >= known_from AND (until IS NULL OR month < until)")
        .select(*keys, "bin", "n")
    )
    percentile_bins = find_percentile_bins(monthly_bins, keys, [percent])
    candidates = score_counts.join(percentile_bins, ["provider", "bin"]).filter(
        "known_from <= month"
    )
    return values_at_ranks(candidates, keys).selectExpr(
        *keys, "n_values AS n_history", "value AS margin"
    )
