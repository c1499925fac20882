"""Point-in-time data and forecast quality checks that determine when to pause trading on a hub."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.numbers import is_finite
from stationcast.functions.times import first_decision_day
from stationcast.operators.hubs import HUB_DAY_KEY
from stationcast.operators.joins import join_lookup
from stationcast.variables import TARGET_KEY


@dataclass(frozen=True)
class PauseThresholds:
    """Trading pauses if at most ``reporting_share`` of a hub's stations report or another limit is breached."""

    reporting_share: float = 0.5
    max_price_age_days: int = 5
    max_abs_bias: float = 3.0
    min_coverage: float = 0.65
    lookback_days: int = 30


def trading_pauses(
    hub_days: DataFrame,
    prices: DataFrame,
    forecasts: DataFrame,
    known_days: DataFrame,
    stations: DataFrame,
    thresholds: PauseThresholds = PauseThresholds(),
) -> DataFrame:
    """Return health metrics and ``pause_reasons`` for each distinct hub and trading day in ``hub_days``.

    ``forecasts`` holds the decision-time forecast runs and ``known_days`` each station's ``tmax_known``.
    Prices, readings and forecast errors are aggregated by the day they became available and then
    unioned. This limits a hub's window to a few rows per calendar day and avoids a range join.
    """
    hub_stations = stations.select("station_id", "hub_id").dropna()
    highs = known_days.selectExpr(
        "station_id", "local_day AS target_day", "tmax_known"
    ).dropna()
    joined = join_lookup(highs, hub_stations, ["station_id"], "target_day").join(
        forecasts, list(TARGET_KEY), "left"
    )
    in_interval_sql = (
        "if(tmax_p10 <= tmax_p90, int(tmax_known BETWEEN tmax_p10 AND tmax_p90), NULL)"
    )
    weather_stats = joined.groupBy(
        "hub_id", F.date_add("target_day", 1).alias("trade_day")
    ).agg(
        F.count_distinct("station_id").alias("n_reporting"),
        F.expr("sum(tmax_f - tmax_known) AS error"),
        F.count("tmax_f").alias("n_errors"),
        F.expr(f"sum({in_interval_sql}) AS n_inside"),
        F.expr(f"count({in_interval_sql}) AS n_intervals"),
    )
    available_from = F.greatest(
        F.date_add("trade_day", 1), first_decision_day("published_at")
    )
    latest_price_days = (
        prices.filter(is_finite("close_price") & (F.col("close_price") > 0))
        .groupBy("hub_id", available_from)
        .agg(F.max("trade_day"))
        .toDF(*HUB_DAY_KEY, "price_day")
    )
    combined = hub_days.select(*HUB_DAY_KEY, F.lit(True).alias("asked")).distinct()
    for daily_stats in (weather_stats, latest_price_days):
        combined = combined.unionByName(daily_stats, allowMissingColumns=True)

    hub_window = Window.partitionBy("hub_id").orderBy("day_number")
    lookback = hub_window.rangeBetween(1 - thresholds.lookback_days, 0)
    metrics = combined.withColumn("day_number", F.unix_date("trade_day")).select(
        *HUB_DAY_KEY,
        "asked",
        F.max("n_reporting").over(hub_window.rangeBetween(0, 0)).alias("n_reporting"),
        F.max("price_day").over(hub_window).alias("last_price_day"),
        F.try_divide(
            F.sum("error").over(lookback), F.sum("n_errors").over(lookback)
        ).alias("bias"),
        F.try_divide(
            F.sum("n_inside").over(lookback), F.sum("n_intervals").over(lookback)
        ).alias("coverage"),
    )
    return (
        metrics.filter("asked")
        .join(
            hub_stations.groupBy("hub_id").agg(F.count("*").alias("n_stations")),
            "hub_id",
            "left",
        )
        .fillna({"n_stations": 0, "n_reporting": 0})
        .select(
            *HUB_DAY_KEY,
            "n_stations",
            "n_reporting",
            "last_price_day",
            "bias",
            "coverage",
        )
        .withColumn("pause_reasons", _pause_reasons(thresholds))
    )


def _pause_reasons(thresholds: PauseThresholds) -> Column:
    price_age = F.datediff("trade_day", "last_price_day")
    breaches = {
        "data_gap": F.col("n_reporting")
        <= thresholds.reporting_share * F.col("n_stations"),
        "stale_prices": price_age.isNull()
        | (price_age > thresholds.max_price_age_days),
        "drift": F.round(F.abs("bias"), 6) > thresholds.max_abs_bias,
        "coverage": F.col("coverage") < thresholds.min_coverage,
    }
    return F.array_compact(
        F.array(*(F.when(condition, reason) for reason, condition in breaches.items()))
    )
