"""Return-model features and strategy backtesting for regional energy hub prices.

All tables here have one row per hub and trading day, so the number of days bounds each window partition.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.calendar import DAYS_PER_YEAR, SEASONS, season
from stationcast.functions.numbers import clamp, is_finite
from stationcast.operators.sequences import latest_per_key

HUB_DAY_KEY = ("hub_id", "trade_day")
WEATHER_SIGNALS = ("hdd_surprise", "cdd_surprise", "interval_width")

_VOLATILITY_WINDOW_SIZE = 7
_TRADING_DAYS_PER_YEAR = 252


@dataclass(frozen=True)
class PositionRule:
    """Position sizing and transaction cost parameters. Positions are a fraction of equity."""

    threshold: float = 0.002
    cap: float = 1.0
    cost: float = 0.0005
    scale: float = 500.0

    def position(self) -> Column:
        """Return the uncertainty-scaled, capped prediction, or 0 for a weak signal or unknown uncertainty."""
        prediction = F.col("prediction")
        width = F.col("interval_width")
        capped_size = clamp(
            F.try_divide(self.scale * prediction, width), -self.cap, self.cap
        )
        return F.when(
            (width != 0) & (F.abs(prediction) >= self.threshold), capped_size
        ).otherwise(0.0)


def market_features(prices: DataFrame, surprises: DataFrame) -> DataFrame:
    """Build next-day weather surprise, lagged return and calendar features, labelled with the next return.

    Decisions are made before the close, so the same-day return is excluded. ``label_day`` is the day
    the label becomes available, which walk-forward training must respect to avoid leakage.
    """
    hub_window = _trade_day_window()
    volatility_window = hub_window.rowsBetween(-_VOLATILITY_WINDOW_SIZE, -1)
    is_window_full = (
        F.count("change").over(volatility_window) == _VOLATILITY_WINDOW_SIZE
    )
    returns = (
        latest_per_key(prices, HUB_DAY_KEY, ["published_at"])
        .filter(is_finite("close_price") & (F.col("close_price") > 0))
        .withColumn(
            "change", F.col("close_price") / F.lag("close_price").over(hub_window) - 1
        )
        .select(
            *HUB_DAY_KEY,
            F.lag("change", 1).over(hub_window).alias("return_lag1"),
            F.lag("change", 2).over(hub_window).alias("return_lag2"),
            F.when(
                is_window_full, F.stddev_samp("change").over(volatility_window)
            ).alias("volatility"),
            F.weekday("trade_day").alias("dow"),
            season("trade_day").alias("season"),
            F.coalesce("storage_report", F.lit(False)).alias("storage_report"),
            F.lead("change").over(hub_window).alias("label"),
            F.lead("trade_day").over(hub_window).alias("label_day"),
        )
    )
    weather_features = surprises.groupBy(
        "hub_id", F.date_sub("target_day", 1).alias("trade_day")
    ).agg(*(F.avg(name).alias(name) for name in WEATHER_SIGNALS))
    return returns.join(weather_features, list(HUB_DAY_KEY), "left").select(
        *weather_features.columns, *returns.drop(*HUB_DAY_KEY).columns
    )


def with_strategy_returns(
    predictions: DataFrame, rule: PositionRule = PositionRule()
) -> DataFrame:
    """Add each day's ``position``, the amount ``traded``, the ``net_return`` and the ``equity``."""
    hub_window = _trade_day_window()
    return (
        predictions.withColumn("position", rule.position())
        .withColumn(
            "traded",
            F.abs(F.col("position") - F.lag("position", 1, 0.0).over(hub_window)),
        )
        .withColumn(
            "net_return", F.expr("position * label") - rule.cost * F.col("traded")
        )
        .withColumn("equity", F.product(1 + F.col("net_return")).over(hub_window))
    )


def strategy_report(returns: DataFrame) -> DataFrame:
    """Compute annual growth, Sharpe ratio, hit rate, turnover, drawdown and seasonal exposure per hub."""
    peak_equity = F.greatest(F.max("equity").over(_trade_day_window()), F.lit(1.0))
    years = (F.datediff(F.max("trade_day"), F.min("trade_day")) + 1) / DAYS_PER_YEAR
    final_equity = F.max_by("equity", "trade_day")
    daily_sharpe = F.try_divide(F.avg("net_return"), F.stddev_samp("net_return"))
    return (
        returns.withColumns({"peak": peak_equity, "season": season("trade_day")})
        .groupBy("hub_id")
        .agg(
            F.count("*").alias("n_days"),
            F.when(final_equity > 0, final_equity ** (1 / years) - 1).alias(
                "annual_growth"
            ),
            (daily_sharpe * math.sqrt(_TRADING_DAYS_PER_YEAR)).alias("sharpe"),
            F.expr(
                "avg(int(position * label > 0)) FILTER (WHERE position != 0) AS hit_rate"
            ),
            F.sum("traded").alias("turnover"),
            F.expr("max(1 - equity / peak) AS max_drawdown"),
            *(
                F.avg(F.when(F.col("season") == name, F.abs("position"))).alias(
                    f"{name}_exposure"
                )
                for name in SEASONS
            ),
        )
    )


def _trade_day_window() -> WindowSpec:
    return Window.partitionBy("hub_id").orderBy("trade_day")
