"""Queries on temperature-range markets, trading books and regional energy prices."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs import hub_trading, range_trading
from stationcast.models import probabilistic
from stationcast.models.boosting import BoostingSettings
from stationcast.models.returns import RETURN_SETTINGS
from stationcast.operators import (
    backtests,
    books,
    execution,
    health,
    pricing,
    quotes,
    uncertainty,
    verification,
)
from stationcast.plans.catalog import Catalog, MarketCatalog
from stationcast.sources.workspace import materialize, scratch_path


def market_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each range market against its station's observed daily high."""
    settled_df = MarketCatalog(spark, data_dir).settled()
    return settled_df.select(
        "market_id", "station_id", "target_day", "n_readings", "settled_high", "outcome"
    )


def range_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each range market using a normal distribution around each bias-corrected forecast."""
    priced_df = MarketCatalog(spark, data_dir).priced()
    return priced_df.select("market_id", "provider", "mu", "sigma", "probability")


def empirical_range_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each range market using the empirical distribution of the past year's forecast errors."""
    catalog = MarketCatalog(spark, data_dir)
    return pricing.empirical_probabilities(catalog.markets(), catalog.highs())


def range_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict the probability that the high falls in each held-out market's range."""
    catalog = MarketCatalog(spark, data_dir)
    return probabilistic.range_classifier(catalog.settled(), catalog.runs())


def implied_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's implied probability every ten minutes, normalised across its strike ladder."""
    catalog = MarketCatalog(spark, data_dir)
    return quotes.implied_probabilities(
        catalog.table("market_quotes"), catalog.markets()
    )


def probability_edge(
    spark: SparkSession, data_dir: str, rule: quotes.EdgeRule = quotes.EdgeRule()
) -> DataFrame:
    """Compute the model's edge over the market and the resulting position every ten minutes."""
    catalog = MarketCatalog(spark, data_dir)
    fair_values_df = pricing.fair_values(catalog.priced())
    return quotes.slot_signals(
        catalog.table("market_quotes"), catalog.markets(), fair_values_df, rule
    )


def edge_backtest(
    spark: SparkSession, data_dir: str, rule: quotes.EdgeRule = quotes.EdgeRule()
) -> DataFrame:
    """Backtest trading the model's edge every ten minutes in each market, net of spread and costs."""
    catalog = MarketCatalog(spark, data_dir)
    fair_values_df, settled_df = catalog.fair_and_settled()
    signals_df = quotes.slot_signals(
        catalog.table("market_quotes"), catalog.markets(), fair_values_df, rule
    )
    return range_trading.store_backtest(
        backtests.edge_backtest(signals_df, settled_df, rule),
        scratch_path(spark, "edge"),
    )


def market_making_backtest(
    spark: SparkSession, data_dir: str, distance_cents: int = 5, fee_cents: float = 1.5
) -> DataFrame:
    """Backtest placing limit orders on both sides of each market's fair value."""
    catalog = MarketCatalog(spark, data_dir)
    fair_values_df, settled_df = catalog.fair_and_settled()
    results_df = backtests.market_making_backtest(
        catalog.table("market_quotes"),
        fair_values_df,
        settled_df,
        distance_cents,
        fee_cents,
    )
    return range_trading.store_backtest(results_df, scratch_path(spark, "making"))


def order_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit trail linking each fill to the signal at fill time and its source forecasts."""
    catalog = MarketCatalog(spark, data_dir)
    priced_df = materialize(catalog.priced())
    signals_df = quotes.slot_signals(
        catalog.table("market_quotes"),
        catalog.markets(),
        pricing.fair_values(priced_df),
    )
    audit_df = execution.audit_trail(
        catalog.table("trade_fills"),
        signals_df,
        priced_df,
        catalog.runs(),
        catalog.markets(),
    )
    return range_trading.store_audit_trail(audit_df, scratch_path(spark, "trail"))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well model and market probabilities predict range market outcomes."""
    catalog = MarketCatalog(spark, data_dir)
    daily_df = materialize(
        catalog.days().drop("rh_mean", "dew_mean", "wind_mean", "precip_sum")
    )
    moments_df = uncertainty.rolling_error_moments(
        verification.high_errors(catalog.runs(), daily_df)
    )
    priced_df = pricing.normal_probabilities(
        pricing.settle_markets(catalog.markets(), daily_df), moments_df
    )
    return quotes.probability_calibration(
        catalog.table("market_quotes"), catalog.markets(), priced_df
    )


def settled_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's position and settlement P&L per market, net of fees."""
    catalog = MarketCatalog(spark, data_dir)
    return books.settled_pnl(catalog.table("trade_fills"), catalog.settled())


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report growth, Sharpe ratio, hit rate, turnover, drawdown and seasonal exposure per book."""
    return books.performance_report(settled_pnl(spark, data_dir))


def risk_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each book's daily P&L against its historical value at risk and a stop-loss."""
    return books.risk_guardrails(settled_pnl(spark, data_dir))


def fill_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fill's slippage from the prevailing mid price to validate the assumed trading cost."""
    catalog = Catalog(spark, data_dir)
    return execution.fill_slippage(
        catalog.table("trade_fills"), catalog.table("market_quotes")
    )


def position_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's largest net position per market and the time of its first limit breach."""
    return execution.position_limits(Catalog(spark, data_dir).table("trade_fills"))


def regional_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast minus normal degree days per market region, with the forecast uncertainty."""
    return Catalog(spark, data_dir).surprises()


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weather surprise, calendar and lagged return features per hub and day, labelled with the next return."""
    return Catalog(spark, data_dir).market_features().drop("label_day")


def market_return_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = RETURN_SETTINGS
) -> DataFrame:
    """Predict each hub's next return using walk-forward validation with a final holdout."""
    features_df = Catalog(spark, data_dir).market_features()
    return hub_trading.evaluate_return_model(
        features_df, scratch_path(spark, "returns"), settings=settings
    )


def strategy_backtest(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = RETURN_SETTINGS
) -> DataFrame:
    """Backtest a model refitted every quarter, returning capped positions and daily returns net of costs."""
    features_df = Catalog(spark, data_dir).market_features()
    return hub_trading.backtest_strategy(
        features_df, scratch_path(spark, "backtest"), settings=settings
    )


def trading_pauses(
    spark: SparkSession,
    data_dir: str,
    limits: health.PauseThresholds = health.PauseThresholds(),
) -> DataFrame:
    """Flag each hub's trading days that are paused by data gaps, stale prices, forecast drift or poor coverage."""
    catalog = Catalog(spark, data_dir)
    prices_df = catalog.table("hub_prices")
    return health.trading_pauses(
        prices_df,
        prices_df,
        catalog.runs(),
        catalog.known_days(),
        catalog.table("stations"),
        limits,
    )
