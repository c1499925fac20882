"""P&L, performance and risk metrics for trading books. Amounts are in integer cents.

Fills are netted per market and aggregated per day before any window function runs, so each book's
window partition has at most one row per calendar day regardless of trading volume.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.calendar import SEASONS, season_number
from stationcast.functions.numbers import ceil_fraction
from stationcast.operators.joins import join_lookup

PAYOUT_CENTS = 100
STARTING_EQUITY_CENTS = 10_000_000

# Weather markets settle on every calendar day.
_SETTLEMENT_DAYS_PER_YEAR = 365


def normalize_side() -> Column:
    """Trim a fill's ``side`` and normalize yes/no values to lowercase."""
    return F.translate(F.trim("side"), "YESNO", "yesno")


def is_valid_fill() -> Column:
    """Check that a fill has a recognized side, a positive quantity and a price in the valid range."""
    return (
        normalize_side().isin("yes", "no")
        & (F.col("quantity") > 0)
        & F.col("price_cents").between(0, PAYOUT_CENTS)
    )


def clean_fills(fills: DataFrame) -> DataFrame:
    """Drop invalid fills, normalize ``side`` to yes/no and deduplicate."""
    return fills.filter(is_valid_fill()).withColumn("side", normalize_side()).distinct()


def net_positions(fills: DataFrame) -> DataFrame:
    """Aggregate quantities, cost and fees per book and market."""
    grouped_fills = clean_fills(fills).groupBy("book_id", "market_id")
    return grouped_fills.agg(
        F.expr("sum(if(side = 'yes', quantity, 0)) AS yes_quantity"),
        F.expr("sum(if(side = 'no', quantity, 0)) AS no_quantity"),
        F.expr("sum(bigint(quantity) * price_cents) AS cost_cents"),
        F.expr("sum(coalesce(fee_cents, 0)) AS fee_cents"),
    )


def settled_pnl(fills: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compute each position's P&L net of fees. P&L is null for open or unlisted markets."""
    winning_quantity = F.expr(
        "CASE outcome WHEN 'yes' THEN yes_quantity WHEN 'no' THEN no_quantity END"
    )
    outcomes = settlements.select("market_id", "target_day", "outcome")
    return (
        join_lookup(
            net_positions(fills),
            outcomes,
            ["market_id"],
            "book_id",
            "left",
            fills.groupBy("market_id").count(),
        )
        .fillna({"outcome": "unlisted"})
        .select(
            *("book_id", "market_id", "target_day", "outcome"),
            *("yes_quantity", "no_quantity", "cost_cents", "fee_cents"),
            (winning_quantity * PAYOUT_CENTS - F.expr("cost_cents + fee_cents")).alias(
                "pnl_cents"
            ),
        )
    )


def performance_report(
    pnl: DataFrame, starting_equity: int = STARTING_EQUITY_CENTS
) -> DataFrame:
    """Compute CAGR, Sharpe ratio, hit rate, turnover, maximum drawdown and seasonal cost for each book.

    Calendar days on which a book has no settlements count as zero-P&L days.
    """
    n_days = F.datediff(F.max("target_day"), F.min("target_day")) + 1
    n_active = F.count("*")
    total_pnl = F.sum("pnl_cents")
    mean_pnl = total_pnl / n_days
    # Sum of squares within active days, plus the between-group term for active and inactive days.
    sum_of_squares = F.var_pop("pnl_cents") * n_active + mean_pnl * (
        total_pnl / n_active
    ) * (n_days - n_active)
    stddev = F.sqrt(F.try_divide(sum_of_squares, n_days - 1))
    growth = (total_pnl + starting_equity) / starting_equity
    drawdown = F.expr("peak_cents - total_cents") / (
        F.col("peak_cents") + starting_equity
    )
    season_costs = [
        F.sum(
            F.when(
                season_number("target_day") == season_index, F.col("cost_cents")
            ).otherwise(0)
        )
        for season_index in range(len(SEASONS))
    ]
    return (
        _aggregate_daily_pnl(pnl)
        .groupBy("book_id")
        .agg(
            n_days.alias("n_days"),
            total_pnl.alias("pnl_cents"),
            F.when(
                growth > 0, growth ** (_SETTLEMENT_DAYS_PER_YEAR / n_days) - 1
            ).alias("cagr"),
            F.try_divide(mean_pnl * math.sqrt(_SETTLEMENT_DAYS_PER_YEAR), stddev).alias(
                "sharpe"
            ),
            F.expr("sum(n_wins) / sum(n_positions) AS hit_rate"),
            (F.sum("cost_cents") / starting_equity).alias("turnover"),
            F.max(drawdown).alias("max_drawdown"),
            F.array(*season_costs).alias("season_cost_cents"),
        )
    )


def risk_guardrails(
    pnl: DataFrame,
    stop_loss_cents: int = 10_000,
    lookback_days: int = 100,
    tail_probability: float = 0.05,
) -> DataFrame:
    """Check each book's daily P&L against its historical value at risk (VaR) and a drawdown limit."""
    lookback_window = (
        Window.partitionBy("book_id")
        .orderBy("target_day")
        .rowsBetween(-lookback_days, -1)
    )
    quantile_rank = ceil_fraction(F.size("history"), tail_probability).cast("int")
    return (
        _aggregate_daily_pnl(pnl)
        .withColumn(
            "history", F.sort_array(F.collect_list("pnl_cents").over(lookback_window))
        )
        .withColumn("var_cents", -F.get("history", quantile_rank - 1))
        .selectExpr(
            *("book_id", "target_day", "pnl_cents", "cost_cents"),
            "size(history) AS n_history",
            "var_cents",
            "-pnl_cents > var_cents AS var_breach",
            "peak_cents - total_cents AS drawdown_cents",
        )
        .withColumn("stop_loss", F.col("drawdown_cents") > stop_loss_cents)
    )


def _aggregate_daily_pnl(pnl: DataFrame) -> DataFrame:
    """Aggregate settled positions per book and day, adding cumulative P&L and its high-water mark."""
    cumulative_window = Window.partitionBy("book_id").orderBy("target_day")
    return (
        pnl.filter("pnl_cents IS NOT NULL")
        .groupBy("book_id", "target_day")
        .agg(
            F.count("*").alias("n_positions"),
            F.count_if(F.col("pnl_cents") > 0).alias("n_wins"),
            F.sum("pnl_cents").alias("pnl_cents"),
            F.sum("cost_cents").alias("cost_cents"),
        )
        .withColumn("total_cents", F.sum("pnl_cents").over(cumulative_window))
        .withColumn(
            "peak_cents",
            F.greatest(F.max("total_cents").over(cumulative_window), F.lit(0)),
        )
    )
