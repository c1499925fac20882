"""Backtests of range-market strategies on historical quotes. Positions are in Yes contracts, amounts in cents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.operators.books import PAYOUT_CENTS
from stationcast.operators.quotes import QUOTE_ORDER, EdgeRule, tradable_quotes
from stationcast.operators.sequences import with_sections

_POSITIONS = (-1, 0, 1)


def edge_backtest(
    signals: DataFrame, settlements: DataFrame, rule: EdgeRule = EdgeRule()
) -> DataFrame:
    """Backtest rebalancing to each slot's target position per market, buying at the ask and selling at the bid.

    ``cost_cents`` is the total traded value. Each market's window partition has one row per ten-minute slot.
    """
    position = F.expr("CASE side WHEN 'yes' THEN size WHEN 'no' THEN -size ELSE 0 END")
    prev_position = F.lag("position", 1, 0.0).over(
        Window.partitionBy("market_id").orderBy("slot_end")
    )
    trade_value = F.expr("change * if(change > 0, yes_ask, yes_bid)")
    volume = F.sum(F.abs("change"))
    totals = (
        signals.withColumn("position", position)
        .withColumn("change", F.col("position") - prev_position)
        .groupBy("market_id")
        .agg(
            F.count("*").alias("n_slots"),
            volume.alias("traded"),
            F.max_by("position", "slot_end").alias("final_position"),
            (-F.sum(trade_value) - rule.cost * PAYOUT_CENTS * volume).alias(
                "cash_cents"
            ),
            F.sum(F.abs(trade_value)).alias("cost_cents"),
        )
    )
    return _settle(totals, settlements)


def market_making_backtest(
    quotes: DataFrame,
    fair_values: DataFrame,
    settlements: DataFrame,
    distance_cents: int = 5,
    fee_cents: float = 1.5,
) -> DataFrame:
    """Backtest resting one limit order on each side of fair value and exiting at fair value, per market.

    The effect of a quote depends on the previous position, which has only three possible values. Each
    section of a market's quotes is therefore replayed from all three, and the results are combined in order.
    """
    if distance_cents < 1:
        raise ValueError("The limits must lie at least a cent from fair value")
    priced_quotes = tradable_quotes(quotes, fair_values).select(
        "market_id",
        F.expr("int(round(100 * fair)) AS fair_cents"),
        *QUOTE_ORDER,
        "yes_bid",
        "yes_ask",
    )
    quote_offsets = F.struct(
        *QUOTE_ORDER,
        F.expr("yes_bid - fair_cents AS bid"),
        F.expr("yes_ask - fair_cents AS ask"),
    )

    def apply_quote(state: Column, quote: Column) -> Column:
        prev_position = state["position"]
        entry_side = (
            F.when(quote["ask"] <= -distance_cents, 1)
            .when(quote["bid"] >= distance_cents, -1)
            .otherwise(0)
        )
        should_exit = F.when(prev_position == 1, quote["bid"] >= 0).otherwise(
            quote["ask"] <= 0
        )
        position = (
            F.when(prev_position == 0, entry_side)
            .when(should_exit, 0)
            .otherwise(prev_position)
        )
        return _state(
            position, state["trades"] + (position != prev_position).cast("long")
        )

    def apply_section(state: Column, section: Column) -> Column:
        outcome = section["outcomes"][state["position"] - _POSITIONS[0]]
        return _state(outcome["position"], state["trades"] + outcome["trades"])

    outcomes = F.array(
        *(
            F.aggregate("quotes", _state(F.lit(start)), apply_quote)
            for start in _POSITIONS
        )
    )
    sections = F.sort_array(F.collect_list(F.struct("section", "outcomes")))
    totals = (
        with_sections(priced_quotes.distinct(), ["market_id", *QUOTE_ORDER])
        .groupBy("market_id", "fair_cents", "section")
        .agg(
            F.count("*").alias("n_quotes"),
            F.sort_array(F.collect_list(quote_offsets)).alias("quotes"),
        )
        .withColumn("outcomes", outcomes)
        .groupBy("market_id", "fair_cents")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            F.aggregate(sections, _state(F.lit(0)), apply_section).alias("last"),
        )
        .selectExpr(
            *("market_id", "fair_cents", "n_quotes"),
            "(last.trades + 1) div 2 AS n_entries",
            "last.trades div 2 AS n_exits",
            "last.position AS final_position",
        )
    )
    # Each entry earns distance_cents relative to fair value, so any open position is costed at fair value.
    n_trades = F.expr("n_entries + n_exits")
    cash = (
        F.col("n_entries") * distance_cents
        - F.expr("final_position * fair_cents")
        - n_trades * float(fee_cents)
    )
    return _settle(
        totals.withColumns(
            {"cash_cents": cash, "cost_cents": n_trades * F.col("fair_cents")}
        ),
        settlements,
    )


def _state(position: Column, n_trades: Column | int = 0) -> Column:
    return F.struct(
        position.alias("position"), F.lit(n_trades).cast("long").alias("trades")
    )


def _settle(totals: DataFrame, settlements: DataFrame) -> DataFrame:
    """Replace ``cash_cents`` with ``outcome`` and ``pnl_cents``. P&L is null for unsettled open positions."""
    payout = F.expr(f"if(outcome = 'yes', {PAYOUT_CENTS} * final_position, 0)")
    pnl = F.when(
        F.expr("outcome != 'open' OR final_position = 0"), F.col("cash_cents") + payout
    )
    metric_cols = totals.drop("market_id", "cash_cents", "cost_cents").columns
    return totals.join(
        settlements.select("market_id", "target_day", "outcome"), "market_id"
    ).select(
        "market_id",
        "target_day",
        *metric_cols,
        "outcome",
        pnl.alias("pnl_cents"),
        "cost_cents",
    )
