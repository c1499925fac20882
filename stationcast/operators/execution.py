"""Trade execution checks: slippage, signal compliance and position limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.books import (
    PAYOUT_CENTS,
    is_valid_fill,
    normalize_side,
    clean_fills,
)
from stationcast.operators.joins import join_lookup
from stationcast.operators.quotes import QUOTE_ORDER, valid_quotes
from stationcast.operators.sequences import (
    as_of_join,
    with_sections,
    with_running_totals,
)
from stationcast.variables import FORECAST_KEY


def fill_slippage(fills: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each fill's per-unit slippage against the prevailing mid price for its side, including fees.

    This measures the transaction cost that the edge rule assumes. It is null before a market's first quote.
    """
    mid_prices = valid_quotes(quotes).select(
        "market_id",
        F.col("quoted_at").alias("at"),
        F.struct(*QUOTE_ORDER, F.expr("(yes_bid + yes_ask) / 2 AS mid")).alias("event"),
    )
    valid_fills = clean_fills(fills).withColumn("at", F.col("filled_at"))
    side_mid = f"if(side = 'yes', event.mid, {PAYOUT_CENTS} - event.mid)"
    return as_of_join(valid_fills, mid_prices, ["market_id"]).selectExpr(
        *("fill_id", "book_id", "market_id", "filled_at", "event.quoted_at"),
        f"{side_mid} AS mid_cents",
        f"price_cents + coalesce(fee_cents, 0) / quantity - {side_mid} AS slippage_cents",
    )


def audit_trail(
    fills: DataFrame,
    signals: DataFrame,
    priced_markets: DataFrame,
    runs: DataFrame,
    markets: DataFrame,
) -> DataFrame:
    """Enrich each fill with the signal active at fill time, its source forecasts and a ``verdict``.

    Verdicts in order of precedence: invalid, unlisted, no_signal, no_edge, followed, opposed.
    """
    market_runs = join_lookup(
        priced_markets.select("market_id", *FORECAST_KEY),
        runs,
        FORECAST_KEY,
        "market_id",
    )
    sources = market_runs.groupBy("market_id").agg(
        F.sort_array(
            F.collect_list(F.struct("provider", "tmax_f", "available_at"))
        ).alias("sources")
    )
    listed_markets = markets.selectExpr("market_id", "true AS listed").join(
        sources, "market_id", "left"
    )
    events = signals.selectExpr(
        "market_id", "slot_end AS at", "struct(slot_end, fair, side) AS event"
    )
    fill_signals = as_of_join(
        fills.distinct().withColumn("at", F.col("filled_at")), events, ["market_id"]
    )
    verdict = (
        F.when(~is_valid_fill(), "invalid")
        .when(F.isnull("listed"), "unlisted")
        .when(F.isnull("event"), "no_signal")
        .when(F.col("event.side") == "none", "no_edge")
        .when(F.col("event.side") == normalize_side(), "followed")
        .otherwise("opposed")
    )
    return (
        join_lookup(
            fill_signals,
            listed_markets,
            ["market_id"],
            "fill_id",
            "left",
            fills.groupBy("market_id").count(),
        )
        .withColumns(
            {
                "sources": F.when(F.isnotnull("event"), F.col("sources")),
                "verdict": verdict,
            }
        )
        .selectExpr(
            *(
                "fill_id",
                "book_id",
                "market_id",
                "filled_at",
                "side",
                "quantity",
                "price_cents",
            ),
            "event.slot_end AS signal_at",
            "event.fair",
            "event.side AS signal_side",
            "sources.provider AS providers",
            "sources.tmax_f AS forecasts",
            "array_max(sources.available_at) AS newest_run_at",
            "verdict",
        )
    )


def position_limits(fills: DataFrame, limit: int = 100) -> DataFrame:
    """Return each book's peak absolute net position per market and the time of its first limit breach.

    Yes counts as long and No as short, since buying the opposite side closes a position.
    """
    keys = ["book_id", "market_id"]
    position_changes = clean_fills(fills).select(
        *keys,
        F.struct("filled_at", "fill_id").alias("fill"),
        F.expr("if(side = 'yes', quantity, -quantity) AS change"),
    )
    sections = with_sections(position_changes, [*keys, "fill"])
    position_size = F.abs("position")
    return (
        with_running_totals(
            sections, keys, "section", "fill", {"position": F.col("change")}
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_fills"),
            F.sum("change").alias("final_position"),
            F.max(position_size).alias("peak_size"),
            F.min(F.when(position_size > limit, F.col("fill.filled_at"))).alias(
                "first_breach_at"
            ),
        )
    )
