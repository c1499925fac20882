"""Market-implied probabilities and trading signals from differences between market and model prices.

Prices are in cents for the Yes side. Sums use the integer bid plus ask (twice the mid) to stay exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.times import decision_time, slot_end, slot_index
from stationcast.operators.joins import join_lookup
from stationcast.operators.sequences import latest_per_key
from stationcast.operators.slots import explode_sliding_windows
from stationcast.sources.workspace import materialize

QUOTE_ORDER = ("quoted_at", "quote_id")
SIGNAL_COLUMNS = ("yes_bid", "yes_ask", "fair", "sigma", "edge", "side", "size")
LOOKBACK_MINUTES = (10, 30)


@dataclass(frozen=True)
class EdgeRule:
    """Transaction cost, edge threshold and position sizing parameters for trading signals."""

    cost: float = 0.015
    threshold: float = 0.05
    cap: float = 100.0
    scale: float = 1_000.0


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep two-sided, uncrossed quotes from 0 to 100 cents. Duplicates are not removed."""
    return quotes.filter("0 <= yes_bid AND yes_bid <= yes_ask AND yes_ask <= 100")


def implied_probabilities(quotes: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each market's last price per ten-minute slot, both raw and normalized by its ladder's total.

    The total of a ladder's latest prices is a running sum of price changes, which avoids a self-join.
    Both windows run over slots (144 per day) rather than individual quotes.
    """
    market_lookup = markets.select("market_id", "ladder_id", "closes_at")
    slots = (
        join_lookup(
            valid_quotes(quotes).distinct(), market_lookup, ["market_id"], "quote_id"
        )
        .filter("quoted_at < closes_at")
        .groupBy(
            "market_id",
            slot_end(slot_index("quoted_at")).alias("slot_end"),
            "ladder_id",
        )
        .agg(
            F.count("*").alias("n_quotes"),
            F.max(F.struct(*QUOTE_ORDER, "yes_bid", "yes_ask")).alias("last"),
        )
        .select("*", "last.yes_bid", "last.yes_ask")
        .drop("last")
    )
    slots = materialize(slots)
    price = F.expr("yes_bid + yes_ask")
    ladder_window = Window.partitionBy("ladder_id").orderBy("slot_end")
    previous_price = F.lag(price).over(
        Window.partitionBy("market_id").orderBy("slot_end")
    )
    ladder_totals = (
        slots.withColumn("previous", previous_price)
        .groupBy("ladder_id", "slot_end")
        .agg(
            F.count_if(F.isnull("previous")).alias("n_new"),
            F.sum(price - F.coalesce("previous", F.lit(0))).alias("change"),
        )
        .select(
            "ladder_id",
            "slot_end",
            F.sum("n_new").over(ladder_window).cast("int").alias("n_priced"),
            F.sum("change").over(ladder_window).alias("total"),
        )
    )
    return join_lookup(
        slots, ladder_totals, ["ladder_id", "slot_end"], "market_id"
    ).select(
        *slots.columns,
        (price / 200).alias("implied"),
        "n_priced",
        (F.col("total") / 200).alias("ladder_sum"),
        F.try_divide(price, "total").alias("normalized"),
    )


def tradable_quotes(quotes: DataFrame, markets: DataFrame) -> DataFrame:
    """Join valid quotes to their markets and keep those between decision time and market close."""
    quoted_at = F.col("quoted_at")
    in_trading_hours = (quoted_at >= decision_time("target_day")) & (
        quoted_at < F.col("closes_at")
    )
    return join_lookup(valid_quotes(quotes), markets, ["market_id"], "quote_id").filter(
        in_trading_hours
    )


def with_signal(priced_quotes: DataFrame, rule: EdgeRule) -> DataFrame:
    """Add the best ``edge`` after costs, the ``side`` to trade and a ``size`` scaled inversely to sigma."""
    yes_edge = F.expr("fair - yes_ask / 100") - rule.cost
    no_edge = F.expr("yes_bid / 100 - fair") - rule.cost
    edge = F.greatest(yes_edge, no_edge)
    is_weak_signal = edge <= rule.threshold
    size = F.least(rule.scale * edge / F.col("sigma"), F.lit(float(rule.cap)))
    return priced_quotes.withColumns(
        {
            "edge": edge,
            "side": F.when(is_weak_signal, "none")
            .when(yes_edge >= no_edge, "yes")
            .otherwise("no"),
            "size": F.when(is_weak_signal, 0.0).otherwise(size),
        }
    )


def slot_signals(
    quotes: DataFrame,
    markets: DataFrame,
    fair_prices: DataFrame,
    rule: EdgeRule = EdgeRule(),
) -> DataFrame:
    """Compute the signal at the end of each slot that has quotes, from decision time until market close."""
    trading_hours = markets.select("market_id", "target_day", "closes_at")
    slot_quotes = (
        join_lookup(valid_quotes(quotes), trading_hours, ["market_id"], "quote_id")
        .withColumn("slot_end", slot_end(slot_index("quoted_at")))
        .filter(
            F.expr("quoted_at < closes_at")
            & (F.col("slot_end") >= decision_time("target_day"))
        )
    )
    latest_quotes = latest_per_key(slot_quotes, ["market_id", "slot_end"], QUOTE_ORDER)
    fair_lookup = fair_prices.select("market_id", "fair", "sigma")
    quote_counts = quotes.groupBy("market_id").count()
    priced_quotes = join_lookup(
        latest_quotes, fair_lookup, ["market_id"], "slot_end", key_counts=quote_counts
    )
    return with_signal(priced_quotes, rule).select(
        "market_id", "slot_end", *SIGNAL_COLUMNS
    )


def probability_calibration(
    quotes: DataFrame, markets: DataFrame, priced_and_settled: DataFrame
) -> DataFrame:
    """Compare model and market Brier scores per provider and market probability bin of width 0.1.

    The market probability comes from the first tradable quote, so both use the same information.
    """
    entry_prices = (
        tradable_quotes(quotes, markets.select("market_id", "target_day", "closes_at"))
        .groupBy("market_id")
        .agg(
            F.min_by(F.expr("yes_bid + yes_ask"), F.struct(*QUOTE_ORDER)).alias("price")
        )
    )
    label = F.expr("int(outcome = 'yes')")
    market_prob = F.col("price") / 200
    model_prob = F.col("probability")
    return (
        priced_and_settled.filter("outcome != 'open'")
        .join(entry_prices, "market_id")
        .groupBy("provider", F.expr("int(least(price div 20, 9)) AS bin"))
        .agg(
            F.count("*").alias("n_markets"),
            F.avg(label).alias("yes_rate"),
            F.avg(market_prob).alias("market_mean"),
            F.avg(model_prob).alias("model_mean"),
            F.avg((market_prob - label) ** 2).alias("market_brier"),
            F.avg((model_prob - label) ** 2).alias("model_brier"),
        )
    )


def rolling_quote_stats(
    quotes: DataFrame, lookback_minutes: Sequence[int] = LOOKBACK_MINUTES
) -> DataFrame:
    """Compute the mean, volatility and drift of the mid price over sliding windows ending at each slot.

    ``quotes`` must be valid and deduplicated. They are pre-aggregated per slot, then combined per window.
    """
    ordered_price = F.struct(*QUOTE_ORDER, "price")
    slot_stats = (
        quotes.withColumn("price", F.expr("yes_bid + yes_ask"))
        .groupBy("market_id", slot_index("quoted_at").alias("slot"))
        .agg(
            F.count("*").alias("n"),
            F.sum("price").alias("total"),
            F.sum(F.expr("price * price")).alias("squares"),
            F.min(ordered_price).alias("opening"),
            F.max(ordered_price).alias("closing"),
        )
    )
    n, total, sum_squares = (
        F.sum(name).cast("decimal(18, 0)") for name in ("n", "total", "squares")
    )
    variance = F.try_divide(
        (n * sum_squares - total * total).cast("double"), n * (n - 1)
    )
    return (
        explode_sliding_windows(slot_stats, lookback_minutes)
        .groupBy("market_id", "lookback_minutes", "window_end")
        .agg(
            F.sum("n").alias("n_quotes"),
            F.expr("sum(total) / sum(n) / 2 AS mu"),
            (F.sqrt(variance) / 2).alias("sigma"),
            F.expr("(max(closing).price - min(opening).price) / 2 AS drift"),
        )
    )
