"""Streams of market quotes: rolling price statistics, and each market's current trade signal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.times import utc_day
from stationcast.operators.quotes import (
    QUOTE_ORDER,
    EdgeRule,
    rolling_quote_stats,
    tradable_quotes,
    valid_quotes,
    with_signal,
)
from stationcast.operators.sequences import latest_per_key
from stationcast.sources.tables import SCHEMAS
from stationcast.sources.workspace import materialize
from stationcast.streaming.base import (
    PersistentStream,
    refresh_results,
    with_adjacent_day,
)


class QuoteMomentStream(PersistentStream):
    """Maintains each market's price level, volatility and drift over rolling 10- and 30-minute windows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quotes = self.table(
            "quotes",
            f"{SCHEMAS['market_quotes']}, utc_day date",
            ["quote_id"],
            day="utc_day",
        )
        schema = """
            market_id bigint, lookback_minutes int, window_end timestamp, utc_day date,
            n_quotes bigint, mu double, sigma double, drift double"""
        keys = ["market_id", "lookback_minutes", "window_end"]
        self.windows = self.table("windows", schema, keys, day="utc_day")

    def apply(self, batch_df: DataFrame) -> None:
        new_quotes = (
            valid_quotes(batch_df)
            .distinct()
            .withColumn("utc_day", utc_day("quoted_at"))
        )
        upserted_scope = self.quotes.upsert(new_quotes).select("market_id", "utc_day")
        affected_scope = with_adjacent_day(upserted_scope, "utc_day", 1)
        input_scope = with_adjacent_day(affected_scope, "utc_day", -1)
        refresh_results(
            self.windows, self._derive, self.quotes, affected_scope, input_scope
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("utc_day")

    @staticmethod
    def _derive(quotes: DataFrame) -> DataFrame:
        return rolling_quote_stats(quotes).withColumn("utc_day", utc_day("window_end"))


class EdgeSignalStream(PersistentStream):
    """Maintains the signal for each market's latest tradable quote, and a ``log`` of all issued signals.

    ``fair_values`` comes from :func:`~stationcast.operators.pricing.fair_values`, and is materialized
    once when the stream is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fair_values: DataFrame,
        rule: EdgeRule = EdgeRule(),
    ) -> None:
        super().__init__(spark, folder)
        self.fair_values = materialize(fair_values)
        self.rule = rule
        schema = """
            market_id bigint, quote_id bigint, quoted_at timestamp, yes_bid int, yes_ask int,
            fair double, sigma double, edge double, side string, size double, target_day date"""
        self.signals = self.table(
            "signals", schema, ["market_id"], QUOTE_ORDER, "target_day"
        )
        self.log = self.table("log", f"{schema}, issued_at timestamp", ["quote_id"])

    def apply(self, batch_df: DataFrame) -> None:
        latest_quotes = materialize(
            latest_per_key(
                tradable_quotes(batch_df, self.fair_values), ["market_id"], QUOTE_ORDER
            )
        )
        order_key = F.struct(*QUOTE_ORDER)
        current_signals = self.signals.read(
            latest_quotes.select("market_id", "target_day")
        ).select("market_id", order_key.alias("standing"))
        newer_quotes = latest_quotes.join(current_signals, "market_id", "left").filter(
            F.isnull("standing") | (order_key > F.col("standing"))
        )
        # Write the log first: a replay skips signals that are already stored, so it would never log them.
        new_signals = with_signal(newer_quotes, self.rule).withColumn(
            "issued_at", F.current_timestamp()
        )
        self.signals.upsert(self.log.upsert(new_signals))

    def result(self) -> DataFrame:
        return self.signals.read().drop("target_day")
