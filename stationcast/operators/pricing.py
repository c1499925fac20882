"""Model probabilities and settlement of Yes/No markets on a station's daily high."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.statistics import rounded_range_probability
from stationcast.functions.temperature import ROUNDING_TOLERANCE, in_range
from stationcast.operators.joins import join_lookup
from stationcast.operators.uncertainty import known_errors_window
from stationcast.variables import TARGET_KEY


def settle_markets(markets: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``n_readings``, ``settled_high`` in whole degrees and ``outcome``: yes, no or open."""
    highs = daily.selectExpr(
        "station_id",
        "local_day AS target_day",
        "n_readings",
        "floor(tmax_f + 0.5) AS settled_high",
    )
    market_highs = highs.join(
        markets.select(*TARGET_KEY).distinct(), list(TARGET_KEY), "left_semi"
    )
    high = F.col("settled_high")
    settles_yes = in_range(high, F.col("low_f"), F.col("high_f"))
    return (
        join_lookup(markets, market_highs, TARGET_KEY, "market_id", "left")
        .fillna({"n_readings": 0})
        .withColumn(
            "outcome",
            F.when(high.isNull(), "open").when(settles_yes, "yes").otherwise("no"),
        )
    )


def normal_probabilities(markets: DataFrame, moments: DataFrame) -> DataFrame:
    """Compute the ``probability`` per market and provider under that provider's normal distribution."""
    distributions = moments.filter("mu IS NOT NULL").select(
        *TARGET_KEY, "provider", "mu", "sigma"
    )
    probability = rounded_range_probability(
        *map(F.col, ("low_f", "high_f", "mu", "sigma"))
    )
    return join_lookup(markets, distributions, TARGET_KEY, "market_id").withColumn(
        "probability", probability
    )


def empirical_probabilities(
    markets: DataFrame, forecasts: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute the ``probability`` per market and provider from the empirical distribution of past errors.

    Each forecast collects at most ``lookback_days`` errors, and only days with a market reach the final join.
    """
    traded_days = markets.selectExpr(*TARGET_KEY, "true AS traded").distinct()
    simulated_highs = F.transform(
        "past_errors",
        lambda error: F.floor(F.col("forecast") - error + 0.5 + ROUNDING_TOLERANCE),
    )
    scenarios = (
        forecasts.join(traded_days, list(TARGET_KEY), "left")
        .withColumn("day_number", F.unix_date("target_day"))
        .withColumn(
            "past_errors",
            F.collect_list("error").over(known_errors_window(lookback_days)),
        )
        .filter("traded AND size(past_errors) > 0")
        .select(*TARGET_KEY, "provider", simulated_highs.alias("highs"))
    )
    highs_in_range = F.filter(
        "highs", lambda high: in_range(high, F.col("low_f"), F.col("high_f"))
    )
    return (
        join_lookup(markets, scenarios, TARGET_KEY, "market_id")
        .select(
            "market_id",
            "provider",
            F.size("highs").alias("n_errors"),
            F.size(highs_in_range).alias("n_inside"),
        )
        .withColumn("probability", F.expr("n_inside / n_errors"))
    )


def fair_values(priced_markets: DataFrame) -> DataFrame:
    """Compute each market's ``fair`` probability and ``sigma`` by averaging across providers."""
    return priced_markets.groupBy("market_id", "target_day", "closes_at").agg(
        F.avg("probability").alias("fair"), F.avg("sigma").alias("sigma")
    )
