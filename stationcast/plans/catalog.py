"""Access to the source tables in a data directory and the derived tables shared across queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import (
    cleaning,
    daily,
    forecasts,
    hubs,
    pricing,
    uncertainty,
    verification,
)
from stationcast.operators.joins import prefilter_by_keys
from stationcast.sources.history import History
from stationcast.sources.tables import read_table, table_path
from stationcast.sources.workspace import materialize
from stationcast.streaming.base import read_file_stream


@dataclass(frozen=True)
class Catalog:
    """Catalog of the declared tables in ``data_dir``. Nothing is cached between calls."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        """Return a table's path."""
        return table_path(self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream."""
        return read_file_stream(self.spark, name, self.path(name))

    def history(self) -> History:
        """Return the observation history with its station list."""
        return History.in_folder(self.spark, self.data_dir)

    def readings(self) -> DataFrame:
        """Return cleaned readings, for queries that do not need ``local_day``."""
        return cleaning.clean_readings(self.table("observations"))

    def days(self) -> DataFrame:
        """Return a summary of each local day that has readings."""
        return self.history().days()

    def known_days(self) -> DataFrame:
        """Return each day's temperatures as of the next decision time, along with the final values."""
        return daily.point_in_time_daily_temperatures(
            self.table("observations"), self.table("stations")
        )

    def runs(self) -> DataFrame:
        """Return each provider's latest forecasts as of decision time."""
        return forecasts.latest_runs_at_decision_time(self.table("nwp_forecasts"))

    def errors(self) -> DataFrame:
        """Return decision-time forecasts joined to the observed high, low and mean."""
        return verification.forecast_vs_actual(self.runs(), self.days())

    def highs(self) -> DataFrame:
        """Return decision-time forecasts joined to the observed high only."""
        return verification.high_errors(self.runs(), self.days())

    def decision_features(self) -> DataFrame:
        """Return the features available at decision time, with the outcomes as labels."""
        known_days = materialize(self.known_days())
        return forecasts.decision_features(
            self.table("nwp_forecasts"), known_days, self.table("holidays")
        )

    def surprises(self) -> DataFrame:
        """Return forecast minus normal degree days per hub."""
        return forecasts.regional_surprise(
            self.runs(), self.days(), self.table("stations")
        )

    def market_features(self) -> DataFrame:
        """Build the feature table for the hub return model."""
        return hubs.market_features(self.table("hub_prices"), self.surprises())


class MarketCatalog(Catalog):
    """Catalog for range market queries, which can skip stations that have no markets."""

    def markets(self) -> DataFrame:
        """Return the listed range markets."""
        return self.table("range_markets")

    def days(self) -> DataFrame:
        return self.history().days(needed_by=self.markets())

    def runs(self) -> DataFrame:
        return forecasts.latest_runs_at_decision_time(
            prefilter_by_keys(
                self.table("nwp_forecasts"), self.markets(), ["station_id"]
            )
        )

    def settled(self) -> DataFrame:
        """Return the markets with their settlement outcomes."""
        return pricing.settle_markets(self.markets(), self.days())

    def priced(self) -> DataFrame:
        """Return the markets with each provider's probability."""
        return pricing.normal_probabilities(
            self.markets(), uncertainty.rolling_error_moments(self.highs())
        )

    def fair_and_settled(self) -> tuple[DataFrame, DataFrame]:
        """Return the markets' fair values and settlement outcomes, scanning the observations once."""
        days = materialize(
            self.days().drop("rh_mean", "dew_mean", "wind_mean", "precip_sum")
        )
        moments = uncertainty.rolling_error_moments(
            verification.high_errors(self.runs(), days)
        )
        fair_values = materialize(
            pricing.fair_values(pricing.normal_probabilities(self.markets(), moments))
        )
        return fair_values, pricing.settle_markets(self.markets(), days)
