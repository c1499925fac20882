"""Data quality queries for the observation feed."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import monitoring
from stationcast.plans.catalog import Catalog


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per station and variable."""
    return monitoring.null_profile(Catalog(spark, data_dir).table("observations"))


def station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate, revised, late, dropped and implausible readings per station, and flag stale feeds."""
    catalog = Catalog(spark, data_dir)
    return monitoring.station_health(
        catalog.table("observations"), catalog.table("stations")
    )


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's cleaned time series. Lag features span these gaps."""
    return monitoring.observation_gaps(Catalog(spark, data_dir).readings())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each station's last 30 days and its earlier history."""
    return monitoring.feature_drift(Catalog(spark, data_dir).readings())


def peer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day-over-day temperature changes with other stations in the same hub to detect faulty sensors."""
    catalog = Catalog(spark, data_dir)
    return monitoring.peer_check(catalog.days(), catalog.table("stations"))


def daily_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's temperatures as of the next decision time, along with the final values."""
    return Catalog(spark, data_dir).known_days()
