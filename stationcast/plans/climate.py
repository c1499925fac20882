"""Daily weather and climate queries."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import climate, daily
from stationcast.plans.catalog import Catalog


def daily_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by local day, including days with no readings."""
    return daily.fill_calendar_gaps(Catalog(spark, data_dir).days())


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date heating and cooling degree days per station."""
    return climate.month_to_date_degree_days(Catalog(spark, data_dir).days())


def hub_degree_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load-weighted monthly degree-day index for each market region."""
    catalog = Catalog(spark, data_dir)
    return climate.hub_degree_day_index(catalog.days(), catalog.table("stations"))


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's 30-year daily normals for temperature and degree days."""
    return climate.climate_normals(Catalog(spark, data_dir).days())


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies against normals based only on prior years."""
    return climate.temperature_anomalies(Catalog(spark, data_dir).days())


def heat_cold_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days in each station's hottest or coldest decile."""
    return climate.summarize_waves(
        climate.with_heat_cold_waves(Catalog(spark, data_dir).days())
    )


def approx_climate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate P10, P50 and P90 of temperature, precipitation and wind per station and month."""
    return climate.monthly_percentiles(Catalog(spark, data_dir).history().readings())
