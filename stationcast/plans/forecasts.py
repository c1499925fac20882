"""Queries on external forecasts: point-in-time selection, verification and post-processing."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.models import ensembles, mos, student_t
from stationcast.operators import forecasts, uncertainty, verification
from stationcast.plans.catalog import Catalog
from stationcast.sources.workspace import materialize


def latest_run_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast available at decision time for each provider, station and target day."""
    return Catalog(spark, data_dir).runs()


def run_to_run_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's change from the same provider's latest run issued at least 24 hours earlier."""
    return forecasts.run_to_run_deltas(Catalog(spark, data_dir).table("nwp_forecasts"))


def decision_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station models' features as of decision time, with observed outcomes as labels."""
    return Catalog(spark, data_dir).decision_features()


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join decision-time forecasts to observed temperatures."""
    return Catalog(spark, data_dir).errors()


def error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the errors of all archived runs by station, provider and lead time in days."""
    catalog = Catalog(spark, data_dir)
    return verification.error_by_lead(catalog.table("nwp_forecasts"), catalog.days())


def error_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and degree-day errors by provider and season."""
    catalog = Catalog(spark, data_dir)
    return verification.error_by_season(catalog.runs(), catalog.days())


def error_in_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast errors during heat and cold waves with those on ordinary days."""
    catalog = Catalog(spark, data_dir)
    return verification.error_in_extremes(catalog.runs(), catalog.days())


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare external forecasts with persistence and climatology baselines on the same set of days."""
    catalog = Catalog(spark, data_dir)
    daily_df = materialize(
        catalog.days().select("station_id", "local_day", "tmax_f", "tmin_f", "tavg_f")
    )
    return verification.baseline_comparison(catalog.runs(), daily_df)


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine provider forecasts into an ensemble and compute its spread and error."""
    return ensembles.ensemble_forecast(Catalog(spark, data_dir).errors())


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the provider weights that best predict each station's daily high."""
    return ensembles.fit_ensemble_weights(Catalog(spark, data_dir).highs())


def mos_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct held-out daily high forecasts with a regression per station and provider."""
    return mos.mos_regression(Catalog(spark, data_dir).highs())


def rolling_error_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forecast high's mean and standard deviation from the provider's last 30 days of errors."""
    return uncertainty.rolling_error_moments(Catalog(spark, data_dir).highs())


def error_tail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics that show whether forecast errors are approximately normal or heavy-tailed."""
    return uncertainty.error_tails(Catalog(spark, data_dir).errors())


def student_t_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Student's t distributions to each provider's errors."""
    return student_t.fit_student_t(Catalog(spark, data_dir).errors())


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly fraction of observed highs within each provider's P10 to P90 interval."""
    catalog = Catalog(spark, data_dir)
    return uncertainty.interval_coverage(catalog.runs(), catalog.days())


def recalibrate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each provider's prediction intervals monthly to 80 percent historical coverage."""
    catalog = Catalog(spark, data_dir)
    return uncertainty.recalibrate_intervals(catalog.runs(), catalog.days())
