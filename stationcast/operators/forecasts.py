"""Point-in-time alignment of external forecasts, based on their availability at decision time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.calendar import calendar_fields
from stationcast.functions.numbers import finite
from stationcast.functions.statistics import weighted_mean
from stationcast.functions.temperature import degree_days
from stationcast.functions.times import add_hours, decision_time
from stationcast.operators.climate import hub_members, with_prior_normals
from stationcast.operators.reshape import alias_columns
from stationcast.operators.sequences import as_of_join, latest_per_key
from stationcast.variables import FORECAST_KEY, FORECAST_VALUES, TARGET_KEY

TEMPERATURES = ("tmax", "tmin", "tavg")
RUN_KEY = (*FORECAST_KEY, "issued_at")

# Days from the last complete day to the target. The day before the target is still in progress at decision time.
LAST_COMPLETE_DAY_LAG = 2


def nullify_non_finite_forecasts(forecasts: DataFrame) -> DataFrame:
    """Replace NaN and infinite forecast values with null."""
    return forecasts.withColumns({name: finite(name) for name in FORECAST_VALUES})


def deduplicate_runs(forecasts: DataFrame) -> DataFrame:
    """Keep the latest delivered version of each run's forecast, including late arrivals."""
    return nullify_non_finite_forecasts(
        latest_per_key(forecasts, RUN_KEY, ["available_at"])
    )


def latest_runs_at_decision_time(
    forecasts: DataFrame, days_before: int = 1
) -> DataFrame:
    """Return the latest forecast available at ``decision_at`` for each provider, station and target day.

    The cutoff is derived from each row's target day, so this as-of lookup needs no join.
    """
    available_runs = forecasts.withColumn(
        "decision_at", decision_time("target_day", days_before)
    ).filter("available_at <= decision_at")
    latest = nullify_non_finite_forecasts(
        latest_per_key(available_runs, FORECAST_KEY, ["issued_at", "available_at"])
    )
    return latest.select(
        *FORECAST_KEY, "decision_at", "issued_at", "available_at", *FORECAST_VALUES
    )


def run_to_run_deltas(forecasts: DataFrame) -> DataFrame:
    """Compute each run's temperature deltas against the provider's latest run issued at least 24 hours earlier."""
    value_cols = [f"{name}_f" for name in TEMPERATURES]
    runs = deduplicate_runs(forecasts).select(*RUN_KEY, *value_cols)
    prior_runs = runs.select(
        *FORECAST_KEY,
        F.col("issued_at").alias("at"),
        F.struct("issued_at", *value_cols).alias("event"),
    )
    return as_of_join(
        runs.withColumn("at", add_hours("issued_at", -24)), prior_runs, FORECAST_KEY
    ).selectExpr(
        *RUN_KEY,
        "event.issued_at AS prev_issued_at",
        *(f"{name}_f - event.{name}_f AS {name}_delta" for name in TEMPERATURES),
    )


def decision_features(
    forecasts: DataFrame, daily_temperatures: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build features as of decision time for each provider's forecast, with the actual outcomes as labels.

    ``daily_temperatures`` comes from :func:`~stationcast.operators.daily.point_in_time_daily_temperatures`
    and is read three times. Rows with missing inputs are kept, with nulls in the affected columns.
    """
    prior_runs = latest_runs_at_decision_time(forecasts, days_before=2).selectExpr(
        *FORECAST_KEY, "tavg_f AS earlier_tavg"
    )
    actuals = daily_temperatures.selectExpr(
        "station_id",
        "local_day AS target_day",
        *(f"{name}_final" for name in TEMPERATURES),
    )
    known_cols = [f"{name}_known" for name in TEMPERATURES]
    lagged_temperatures = daily_temperatures.select(
        "station_id",
        F.date_add("local_day", LAST_COMPLETE_DAY_LAG).alias("target_day"),
        *known_cols,
    )
    holiday_flags = holidays.selectExpr(
        "holiday_date AS target_day", "true AS is_holiday"
    ).distinct()
    joined = (
        latest_runs_at_decision_time(forecasts)
        .join(prior_runs, list(FORECAST_KEY), "left")
        .join(actuals, list(TARGET_KEY), "left")
        .join(lagged_temperatures, list(TARGET_KEY), "left")
        .join(holiday_flags, "target_day", "left")
    )
    labels = {"tmax": F.col("tmax_final"), "tmin": F.col("tmin_final")}
    labels |= degree_days(F.col("tavg_final"))
    return with_prior_normals(
        joined, daily_temperatures, {"tavg_normal": F.col("tavg_final")}
    ).select(
        *FORECAST_KEY,
        *("tmax_f", "tmin_f", "tavg_f", "rh_mean", "wind_mean", "mslp_hpa"),
        F.expr("tavg_f - earlier_tavg AS tavg_delta"),
        *known_cols,
        *alias_columns(calendar_fields("target_day")),
        F.isnotnull("is_holiday").alias("is_holiday"),
        F.expr("tavg_f - tavg_normal AS tavg_anomaly"),
        *(label.alias(f"y_{name}") for name, label in labels.items()),
    )


def regional_surprise(
    runs: DataFrame, daily: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute forecast minus normal degree days per hub, provider and day, weighted by station load.

    ``interval_width`` is the weighted mean of P90 minus P10, excluding rows where the quantiles cross.
    """
    degree_day_cols = degree_days(F.col("tavg_f"))
    normals = {f"{kind}_normal": value for kind, value in degree_day_cols.items()}
    member_runs = runs.filter("tavg_f IS NOT NULL").join(
        hub_members(stations), "station_id"
    )
    weight = F.col("load_weight")
    width = F.col("tmax_p90") - F.col("tmax_p10")
    return (
        with_prior_normals(member_runs, daily, normals)
        .filter("hdd_normal IS NOT NULL")
        .groupBy("hub_id", "provider", "target_day")
        .agg(
            F.count("*").alias("n_stations"),
            *(
                weighted_mean(value - F.col(f"{kind}_normal"), weight).alias(
                    f"{kind}_surprise"
                )
                for kind, value in degree_day_cols.items()
            ),
            weighted_mean(F.when(width >= 0, width), weight).alias("interval_width"),
        )
    )
