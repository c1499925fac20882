"""Verification of external forecasts against observed temperatures. Error is forecast minus actual."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.calendar import season
from stationcast.functions.statistics import error_metrics, mae
from stationcast.functions.temperature import degree_days
from stationcast.functions.times import utc_day
from stationcast.operators.climate import (
    WAVE_KINDS,
    with_prior_normals,
    with_heat_cold_waves,
)
from stationcast.operators.forecasts import (
    LAST_COMPLETE_DAY_LAG,
    TEMPERATURES,
    deduplicate_runs,
)
from stationcast.operators.reshape import unpivot_cases
from stationcast.variables import FORECAST_KEY, TARGET_KEY


def with_actuals(
    runs: DataFrame, daily: DataFrame, *extra_columns: Column, how: str = "left"
) -> DataFrame:
    """Join the target day's ``tmax_actual``, ``tmin_actual``, ``tavg_actual`` and ``extra_columns`` onto each run."""
    actuals = daily.select(
        "station_id",
        F.expr("local_day AS target_day"),
        *(F.expr(f"{name}_f AS {name}_actual") for name in TEMPERATURES),
        *extra_columns,
    )
    return runs.join(actuals, list(TARGET_KEY), how)


def forecast_vs_actual(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row per forecast temperature. ``actual`` and ``error`` are null until the day has readings."""
    errors = _unpivot_measure_errors(with_actuals(runs, daily))
    return errors.select(*FORECAST_KEY, "measure", "forecast", "actual", "error")


def high_errors(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the :func:`forecast_vs_actual` rows for the daily high, the measure the markets trade."""
    return with_actuals(runs.filter("tmax_f IS NOT NULL"), daily).selectExpr(
        *FORECAST_KEY,
        "tmax_f AS forecast",
        "tmax_actual AS actual",
        "tmax_f - tmax_actual AS error",
    )


def error_by_lead(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute error metrics for the high and low of all archived runs, by station, provider and lead time in days."""
    lead_days = F.datediff("target_day", utc_day("issued_at")).alias("lead_days")
    return (
        _unpivot_measure_errors(
            with_actuals(deduplicate_runs(forecasts), daily, how="inner"),
            ("tmax", "tmin"),
        )
        .groupBy("station_id", "provider", lead_days, "measure")
        .agg(*error_metrics("error"))
    )


def error_by_season(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute temperature and degree-day error metrics by provider and season."""
    degree_day_columns = {
        f"{kind}_{suffix}": value
        for suffix in ("f", "actual")
        for kind, value in degree_days(F.col(f"tavg_{suffix}")).items()
    }
    joined = with_actuals(runs, daily, how="inner").withColumns(degree_day_columns)
    return (
        _unpivot_measure_errors(joined, (*TEMPERATURES, "hdd", "cdd"))
        .groupBy("provider", season("target_day").alias("season"), "measure")
        .agg(*error_metrics("error"))
    )


def error_in_extremes(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute error metrics for heat waves, cold waves and ordinary days. A day in both waves counts twice."""
    waves = F.array_compact(
        F.array(*(F.when(F.isnotnull(f"{kind}_wave"), kind) for kind in WAVE_KINDS))
    )
    joined = (
        with_actuals(
            runs, with_heat_cold_waves(daily), waves.alias("waves"), how="inner"
        )
        .withColumn("regime", F.explode_outer("waves"))
        .fillna({"regime": "ordinary"})
    )
    n_errors, *metrics = error_metrics("error")
    return (
        _unpivot_measure_errors(joined)
        .groupBy("provider", "measure", "regime")
        .agg(n_errors, F.count_distinct("station_id").alias("n_stations"), *metrics)
    )


def baseline_comparison(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare each provider's MAE with the persistence and climatology baselines on the same days.

    ``daily`` is read three times.
    """
    persistence = daily.select(
        "station_id",
        F.date_add("local_day", LAST_COMPLETE_DAY_LAG).alias("target_day"),
        *(F.expr(f"{name}_f AS {name}_persistence") for name in TEMPERATURES),
    )
    normals = {f"{name}_climatology": F.col(f"{name}_f") for name in TEMPERATURES}
    joined = with_actuals(runs, daily, how="inner").join(persistence, list(TARGET_KEY))
    model_suffixes = {
        "forecast": "f",
        "persistence": "persistence",
        "climatology": "climatology",
    }
    error_columns = {
        name: {
            model: F.expr(f"{name}_{suffix} - {name}_actual")
            for model, suffix in model_suffixes.items()
        }
        for name in TEMPERATURES
    }
    return (
        with_prior_normals(joined, daily, normals)
        .select("station_id", "provider", unpivot_cases("measure", error_columns))
        .dropna(subset=list(model_suffixes))
        .groupBy("station_id", "provider", "measure")
        .agg(
            F.count("*").alias("n_days"),
            *(mae(model).alias(f"{model}_mae") for model in model_suffixes),
        )
    )


def _unpivot_measure_errors(
    df: DataFrame, measures: tuple[str, ...] = TEMPERATURES
) -> DataFrame:
    cases = {
        name: {"forecast": F.col(f"{name}_f"), "actual": F.col(f"{name}_actual")}
        for name in measures
    }
    return (
        df.select("*", unpivot_cases("measure", cases))
        .filter("forecast IS NOT NULL")
        .withColumn("error", F.expr("forecast - actual"))
    )
