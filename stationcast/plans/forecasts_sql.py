"""DuckDB SQL for the external forecast queries."""

from stationcast.plans.catalog_sql import (
    DAILY_SUMMARIES,
    DECISION_TIME,
    PRIOR_YEARS_CONDITION,
    ERROR_METRICS,
    FINITE_FORECASTS,
    SEASON,
    repeat_template,
    with_derived_tables,
)
from stationcast.plans.climate_sql import HEAT_COLD_WAVES
from stationcast.plans.quality_sql import DAILY_AS_KNOWN

_TEMPERATURES = ("tmax", "tmin", "tavg")

LATEST_RUN = """
    row_number() OVER (
        PARTITION BY station_id, provider, target_day ORDER BY issued_at DESC, available_at DESC) = 1"""

LATEST_RUN_ASOF = f"""
    SELECT station_id, provider, target_day, {DECISION_TIME} AS decision_at, issued_at, available_at,
           {FINITE_FORECASTS}
    FROM nwp_forecasts WHERE available_at <= decision_at QUALIFY {LATEST_RUN}"""

_FINAL_RUNS = f"""
    SELECT station_id, provider, target_day, issued_at, {FINITE_FORECASTS} FROM nwp_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY station_id, provider, target_day, issued_at ORDER BY available_at DESC) = 1"""

_ACTUALS = with_derived_tables(
    repeat_template(
        "SELECT station_id, local_day, '{}' AS measure, {}_f AS actual FROM summaries",
        _TEMPERATURES,
        " UNION ALL ",
    ),
    summaries=DAILY_SUMMARIES,
)
_TARGET_ACTUALS = f"SELECT * RENAME (local_day AS target_day) FROM ({_ACTUALS})"
_HIGHS = f"SELECT station_id, local_day AS target_day, tmax_f AS actual FROM ({DAILY_SUMMARIES})"

RUN_TO_RUN_DELTAS = with_derived_tables(
    f"""SELECT run.station_id, run.provider, run.target_day, run.issued_at, older.issued_at AS prev_issued_at,
               {repeat_template("run.{}_f - older.{}_f AS {}_delta", _TEMPERATURES)}
        FROM runs AS run ASOF LEFT JOIN runs AS older
             ON {repeat_template("run.{} = older.{}", ("station_id", "provider", "target_day"), " AND ")}
             AND run.issued_at - INTERVAL 24 HOUR >= older.issued_at""",
    runs=_FINAL_RUNS,
)

DECISION_FEATURES = with_derived_tables(
    f"""SELECT station_id, provider, target_day, tmax_f, tmin_f, tavg_f, rh_mean, wind_mean, mslp_hpa,
               tavg_f - older_tavg AS tavg_delta, tmax_known, tmin_known, tavg_known,
               isodow(target_day) - 1 AS dow, dayofyear(target_day) AS doy, month(target_day) AS month,
               target_day IN (SELECT holiday_date FROM holidays) AS is_holiday,
               tavg_f - normal AS tavg_anomaly, y_tmax, y_tmin, y_hdd, y_cdd
        FROM runs LEFT JOIN older USING (station_id, provider, target_day)
             {repeat_template("LEFT JOIN {} USING (station_id, target_day)", ("recent", "normals", "labels"), " ")}""",
    runs=LATEST_RUN_ASOF,
    observed=DAILY_SUMMARIES,
    older=f"""
        SELECT station_id, provider, target_day, if(isfinite(tavg_f), tavg_f, NULL) AS older_tavg
        FROM nwp_forecasts WHERE available_at <= {DECISION_TIME} - INTERVAL 24 HOUR QUALIFY {LATEST_RUN}""",
    recent=f"SELECT *, local_day + 2 AS target_day FROM ({DAILY_AS_KNOWN})",
    normals=f"""
        SELECT here.station_id, target_day, avg(earlier.tavg_f) AS normal
        FROM runs AS here JOIN observed AS earlier ON {PRIOR_YEARS_CONDITION.format("target_day")} GROUP BY ALL""",
    labels="""
        SELECT station_id, local_day AS target_day, tmax_f AS y_tmax, tmin_f AS y_tmin,
               greatest(65 - tavg_f, 0) AS y_hdd, greatest(tavg_f - 65, 0) AS y_cdd
        FROM observed""",
)

FORECAST_VS_ACTUAL = with_derived_tables(
    f"""SELECT station_id, provider, target_day, measure, forecast, actual, forecast - actual AS error
        FROM stated LEFT JOIN ({_TARGET_ACTUALS}) USING (station_id, target_day, measure)
        WHERE forecast IS NOT NULL""",
    runs=LATEST_RUN_ASOF,
    stated=repeat_template(
        "SELECT *, '{}' AS measure, {}_f AS forecast FROM runs",
        _TEMPERATURES,
        " UNION ALL ",
    ),
)

ERRORS = f"SELECT * FROM ({FORECAST_VS_ACTUAL}) WHERE error IS NOT NULL"
HIGH_FORECASTS = f"SELECT * FROM ({FORECAST_VS_ACTUAL}) WHERE measure = 'tmax'"

ERROR_BY_LEAD = with_derived_tables(
    f"""SELECT station_id, provider, target_day - timezone('UTC', issued_at)::DATE AS lead_days, measure,
               count(*) AS n_errors, {ERROR_METRICS}
        FROM errors WHERE error IS NOT NULL GROUP BY ALL""",
    runs=_FINAL_RUNS,
    stated=repeat_template(
        "SELECT *, '{}' AS measure, {}_f AS forecast FROM runs",
        ("tmax", "tmin"),
        " UNION ALL ",
    ),
    errors=f"""
        SELECT *, forecast - actual AS error
        FROM stated JOIN ({_TARGET_ACTUALS}) USING (station_id, target_day, measure)""",
)

ERROR_BY_SEASON = with_derived_tables(
    f"""SELECT provider, {repeat_template(SEASON, ["target_day"])} AS season, measure, count(*) AS n_errors,
               {ERROR_METRICS}
        FROM widened GROUP BY ALL""",
    errors=ERRORS,
    widened="""
        SELECT provider, target_day, measure, error FROM errors
        UNION ALL SELECT provider, target_day, 'hdd', greatest(65 - forecast, 0) - greatest(65 - actual, 0)
                  FROM errors WHERE measure = 'tavg'
        UNION ALL SELECT provider, target_day, 'cdd', greatest(forecast - 65, 0) - greatest(actual - 65, 0)
                  FROM errors WHERE measure = 'tavg'""",
)

ERROR_IN_EXTREMES = f"""
    SELECT provider, measure, coalesce(kind, 'ordinary') AS regime, count(*) AS n_errors,
           count(DISTINCT errors.station_id) AS n_stations, {ERROR_METRICS}
    FROM ({ERRORS}) AS errors LEFT JOIN ({HEAT_COLD_WAVES}) AS waves
         ON errors.station_id = waves.station_id AND target_day BETWEEN first_day AND last_day
    GROUP BY ALL"""

BASELINE_COMPARISON = with_derived_tables(
    f"""SELECT station_id, provider, measure, count(*) AS n_days,
               {repeat_template("avg(abs({} - actual)) AS {}_mae", ("forecast", "persistence", "climatology"))}
        FROM errors JOIN persisted USING (station_id, target_day, measure)
             JOIN normals USING (station_id, target_day, measure)
        GROUP BY ALL""",
    errors=ERRORS,
    actuals=_ACTUALS,
    persisted="SELECT station_id, local_day + 2 AS target_day, measure, actual AS persistence FROM actuals",
    normals=f"""
        SELECT here.station_id, target_day, here.measure, avg(earlier.actual) AS climatology
        FROM errors AS here JOIN actuals AS earlier
             ON here.measure = earlier.measure AND {PRIOR_YEARS_CONDITION.format("target_day")}
        GROUP BY ALL""",
)

ENSEMBLE_FORECAST = f"""
    SELECT station_id, target_day, measure, count(*) AS n_members, avg(forecast) AS ensemble_mean,
           median(forecast) AS ensemble_median, stddev_samp(forecast) AS spread, actual,
           ensemble_mean - actual AS error
    FROM ({FORECAST_VS_ACTUAL}) GROUP BY station_id, target_day, measure, actual"""

ROLLING_ERROR_MOMENTS = with_derived_tables(
    """SELECT here.station_id, here.provider, here.target_day, here.forecast, count(past.error) AS n_errors,
              if(n_errors >= 2, here.forecast - avg(past.error), NULL) AS mu,
              if(n_errors >= 2, greatest(stddev_samp(past.error), 0.1), NULL) AS sigma
       FROM highs AS here LEFT JOIN highs AS past
            ON here.station_id = past.station_id AND here.provider = past.provider
            AND past.target_day BETWEEN here.target_day - 31 AND here.target_day - 2
       GROUP BY here.station_id, here.provider, here.target_day, here.forecast""",
    highs=HIGH_FORECASTS,
)

ERROR_TAIL_CHECK = with_derived_tables(
    f"""SELECT provider, measure, count(*) AS n_errors, bias, sigma, avg(pow(z, 3)) AS skewness,
               avg(pow(z, 4)) - 3 AS excess_kurtosis,
               {repeat_template("avg((abs(z) > {})::INT) AS share_beyond_{}", (2, 3))},
               {repeat_template("list(error ORDER BY error)[({} * count(*) + 99) // 100] AS p{}",
                     ("01", 10, 50, 90, 99))}
        FROM standardized GROUP BY ALL""",
    standardized=f"""
        SELECT *, avg(error) OVER whole AS bias, stddev_pop(error) OVER whole AS sigma,
               if(sigma >= 1e-9, (error - bias) / sigma, NULL) AS z
        FROM ({ERRORS}) WINDOW whole AS (PARTITION BY provider, measure)""",
)

INTERVAL_COVERAGE = f"""
    SELECT provider, date_trunc('month', target_day)::DATE AS month_start,
           count(*) FILTER (tmax_p10 > tmax_p90) AS n_crossed, count(*) - n_crossed AS n_scored,
           count(*) FILTER (actual < tmax_p10 AND tmax_p10 <= tmax_p90) AS n_below,
           count(*) FILTER (tmax_p10 <= tmax_p90 AND tmax_p90 < actual) AS n_above,
           1 - (n_below + n_above) / nullif(n_scored, 0) AS coverage,
           avg(tmax_p90 - tmax_p10) FILTER (tmax_p10 <= tmax_p90) AS mean_width
    FROM ({LATEST_RUN_ASOF}) JOIN ({_HIGHS}) USING (station_id, target_day)
    WHERE tmax_p10 IS NOT NULL AND tmax_p90 IS NOT NULL GROUP BY provider, month_start"""

RECALIBRATE_INTERVALS = with_derived_tables(
    """SELECT station_id, provider, target_day, n_history, margin, tmax_p10 - margin AS low_f,
              tmax_p90 + margin AS high_f, actual, score <= margin AS covered
       FROM scored JOIN margins USING (provider, month_start)""",
    scored=f"""
        SELECT *, date_trunc('month', target_day)::DATE AS month_start,
               round(greatest(tmax_p10 - actual, actual - tmax_p90), 6) AS score
        FROM ({LATEST_RUN_ASOF}) LEFT JOIN ({_HIGHS}) USING (station_id, target_day)
        WHERE tmax_p10 <= tmax_p90""",
    margins="""
        SELECT here.provider, here.month_start, count(score) AS n_history,
               coalesce(list(score ORDER BY score)[(4 * count(score) + 4) // 5], 0) AS margin
        FROM (SELECT DISTINCT provider, month_start FROM scored) AS here LEFT JOIN scored AS past
             ON here.provider = past.provider AND past.target_day <= here.month_start - 2
        GROUP BY ALL""",
)
