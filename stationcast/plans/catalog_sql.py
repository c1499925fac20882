"""DuckDB SQL for the derived tables shared across queries."""

from collections.abc import Iterable

from stationcast.variables import DEFAULT_ZONE, FORECAST_VALUES, MEASURES, VARIABLES


def with_derived_tables(body: str, **ctes: str) -> str:
    """Prefix a query with a ``WITH`` clause that defines each derived table as a materialized CTE."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\n{body}"


def repeat_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``{}`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("{}", str(name)) for name in names)


def normal_cdf(z: str) -> str:
    """Return SQL for the standard normal CDF, using the series expansion of the incomplete gamma function."""
    half_square = f"least(pow({z}, 2) / 2, 32)"
    terms = f"[exp(-{half_square} - lgamma(k + 1.5)) * pow({half_square}, k + 0.5) FOR k IN range(100)]"
    return f"(0.5 + sign({z}) * list_sum({terms}) / 2)"


VARIABLE_LIST = ", ".join(VARIABLES)
LOCAL_TIME = f"timezone(coalesce(tz, '{DEFAULT_ZONE}'), ts)"
DECISION_TIME = "timezone('UTC', target_day - INTERVAL 6 HOUR)"
SEASON = """
    CASE WHEN month({}) IN (12, 1, 2) THEN 'winter' WHEN month({}) <= 5 THEN 'spring'
         WHEN month({}) <= 8 THEN 'summer' ELSE 'autumn' END"""
ERROR_METRICS = (
    "avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"
)
FINITE_FORECASTS = repeat_template("if(isfinite({}), {}, NULL) AS {}", FORECAST_VALUES)

_OFFSET_MINUTES = f"date_diff('minute', timezone('UTC', ts), {LOCAL_TIME})"
LOCAL_TIME_TEXT = f"""
    strftime({LOCAL_TIME}, '%Y-%m-%d %H:%M:%S') || if({_OFFSET_MINUTES} < 0, '-', '+')
    || printf('%02d:%02d', abs({_OFFSET_MINUTES}) // 60, abs({_OFFSET_MINUTES}) % 60)"""

RANGE_PROBABILITY = f"""
    greatest(0, if(high_f IS NULL, 1, {normal_cdf("(high_f + 0.5 - mu) / sigma")})
              - if(low_f IS NULL, 0, {normal_cdf("(low_f - 0.5 - mu) / sigma")}))"""

LATEST_VERSIONS = """
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY loaded_at DESC) = 1"""

FILLED_VERSIONS = f"""
    SELECT * REPLACE (if(isfinite(precipitation), precipitation, 0) AS precipitation)
    FROM ({LATEST_VERSIONS})"""

READINGS = f"""
    SELECT filled.*, {LOCAL_TIME}::DATE AS local_day
    FROM ({FILLED_VERSIONS}) AS filled LEFT JOIN stations USING (station_id)
    WHERE {repeat_template("isfinite({})", MEASURES, " AND ")} AND weather_code IS NOT NULL"""

DAILY_SUMMARIES = f"""
    SELECT station_id, local_day, count(*) AS n_readings,
           avg(temperature_2m) AS tavg_f, max(temperature_2m) AS tmax_f, min(temperature_2m) AS tmin_f,
           avg(relative_humidity_2m) AS rh_mean, avg(dew_point_2m) AS dew_mean,
           avg(wind_speed_10m) AS wind_mean, sum(precipitation) AS precip_sum
    FROM ({READINGS}) GROUP BY ALL"""

HUB_MEMBERS = """
    SELECT station_id, hub_id, load_weight FROM stations
    WHERE hub_id IS NOT NULL AND load_weight > 0 AND isfinite(load_weight)"""

# Join condition matching `here` to `earlier` on the same station and calendar date in the previous 30 years.
PRIOR_YEARS_CONDITION = """
    earlier.station_id = here.station_id
    AND strftime(earlier.local_day, '%m-%d') = strftime(here.{0}, '%m-%d')
    AND year(here.{0}) - year(earlier.local_day) BETWEEN 1 AND 30"""
