"""DuckDB SQL for the queries that build feature tables."""

from stationcast.plans.catalog_sql import (
    DAILY_SUMMARIES,
    LATEST_VERSIONS,
    READINGS,
    repeat_template,
    with_derived_tables,
)
from stationcast.plans.climate_sql import DAILY_RESAMPLE
from stationcast.variables import MEASURES

_DAILY_VALUES = {
    "tavg": "tavg_f",
    "tmax": "tmax_f",
    "tmin": "tmin_f",
    "rh": "rh_mean",
    "wind": "wind_mean",
}
_DAILY_LAGS = ", ".join(
    f"lag({column}) OVER by_day AS {prefix}_lag1"
    for prefix, column in _DAILY_VALUES.items()
)

DAILY_WINDOWS = "by_day AS (PARTITION BY station_id ORDER BY local_day), " + repeat_template(
    "prior{} AS (PARTITION BY station_id ORDER BY local_day ROWS BETWEEN {} PRECEDING AND 1 PRECEDING)",
    (
        3,
        7,
    ),
)
PRIOR_MEANS = ", ".join(
    f"avg({column}) OVER prior{n_days} AS {prefix}_roll{n_days}"
    for prefix, column in _DAILY_VALUES.items()
    for n_days in (3, 7)
)
PRIOR_SUMS = repeat_template("sum(precip_sum) OVER prior{} AS rain_roll{}", (3, 7))

READING_WINDOWS = (
    "by_time AS (PARTITION BY station_id ORDER BY ts), "
    + repeat_template(
        "last{} AS (PARTITION BY station_id ORDER BY ts ROWS {} - 1 PRECEDING)",
        (7, 14, 30),
    )
)

LAST_TEN_YEARS = f"""
    SELECT * FROM ({DAILY_RESAMPLE})
    QUALIFY local_day >= max(local_day) OVER (PARTITION BY station_id) - INTERVAL 10 YEAR"""

DAILY_FEATURES = with_derived_tables(
    "SELECT * FROM candidates WHERE COLUMNS(*) IS NOT NULL",
    candidates=f"""
        SELECT * EXCLUDE (n_readings), {_DAILY_LAGS}, lag(precip_sum) OVER by_day AS precip_lag1,
               {PRIOR_MEANS}, {PRIOR_SUMS},
               isodow(local_day) - 1 AS dow, dayofyear(local_day) AS doy, month(local_day) AS month,
               lead(tmax_f) OVER by_day AS tmax_f_d1, lead(tmin_f) OVER by_day AS tmin_f_d1
        FROM ({LAST_TEN_YEARS}) WINDOW {DAILY_WINDOWS}""",
)

TRAINING_WINDOW_SPAN = with_derived_tables(
    """SELECT station_id, cutoff_day, first_day, last_day, last_day - first_day + 1 AS n_days,
              n_days - count(*) FILTER (local_day >= first_day) AS n_empty_days,
              sum(if(local_day >= first_day, observed.n_readings, 0))::BIGINT AS n_readings,
              sum(if(local_day < cutoff_day, observed.n_readings, 0))::BIGINT AS n_older
       FROM observed JOIN bounds USING (station_id) GROUP BY station_id, cutoff_day, first_day, last_day""",
    observed=DAILY_SUMMARIES,
    bounds="""
        SELECT station_id, max(local_day) AS last_day, (last_day - INTERVAL 10 YEAR)::DATE AS cutoff_day,
               greatest(cutoff_day, min(local_day)) AS first_day
        FROM observed GROUP BY station_id""",
)

_FULL_WINDOW_STATISTICS = """
    if(count(temperature_2m) OVER last{} = {}, avg(temperature_2m) OVER last{}, NULL) AS roll{},
    if(count(temperature_2m) OVER last{} = {}, stddev_samp(temperature_2m) OVER last{}, NULL) AS std{}"""

LAGS_ROLLS_WITH_NULLS = with_derived_tables(
    f"""SELECT station_id, ts, temperature_2m,
               {repeat_template("lag(temperature_2m, {}) OVER by_time AS lag{}", (1, 2, 3, 7))},
               {repeat_template(_FULL_WINDOW_STATISTICS, (7, 14, 30))},
               lead(temperature_2m) OVER by_time AS label, lag(weather_code) OVER by_time AS weather_code_lag1
        FROM series WINDOW {READING_WINDOWS}""",
    series=f"""
        SELECT * REPLACE (if(isfinite(temperature_2m), temperature_2m, NULL) AS temperature_2m)
        FROM ({LATEST_VERSIONS})""",
)

_WINDOW_FEATURE_EXPRESSIONS = {
    f"{measure}_{suffix}": expression
    for measure in MEASURES
    for suffix, expression in [
        *(
            (f"lag{offset}", f"lag({measure}, {offset}) OVER by_time")
            for offset in (1, 2, 3, 7)
        ),
        *(
            (
                f"{stat_name}{window_size}",
                f"{aggregate}({measure}) OVER last{window_size}",
            )
            for window_size in (7, 14, 30)
            for stat_name, aggregate in (("roll", "avg"), ("std", "stddev_samp"))
        ),
    ]
}

# The one-hot columns depend on the data, so this query returns the current and lagged weather codes unencoded.
UNENCODED_ROW_FEATURES = f"""
    SELECT station_id, ts, local_day, lead(temperature_2m) OVER by_time AS label,
           temperature_2m AS persistence, {repeat_template("{}", MEASURES[1:])}, dayofyear(local_day) AS doy,
           sin(2 * pi() * doy / 365.25) AS sin_doy, cos(2 * pi() * doy / 365.25) AS cos_doy,
           {", ".join(f"{expression} AS {name}" for name, expression in _WINDOW_FEATURE_EXPRESSIONS.items())},
           weather_code, lag(weather_code) OVER by_time AS weather_code_lag1
    FROM ({READINGS}) WINDOW {READING_WINDOWS} QUALIFY row_number() OVER by_time >= 30"""

_NUMERIC_FEATURE_NAMES = [
    *MEASURES[1:],
    "doy",
    "sin_doy",
    "cos_doy",
    *_WINDOW_FEATURE_EXPRESSIONS,
]

FEATURE_MANIFEST = with_derived_tables(
    "SELECT row_number() OVER (ORDER BY place, name) AS position, name, n_readings FROM entries",
    codes=f"""
        SELECT weather_code, lag(weather_code) OVER (PARTITION BY station_id ORDER BY ts) AS previous
        FROM ({READINGS})""",
    entries=f"""
        SELECT unnest(range(68)) AS place, unnest({_NUMERIC_FEATURE_NAMES}) AS name, NULL AS n_readings
        UNION ALL SELECT 68, 'weather_code_' || weather_code, count(*) FROM codes GROUP BY weather_code
        UNION ALL SELECT 69, 'weather_code_lag1_' || previous, count(*) FROM codes
                  WHERE previous IS NOT NULL GROUP BY previous
        UNION ALL SELECT 70, 'weather_code_lag1_nan', count(*) FROM codes WHERE previous IS NULL""",
)

ALIGN_FEATURES = with_derived_tables(
    """SELECT station_id, ts, weather_code,
              [(code = weather_code::TEXT)::INT FOR code IN codes] AS code_flags,
              NOT list_contains(codes, weather_code::TEXT) AS unseen
       FROM (SELECT *, (SELECT coalesce(list(code ORDER BY code), []) FROM levels) AS codes FROM readings)
       WHERE is_new""",
    readings=f"SELECT *, ts >= TIMESTAMPTZ '2025-01-01 00:00:00Z' AS is_new FROM ({READINGS})",
    levels="SELECT DISTINCT weather_code::TEXT AS code FROM readings WHERE NOT is_new",
)
