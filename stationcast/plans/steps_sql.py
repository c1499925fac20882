"""DuckDB SQL for the individual steps of the ingest and feature jobs."""

from stationcast.plans.catalog_sql import (
    FILLED_VERSIONS,
    LATEST_VERSIONS,
    LOCAL_TIME,
    READINGS,
    repeat_template,
)
from stationcast.plans.climate_sql import DAILY_RESAMPLE
from stationcast.plans.features_sql import (
    DAILY_FEATURES,
    DAILY_WINDOWS,
    LAST_TEN_YEARS,
    PRIOR_MEANS,
    PRIOR_SUMS,
    READING_WINDOWS,
)
from stationcast.plans.ingest_sql import CSV_LINES
from stationcast.variables import DEFAULT_ZONE, MEASURES, VARIABLES


def _per_reading_query(columns: str) -> str:
    return (
        f"SELECT station_id, ts, {columns} FROM ({READINGS}) WINDOW {READING_WINDOWS}"
    )


def _per_day_query(columns: str) -> str:
    return f"SELECT station_id, local_day, {columns} FROM ({DAILY_RESAMPLE}) WINDOW {DAILY_WINDOWS}"


def _per_measure_query(template: str, sizes: tuple[int, ...]) -> str:
    return _per_reading_query(
        ", ".join(
            template.format(m=measure, n=n) for measure in MEASURES for n in sizes
        )
    )


RESOLVE_TIME_COLUMN = r"""
    WITH headers AS (
        SELECT file_id, split(list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda l: l != '')[1], ',')
        FROM csv_files)
    SELECT file_id,
           coalesce(list_position(names, 'date'), list_position(names, 'time'), sign(len(names))) AS time_column,
           names[time_column] AS time_name
    FROM headers AS headers(file_id, names)"""
PARSE_TIMESTAMP = f"SELECT file_id, line_no, ts FROM ({CSV_LINES})"
COERCE_NUMERIC = (
    f"SELECT file_id, line_no, {repeat_template('{}', MEASURES)} FROM ({CSV_LINES})"
)
NARROW_CODE = f"SELECT file_id, line_no, weather_code FROM ({CSV_LINES})"

FILL_MISSING = FILLED_VERSIONS
DROP_INCOMPLETE = f"SELECT * FROM ({LATEST_VERSIONS}) WHERE {repeat_template('isfinite({})', VARIABLES, ' AND ')}"

TO_LOCAL_TIME = f"""
    SELECT station_id, ts, coalesce(tz, '{DEFAULT_ZONE}') AS tz, {LOCAL_TIME} AS local_time
    FROM ({READINGS}) LEFT JOIN stations USING (station_id)"""
LOCAL_DAY = _per_reading_query("local_day")
SEASONAL_ENCODING = _per_reading_query(
    """local_day, dayofyear(local_day) AS doy,
       sin(2 * pi() * doy / 365.25) AS sin_doy, cos(2 * pi() * doy / 365.25) AS cos_doy"""
)
DISTINCT_DAYS = f"SELECT local_day, count(*) AS n_rows FROM ({READINGS}) GROUP BY ALL"
ROWS_FOR_DAYS = (
    f"SELECT * FROM ({READINGS}) WHERE local_day IN (SELECT holiday_date FROM holidays)"
)

TIME_ORDER = _per_reading_query("row_number() OVER by_time AS position")
LATEST_ROW = f"""
    SELECT * EXCLUDE (local_day) FROM ({READINGS}) QUALIFY ts = max(ts) OVER (PARTITION BY station_id)"""
PREVIEW = (
    f"SELECT * EXCLUDE (local_day) FROM ({READINGS}) ORDER BY ts, station_id LIMIT 5"
)

LAGS = _per_measure_query("lag({m}, {n}) OVER by_time AS {m}_lag{n}", (1, 2, 3, 7))
CATEGORY_LAG = _per_reading_query(
    "weather_code, lag(weather_code) OVER by_time AS weather_code_lag1"
)
LEAD_LABEL = _per_reading_query(
    repeat_template("lead({}) OVER by_time AS {}_next", MEASURES)
)
ROLLING_MEAN = _per_measure_query(
    "if(count(*) OVER last{n} = {n}, avg({m}) OVER last{n}, NULL) AS {m}_roll{n}",
    (7, 14, 30),
)
ROLLING_STD = _per_measure_query(
    "if(count(*) OVER last{n} = {n}, stddev_samp({m}) OVER last{n}, NULL) AS {m}_std{n}",
    (7, 14, 30),
)

TRAILING_YEARS = LAST_TEN_YEARS
CALENDAR_FIELDS = _per_day_query(
    "isodow(local_day) - 1 AS dow, dayofyear(local_day) AS doy, month(local_day) AS month"
)
PRIOR_ROLLING_MEAN = _per_day_query(PRIOR_MEANS)
PRIOR_ROLLING_SUM = _per_day_query(PRIOR_SUMS)
SELECT_FEATURES = f"""
    SELECT station_id, local_day,
           list_value(*COLUMNS(* EXCLUDE (station_id, local_day, tmax_f_d1, tmin_f_d1))) AS features,
           tmax_f_d1, tmin_f_d1
    FROM ({DAILY_FEATURES})"""
