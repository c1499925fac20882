"""DuckDB SQL for the queries on archive API requests, raw responses and CSV exports."""

from stationcast.plans.catalog_sql import (
    LOCAL_TIME,
    LOCAL_TIME_TEXT,
    READINGS,
    VARIABLE_LIST,
    repeat_template,
    with_derived_tables,
)
from stationcast.variables import MEASURES, VARIABLES

ARCHIVE_PENDING = """
    SELECT min(request_id) AS request_id, asked.station_id, start_date, end_date,
           count(DISTINCT request_id) AS n_requests, min(requested_at) AS first_requested_at,
           count(DISTINCT response_id) AS n_failed
    FROM archive_requests AS asked LEFT JOIN archive_responses USING (request_id)
    GROUP BY asked.station_id, latitude, longitude, start_date, end_date, hourly,
             temperature_unit, wind_speed_unit, precipitation_unit, tz
    HAVING count(*) FILTER (http_status = 200) = 0"""

BACKFILL_RANGES = with_derived_tables(
    """SELECT station_id, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days
       FROM uncovered GROUP BY station_id, run""",
    wanted="""
        SELECT station_id,
               unnest(generate_series(DATE '2000-01-01', DATE '2025-09-23', INTERVAL 1 DAY))::DATE AS day
        FROM stations""",
    answered="""
        SELECT * FROM archive_requests
        WHERE request_id IN (SELECT request_id FROM archive_responses WHERE http_status = 200)""",
    uncovered="""
        SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INT AS run
        FROM wanted ANTI JOIN answered
             ON wanted.station_id = answered.station_id AND day BETWEEN start_date AND end_date""",
)

_PARSED_RESPONSES = with_derived_tables(
    f"""SELECT *, CASE WHEN http_status != 200 THEN 'http_error'
                       WHEN body IS NULL THEN 'unreadable'
                       WHEN n_instants IS NULL THEN 'bad_axis'
                       WHEN {repeat_template("len({}) = n_instants", VARIABLES, " AND ")} THEN 'ok'
                       ELSE 'length_mismatch' END AS status
        FROM measured""",
    readable="""
        SELECT DISTINCT *, if(http_status = 200 AND json_valid(payload), payload, NULL) AS json_text
        FROM archive_responses""",
    objects="SELECT *, if(json_type(json_text) = 'OBJECT', json_text, NULL) AS body FROM readable",
    fields=f"""
        SELECT *, {repeat_template("(body ->> '{}')::DOUBLE AS {}", ["latitude", "longitude", "elevation"])},
               {repeat_template("(body ->> '{}')::BIGINT AS {}", ["utc_offset_s", "start_s", "end_s", "step_s"])},
               {repeat_template("(body -> '{}')::DOUBLE[] AS {}", VARIABLES)}
        FROM objects""",
    measured="""
        SELECT *, CASE WHEN step_s > 0 AND end_s - start_s IS NOT NULL
                       THEN greatest(0, ceil((end_s - start_s) / step_s))::BIGINT END AS n_instants
        FROM fields""",
)

ARCHIVE_SCAN = f"""
    SELECT response_id, station_id, status, latitude, longitude, elevation, utc_offset_s,
           to_timestamp(start_s) AS start_ts, to_timestamp(end_s) AS end_ts, step_s, n_instants
    FROM ({_PARSED_RESPONSES})"""

CHECK_LENGTHS = with_derived_tables(
    "SELECT * FROM lengths WHERE expected_length >= 0 AND actual_length IS DISTINCT FROM expected_length",
    parsed=_PARSED_RESPONSES,
    lengths=repeat_template(
        """SELECT response_id, '{}' AS variable, station_id, n_instants AS expected_length,
                  len({}) AS actual_length FROM parsed""",
        VARIABLES,
        " UNION ALL ",
    ),
)

TIME_AXIS = f"""
    SELECT response_id, station_id, to_timestamp(start_s + step_s * unnest(range(n_instants))) AS ts
    FROM ({_PARSED_RESPONSES})"""

ARRAYS_TO_ROWS = f"""
    SELECT station_id, to_timestamp(start_s + step_s * unnest(range(n_instants))) AS ts,
           {repeat_template("unnest({}) AS {}", MEASURES)}, unnest(weather_code)::SMALLINT AS weather_code,
           response_id, landed_at
    FROM ({_PARSED_RESPONSES}) WHERE status = 'ok'"""

ARCHIVE_READINGS = with_derived_tables(
    f"""SELECT * FROM filled WHERE {repeat_template("{} IS NOT NULL", VARIABLES, " AND ")}
        QUALIFY row_number() OVER (
            PARTITION BY station_id, ts ORDER BY landed_at DESC, response_id DESC) = 1""",
    filled=f"SELECT * REPLACE (coalesce(precipitation, 0) AS precipitation) FROM ({ARRAYS_TO_ROWS})",
)

INGEST_ARCHIVE = f"""
    SELECT station_id, ts, {LOCAL_TIME_TEXT} AS local_time, {VARIABLE_LIST}, response_id, landed_at
    FROM ({ARCHIVE_READINGS}) LEFT JOIN stations USING (station_id)"""

UPSERT_ARCHIVE = with_derived_tables(
    f"""SELECT station_id, ts, {VARIABLE_LIST}, version_at,
               CASE WHEN NOT incoming THEN 'kept'
                    WHEN count(*) OVER (PARTITION BY station_id, ts) = 2 THEN 'updated'
                    ELSE 'inserted' END AS change
        FROM rivals
        QUALIFY row_number() OVER (
            PARTITION BY station_id, ts ORDER BY version_at DESC, incoming DESC) = 1""",
    rivals=f"""
        SELECT station_id, ts, {VARIABLE_LIST}, loaded_at AS version_at, false AS incoming FROM ({READINGS})
        UNION ALL SELECT station_id, ts, {VARIABLE_LIST}, landed_at, true FROM ({ARCHIVE_READINGS})""",
)

CLEAN_OBSERVATIONS = (
    f"SELECT station_id, ts, local_day, {VARIABLE_LIST}, loaded_at FROM ({READINGS})"
)

STORE_BY_YEAR = CLEAN_OBSERVATIONS

FLAT_CSV_COPY = f"SELECT station_id, ts, {VARIABLE_LIST} FROM ({READINGS})"

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\d\d\d\d-\d\d-\d\d[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(Z|[+-]{_HOUR_MINUTE_PATTERN})?"

CSV_LINES = with_derived_tables(
    f"""SELECT file_id, line_no, station_id, header, time_text,
               if(regexp_full_match(time_text, '{_TIMESTAMP_PATTERN}'),
                  try_cast(time_text || if(len(time_text) = 19, 'Z', '') AS TIMESTAMPTZ), NULL) AS ts,
               {repeat_template("if(isfinite({}), {}, NULL) AS {}", MEASURES)},
               if(weather_code = floor(weather_code), try_cast(weather_code AS SMALLINT), NULL)
                   AS weather_code
        FROM numbers""",
    files=r"""
        SELECT *, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line != ''] AS lines
        FROM csv_files""",
    data_lines="""
        SELECT file_id, station_id, split(lines[1], ',') AS header,
               unnest(range(1, len(lines))) AS line_no, split(unnest(lines[2:]), ',') AS fields
        FROM files""",
    texts=f"""
        SELECT file_id, line_no, station_id, header,
               coalesce(list_position(header, 'date'), list_position(header, 'time'), 1) AS time_column,
               trim(fields[time_column], ' ') AS time_text,
               {repeat_template("trim(fields[list_position(header, '{}')], ' ') AS {}", VARIABLES)}
        FROM data_lines""",
    numbers=f"""
        SELECT * REPLACE (
            {repeat_template(f"if(regexp_full_match({{}}, '{_NUMBER_PATTERN}'), try_cast({{}} AS DOUBLE), NULL) AS {{}}",
                VARIABLES)})
        FROM texts""",
)

CSV_SCAN = f"""
    SELECT file_id, line_no, station_id, ts, {VARIABLE_LIST} FROM ({CSV_LINES})
    QUALIFY bool_and(ts IS NOT NULL) OVER (PARTITION BY file_id)"""

IMPORT_HISTORY = with_derived_tables(
    f"""SELECT station_id, ts, ({LOCAL_TIME})::DATE AS local_day, {VARIABLE_LIST}, file_id,
               count(*) OVER instant AS n_candidates,
               max(temperature_2m) OVER instant - min(temperature_2m) OVER instant AS temperature_spread
        FROM candidates LEFT JOIN stations USING (station_id)
        WINDOW instant AS (PARTITION BY station_id, ts)
        QUALIFY row_number() OVER (instant ORDER BY n_named DESC NULLS FIRST, file_id DESC, line_no DESC) = 1""",
    sound_lines=f"""
        SELECT * REPLACE (if('precipitation' IN header, coalesce(precipitation, 0), NULL) AS precipitation),
               len(list_intersect(header, {list(VARIABLES)})) AS n_named
        FROM ({CSV_LINES}) QUALIFY bool_and(ts IS NOT NULL) OVER (PARTITION BY file_id)""",
    candidates=f"""
        FROM sound_lines WHERE n_named > 0 AND n_named = list_count([{VARIABLE_LIST}])
        UNION ALL BY NAME SELECT station_id, ts, {VARIABLE_LIST} FROM ({READINGS})""",
)

CSV_QUARANTINE = f"""
    SELECT file_id, station_id, min(line_no) AS line_no, first(time_text ORDER BY line_no) AS bad_time,
           count(*) AS n_bad_lines
    FROM ({CSV_LINES}) WHERE ts IS NULL GROUP BY ALL"""

CSV_EXPORT = f"""
    SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS line_no,
           {LOCAL_TIME_TEXT} AS date_text, {VARIABLE_LIST}
    FROM ({READINGS}) LEFT JOIN stations USING (station_id)"""

DATA_FINGERPRINT = """
    SELECT file_id, file_name, strlen(file_text) AS n_bytes, md5(file_text) AS data_md5,
           min(file_id) OVER same AS first_file_id, count(*) OVER same AS n_copies
    FROM csv_files WINDOW same AS (PARTITION BY md5(file_text))"""
