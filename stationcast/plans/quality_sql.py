"""DuckDB SQL for the data quality queries on the observation feed."""

from stationcast.plans.catalog_sql import (
    DAILY_SUMMARIES,
    LATEST_VERSIONS,
    LOCAL_TIME,
    READINGS,
    repeat_template,
    with_derived_tables,
)
from stationcast.variables import MEASURES, VARIABLES

NULL_PROFILE = with_derived_tables(
    """SELECT station_id, variable, count(*) AS n_readings, count(*) - count(value) AS n_null,
              count(*) FILTER (NOT isfinite(value)) AS n_non_finite,
              (n_null + n_non_finite) / n_readings AS missing_share
       FROM cells GROUP BY station_id, variable""",
    versions=LATEST_VERSIONS,
    cells=repeat_template(
        "SELECT station_id, '{}' AS variable, {}::DOUBLE AS value FROM versions",
        VARIABLES,
        " UNION ALL ",
    ),
)

STATION_HEALTH = with_derived_tables(
    f"""SELECT station_id, tz IS NOT NULL AS listed,
               {repeat_template("coalesce({}, 0)::BIGINT AS {}", ["n_rows", "n_versions", "n_instants", "n_late"])},
               {repeat_template("coalesce({}, 0) AS {}", ["n_readings", "n_implausible"])}, last_ts,
               coalesce(epoch(max(last_ts) OVER ()) - epoch(last_ts) > 48 * 3600, true) AS stale
        FROM raw LEFT JOIN cleaned USING (station_id) FULL JOIN stations USING (station_id)""",
    instants="""
        SELECT station_id, ts, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions,
               min(loaded_at) > ts + INTERVAL 1 HOUR AS late
        FROM observations GROUP BY station_id, ts""",
    raw="""
        SELECT station_id, sum(n_rows) AS n_rows, sum(n_versions) AS n_versions, count(*) AS n_instants,
               count(*) FILTER (late) AS n_late
        FROM instants GROUP BY ALL""",
    cleaned=f"""
        SELECT station_id, count(*) AS n_readings, max(ts) AS last_ts,
               count(*) FILTER (relative_humidity_2m < 0 OR relative_humidity_2m > 100 OR precipitation < 0
                                OR wind_speed_10m < 0 OR dew_point_2m > temperature_2m) AS n_implausible
        FROM ({READINGS}) GROUP BY ALL""",
)

OBSERVATION_GAPS = with_derived_tables(
    """SELECT *, ceil(gap_s / step_s)::BIGINT - 1 AS n_missing
       FROM pairs JOIN steps USING (station_id) WHERE gap_s > step_s""",
    pairs=f"""
        SELECT station_id, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_start, ts AS gap_end,
               (epoch(ts) - epoch(gap_start))::BIGINT AS gap_s
        FROM ({READINGS}) QUALIFY gap_start IS NOT NULL""",
    steps="""
        SELECT station_id, gap_s AS step_s FROM pairs GROUP BY station_id, gap_s
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, gap_s) = 1""",
)

FEATURE_DRIFT = with_derived_tables(
    """SELECT station_id, measure, count(*) FILTER (NOT recent) AS n_earlier,
              count(*) FILTER (recent) AS n_recent,
              avg(value) FILTER (NOT recent) AS mean_earlier, avg(value) FILTER (recent) AS mean_recent,
              max(abs(difference)) AS ks_distance
       FROM compared GROUP BY ALL HAVING n_earlier > 0""",
    marked=f"""
        SELECT *, epoch(max(ts) OVER (PARTITION BY station_id)) - epoch(ts) < 720 * 3600 AS recent
        FROM ({READINGS})""",
    cells=repeat_template(
        "SELECT station_id, recent, '{}' AS measure, {} AS value FROM marked",
        MEASURES,
        " UNION ALL ",
    ),
    compared="""
        SELECT *, sum(recent::INT) OVER below / sum(recent::INT) OVER whole
                  - sum(1 - recent::INT) OVER below / sum(1 - recent::INT) OVER whole AS difference
        FROM cells
        WINDOW whole AS (PARTITION BY station_id, measure),
               below AS (PARTITION BY station_id, measure ORDER BY value)""",
)

PEER_CHECK = with_derived_tables(
    """SELECT *, round(abs(change_f - peer_change_f), 6) > 15 AS suspect FROM compared""",
    observed=DAILY_SUMMARIES,
    changes="""
        SELECT today.station_id, today.local_day, hub_id, today.tavg_f - before.tavg_f AS change_f
        FROM observed AS today JOIN stations USING (station_id) JOIN observed AS before
             ON today.station_id = before.station_id AND today.local_day = before.local_day + 1""",
    compared="""
        SELECT here.*, count(*) AS n_peers, avg(peer.change_f) AS peer_change_f
        FROM changes AS here JOIN changes AS peer USING (hub_id, local_day)
        WHERE here.station_id != peer.station_id GROUP BY ALL""",
)

DAILY_AS_KNOWN = with_derived_tables(
    f"""SELECT station_id, local_day, coalesce(n_known, 0) AS n_known, tmax_known, tmin_known, tavg_known,
               coalesce(n_readings, 0) AS n_final, tmax_f AS tmax_final, tmin_f AS tmin_final,
               tavg_f AS tavg_final
        FROM known FULL JOIN ({DAILY_SUMMARIES}) USING (station_id, local_day)""",
    in_time=f"""
        SELECT *, {LOCAL_TIME}::DATE AS local_day FROM observations LEFT JOIN stations USING (station_id)
        WHERE loaded_at <= timezone('UTC', local_day + INTERVAL 42 HOUR)
        QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY loaded_at DESC) = 1""",
    known=f"""
        SELECT station_id, local_day, count(*) AS n_known, max(temperature_2m) AS tmax_known,
               min(temperature_2m) AS tmin_known, avg(temperature_2m) AS tavg_known
        FROM in_time
        WHERE {repeat_template("isfinite({})", (name for name in VARIABLES if name != "precipitation"), " AND ")}
        GROUP BY ALL""",
)
