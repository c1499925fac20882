"""DuckDB SQL for the daily weather and climate queries."""

from stationcast.plans.catalog_sql import (
    DAILY_SUMMARIES,
    PRIOR_YEARS_CONDITION,
    HUB_MEMBERS,
    with_derived_tables,
)

DAILY_RESAMPLE = with_derived_tables(
    """SELECT * REPLACE (coalesce(n_readings, 0) AS n_readings, coalesce(precip_sum, 0) AS precip_sum)
       FROM calendar LEFT JOIN observed USING (station_id, local_day)""",
    observed=DAILY_SUMMARIES,
    calendar="""
        SELECT station_id,
               unnest(generate_series(min(observed.local_day), max(observed.local_day), INTERVAL 1 DAY))::DATE
                   AS local_day
        FROM observed GROUP BY station_id""",
)

DEGREE_DAYS = f"""
    SELECT station_id, local_day, tavg_f, greatest(65 - tavg_f, 0) AS hdd, greatest(tavg_f - 65, 0) AS cdd,
           sum(hdd) OVER so_far AS hdd_mtd, sum(cdd) OVER so_far AS cdd_mtd
    FROM ({DAILY_SUMMARIES})
    WINDOW so_far AS (PARTITION BY station_id, year(local_day), month(local_day) ORDER BY local_day)"""

HUB_DEGREE_DAY_INDEX = with_derived_tables(
    """SELECT hub_id, date_trunc('month', local_day)::DATE AS month_start,
              count(DISTINCT local_day) AS n_days, count(DISTINCT station_id) AS n_stations,
              sum(hdd * part) AS hdd_index, sum(cdd * part) AS cdd_index
       FROM weighted GROUP BY ALL""",
    weighted=f"""
        SELECT *, load_weight / sum(load_weight) OVER (PARTITION BY hub_id, local_day) AS part
        FROM ({DEGREE_DAYS}) JOIN ({HUB_MEMBERS}) USING (station_id)""",
)

CLIMATE_NORMALS = with_derived_tables(
    """SELECT station_id, month(local_day) AS month, day(local_day) AS day_of_month, count(*) AS n_years,
              avg(tmax_f) AS tmax_normal, avg(tmin_f) AS tmin_normal, avg(tavg_f) AS tavg_normal,
              avg(greatest(65 - tavg_f, 0)) AS hdd_normal, avg(greatest(tavg_f - 65, 0)) AS cdd_normal,
              stddev_samp(tavg_f) AS tavg_std
       FROM recent GROUP BY ALL""",
    recent=f"""
        SELECT * FROM ({DAILY_SUMMARIES})
        QUALIFY year(local_day) >= year(max(local_day) OVER (PARTITION BY station_id)) - 29""",
)

TEMPERATURE_ANOMALIES = with_derived_tables(
    f"""SELECT here.station_id, here.local_day, here.tavg_f, count(earlier.tavg_f) AS n_years,
               avg(earlier.tavg_f) AS tavg_normal, here.tavg_f - tavg_normal AS anomaly
        FROM observed AS here LEFT JOIN observed AS earlier ON {PRIOR_YEARS_CONDITION.format("local_day")}
        GROUP BY here.station_id, here.local_day, here.tavg_f""",
    observed=DAILY_SUMMARIES,
)

HEAT_COLD_WAVES = with_derived_tables(
    """SELECT station_id, kind, min(local_day) AS first_day, max(local_day) AS last_day, count(*) AS n_days,
              threshold_f, if(kind = 'heat', max(tmax_f), min(tmin_f)) AS peak_f
       FROM runs GROUP BY station_id, kind, threshold_f, run HAVING count(*) >= 3""",
    observed=DAILY_SUMMARIES,
    limits="""
        SELECT station_id, list(tmax_f ORDER BY tmax_f DESC)[(count(*) + 9) // 10] AS hot,
               list(tmin_f ORDER BY tmin_f)[(count(*) + 9) // 10] AS cold
        FROM observed GROUP BY station_id""",
    extremes="""
        SELECT *, 'heat' AS kind, hot AS threshold_f FROM observed JOIN limits USING (station_id)
        WHERE tmax_f >= hot
        UNION ALL SELECT *, 'cold', cold FROM observed JOIN limits USING (station_id) WHERE tmin_f <= cold""",
    runs="""
        SELECT *, local_day - (row_number() OVER (PARTITION BY station_id, kind ORDER BY local_day))::INT
            AS run
        FROM extremes""",
)
