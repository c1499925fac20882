"""DuckDB SQL for the expected output of each streaming query after all input has been processed."""

from stationcast.plans.catalog_sql import (
    DAILY_SUMMARIES,
    FINITE_FORECASTS,
    RANGE_PROBABILITY,
    READINGS,
    with_derived_tables,
)
from stationcast.plans.features_sql import UNENCODED_ROW_FEATURES
from stationcast.plans.forecasts_sql import HIGH_FORECASTS, LATEST_RUN
from stationcast.plans.ingest_sql import ARCHIVE_READINGS
from stationcast.plans.markets_sql import (
    FAIR_VALUES,
    SIGNAL,
    TRADABLE_QUOTES,
    VALID_QUOTES,
)

STREAM_INGEST_ARCHIVE = ARCHIVE_READINGS

STREAM_DAILY_RESAMPLE = DAILY_SUMMARIES

STREAM_ROW_FEATURES = f"""
    SELECT station_id, ts, COLUMNS('^temperature_2m_'), label
    FROM ({UNENCODED_ROW_FEATURES}) WHERE label IS NOT NULL"""

STREAM_TEMPERATURE_BANDS = with_derived_tables(
    f"SELECT *, {RANGE_PROBABILITY} AS probability FROM bands",
    covered=f"""
        SELECT *, to_timestamp(600 * (floor(epoch(ts) / 600) + unnest([1, 2, 3]))) AS window_end
        FROM ({READINGS})""",
    moments="""
        SELECT station_id, window_end, unnest([-2, -1, 0, 1, 2]) AS band, count(*) AS n_readings,
               avg(temperature_2m) AS mu, greatest(stddev_samp(temperature_2m), 0.1) AS sigma
        FROM covered GROUP BY station_id, window_end HAVING count(*) >= 2""",
    bands="""
        SELECT *, if(band = -2, NULL, floor(mu + 1e-9)::BIGINT + 2 * band) AS low_f,
               if(band = 2, NULL, floor(mu + 1e-9)::BIGINT + 2 * band + 1) AS high_f
        FROM moments""",
)

STREAM_LATEST_RUN = f"""
    SELECT station_id, provider, target_day, issued_at, available_at, {FINITE_FORECASTS},
           count(DISTINCT issued_at) OVER (PARTITION BY station_id, provider, target_day) AS n_runs
    FROM nwp_forecasts QUALIFY {LATEST_RUN}"""

STREAM_ERROR_MONITOR = f"""
    SELECT provider, target_day, count(*) AS n_stations, avg(error) AS bias, avg(abs(error)) AS mae,
           max(abs(error)) AS max_abs_error
    FROM ({HIGH_FORECASTS}) WHERE error IS NOT NULL GROUP BY ALL"""

STREAM_QUOTE_MOMENTS = with_derived_tables(
    """SELECT market_id, lookback_minutes, to_timestamp(600 * end_slot) AS window_end, count(*) AS n_quotes,
              avg(mid) AS mu, stddev_samp(mid) AS sigma,
              last(mid ORDER BY quoted_at, quote_id) - first(mid ORDER BY quoted_at, quote_id) AS drift
       FROM covered GROUP BY ALL""",
    covered=f"""
        SELECT *, (yes_bid + yes_ask) / 2 AS mid, unnest([10, 30, 30, 30]) AS lookback_minutes,
               slot + unnest([1, 1, 2, 3]) AS end_slot
        FROM ({VALID_QUOTES})""",
)

STREAM_EDGE_SIGNALS = f"""
    SELECT market_id, quote_id, quoted_at, {SIGNAL}
    FROM ({TRADABLE_QUOTES}) JOIN ({FAIR_VALUES}) USING (market_id)
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY quoted_at DESC, quote_id DESC) = 1"""
