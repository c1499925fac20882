"""DuckDB SQL for the queries on range markets, trading books and energy prices."""

from stationcast.plans.catalog_sql import (
    DAILY_SUMMARIES,
    DECISION_TIME,
    PRIOR_YEARS_CONDITION,
    HUB_MEMBERS,
    RANGE_PROBABILITY,
    SEASON,
    repeat_template,
    with_derived_tables,
)
from stationcast.plans.climate_sql import DEGREE_DAYS
from stationcast.plans.forecasts_sql import (
    HIGH_FORECASTS,
    LATEST_RUN_ASOF,
    ROLLING_ERROR_MOMENTS,
)
from stationcast.plans.quality_sql import DAILY_AS_KNOWN

_IN_RANGE = "coalesce({0} >= low_f, true) AND coalesce({0} <= high_f, true)"

VALID_QUOTES = """
    SELECT DISTINCT *, floor(epoch(quoted_at) / 600)::BIGINT AS slot FROM market_quotes
    WHERE yes_bid BETWEEN 0 AND yes_ask AND yes_ask <= 100"""

TRADABLE_QUOTES = f"""
    SELECT * FROM ({VALID_QUOTES}) JOIN range_markets USING (market_id)
    WHERE quoted_at >= {DECISION_TIME} AND quoted_at < closes_at"""

MARKET_SETTLEMENT = f"""
    SELECT market_id, range_markets.station_id, target_day, coalesce(n_readings, 0) AS n_readings,
           floor(tmax_f + 0.5)::BIGINT AS settled_high,
           CASE WHEN tmax_f IS NULL THEN 'open' WHEN {_IN_RANGE.format("settled_high")} THEN 'yes'
                ELSE 'no' END AS outcome
    FROM range_markets LEFT JOIN ({DAILY_SUMMARIES}) AS observed
         ON range_markets.station_id = observed.station_id AND target_day = local_day"""

RANGE_PROBABILITIES = f"""
    SELECT market_id, provider, mu, sigma, {RANGE_PROBABILITY} AS probability
    FROM range_markets JOIN ({ROLLING_ERROR_MOMENTS}) USING (station_id, target_day) WHERE mu IS NOT NULL"""

EMPIRICAL_RANGE_PROBABILITIES = with_derived_tables(
    f"""SELECT market_id, here.provider, count(*) AS n_errors,
               count(*) FILTER ({_IN_RANGE.format("floor(here.forecast - past.error + 0.5 + 1e-9)")})
                   AS n_inside,
               n_inside / n_errors AS probability
        FROM range_markets JOIN highs AS here USING (station_id, target_day)
             JOIN highs AS past ON here.station_id = past.station_id AND here.provider = past.provider
                  AND past.target_day BETWEEN here.target_day - 366 AND here.target_day - 2
        WHERE past.error IS NOT NULL GROUP BY market_id, here.provider""",
    highs=HIGH_FORECASTS,
)

_QUOTE_SLOTS = f"""
    SELECT market_id, to_timestamp(600 * (slot + 1)) AS slot_end, ladder_id, count(*) AS n_quotes,
           {repeat_template("last({} ORDER BY quoted_at, quote_id) AS {}", ("yes_bid", "yes_ask"))},
           last(yes_bid + yes_ask ORDER BY quoted_at, quote_id) / 200 AS implied
    FROM ({VALID_QUOTES}) JOIN range_markets USING (market_id) WHERE quoted_at < closes_at GROUP BY ALL"""

IMPLIED_PROBABILITIES = with_derived_tables(
    """SELECT * EXCLUDE (member, standing), count(*) AS n_priced, sum(standing) AS ladder_sum,
              max(implied) / nullif(sum(standing), 0) AS normalized
       FROM members GROUP BY ALL""",
    slots=_QUOTE_SLOTS,
    members="""
        SELECT here.*, other.market_id AS member, arg_max(other.implied, other.slot_end) AS standing
        FROM slots AS here JOIN slots AS other
             ON here.ladder_id = other.ladder_id AND other.slot_end <= here.slot_end
        GROUP BY ALL""",
)

FAIR_VALUES = f"""
    SELECT market_id, avg(probability) AS fair, avg(sigma) AS sigma FROM ({RANGE_PROBABILITIES})
    GROUP BY ALL"""

SIGNAL = """
    yes_bid, yes_ask, fair, sigma, greatest(fair - yes_ask / 100, yes_bid / 100 - fair) - 0.015 AS edge,
    CASE WHEN edge <= 0.05 THEN 'none' WHEN fair > yes_ask / 100 THEN 'yes' ELSE 'no' END AS side,
    if(edge > 0.05, least(100, 1000 * edge / sigma), 0) AS size"""

PROBABILITY_EDGE = f"""
    SELECT market_id, slot_end, {SIGNAL}
    FROM ({_QUOTE_SLOTS}) JOIN ({FAIR_VALUES}) USING (market_id) JOIN range_markets USING (market_id)
    WHERE slot_end >= {DECISION_TIME}"""

PROBABILITY_CALIBRATION = with_derived_tables(
    f"""SELECT provider, bin, count(*) AS n_markets, avg(won) AS yes_rate, avg(market) AS market_mean,
               avg(probability) AS model_mean, avg(pow(market - won, 2)) AS market_brier,
               avg(pow(probability - won, 2)) AS model_brier
        FROM ({RANGE_PROBABILITIES}) JOIN entries USING (market_id) JOIN results USING (market_id)
        GROUP BY ALL""",
    entries=f"""
        SELECT market_id, (yes_bid + yes_ask) / 200 AS market, least((yes_bid + yes_ask) // 20, 9) AS bin
        FROM ({TRADABLE_QUOTES})
        QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY quoted_at, quote_id) = 1""",
    results=f"""
        SELECT market_id, (outcome = 'yes')::INT AS won FROM ({MARKET_SETTLEMENT}) WHERE outcome != 'open'""",
)

_VALID_FILLS = """
    SELECT * FROM (SELECT DISTINCT * REPLACE (lower(trim(side, ' ')) AS side) FROM trade_fills)
    WHERE side IN ('yes', 'no') AND quantity > 0 AND price_cents BETWEEN 0 AND 100"""

FILL_SLIPPAGE = f"""
    SELECT fill_id, book_id, fills.market_id, filled_at, quoted_at,
           if(side = 'yes', yes_bid + yes_ask, 200 - yes_bid - yes_ask) / 2 AS mid_cents,
           price_cents + coalesce(fee_cents, 0) / quantity - mid_cents AS slippage_cents
    FROM ({_VALID_FILLS}) AS fills LEFT JOIN ({VALID_QUOTES}) AS quotes
         ON fills.market_id = quotes.market_id AND quoted_at <= filled_at
    QUALIFY row_number() OVER (PARTITION BY fill_id ORDER BY quoted_at DESC, quote_id DESC) = 1"""

POSITION_LIMITS = with_derived_tables(
    """SELECT book_id, market_id, count(*) AS n_fills,
              last(held ORDER BY filled_at, fill_id) AS final_position, max(abs(held)) AS peak_size,
              min(filled_at) FILTER (abs(held) > 100) AS first_breach_at
       FROM running GROUP BY ALL""",
    running=f"""
        SELECT *, (sum(if(side = 'yes', quantity, -quantity)) OVER so_far)::BIGINT AS held
        FROM ({_VALID_FILLS})
        WINDOW so_far AS (PARTITION BY book_id, market_id ORDER BY filled_at, fill_id)""",
)

SETTLED_PNL = with_derived_tables(
    f"""SELECT book_id, market_id, target_day, coalesce(outcome, 'unlisted') AS outcome,
               yes_quantity, no_quantity, cost_cents, fee_cents,
               100 * CASE outcome WHEN 'yes' THEN yes_quantity WHEN 'no' THEN no_quantity END
                   - cost_cents - fee_cents AS pnl_cents
        FROM positions LEFT JOIN ({MARKET_SETTLEMENT}) USING (market_id)""",
    positions=f"""
        SELECT book_id, market_id,
               {repeat_template("sum(if(side = '{}', quantity, 0))::BIGINT AS {}_quantity", ("yes", "no"))},
               sum(quantity::BIGINT * price_cents)::BIGINT AS cost_cents,
               coalesce(sum(fee_cents), 0)::BIGINT AS fee_cents
        FROM ({_VALID_FILLS}) GROUP BY ALL""",
)

_DAILY_BOOK_PNL = f"""
    SELECT book_id, target_day, sum(pnl_cents)::BIGINT AS pnl_cents, sum(cost_cents)::BIGINT AS cost_cents,
           count(*) AS n_positions, count(*) FILTER (pnl_cents > 0) AS n_wins
    FROM ({SETTLED_PNL}) WHERE pnl_cents IS NOT NULL GROUP BY ALL"""

PERFORMANCE_REPORT = with_derived_tables(
    f"""SELECT book_id, count(*) AS n_days, sum(profit)::BIGINT AS pnl_cents,
               if(sum(profit) > -1e7, pow(1 + sum(profit) / 1e7, 365 / count(*)) - 1, NULL) AS cagr,
               sqrt(365) * avg(profit) / nullif(stddev_samp(profit), 0) AS sharpe,
               sum(n_wins) / sum(n_positions) AS hit_rate, sum(cost_cents) / 1e7 AS turnover,
               max(1 - equity / peak) AS max_drawdown,
               [{repeat_template("sum(if(season = '{}', cost_cents, 0))",
                   ("winter", "spring", "summer", "autumn"))}]::BIGINT[]
                   AS season_cost_cents
        FROM peaks GROUP BY book_id""",
    book_days=_DAILY_BOOK_PNL,
    calendar="""
        SELECT book_id,
               unnest(generate_series(
                   min(book_days.target_day), max(book_days.target_day), INTERVAL 1 DAY))::DATE
                   AS target_day
        FROM book_days GROUP BY book_id""",
    curve=f"""
        SELECT *, coalesce(pnl_cents, 0) AS profit, {repeat_template(SEASON, ["target_day"])} AS season,
               1e7 + sum(profit) OVER (PARTITION BY book_id ORDER BY target_day) AS equity
        FROM calendar LEFT JOIN book_days USING (book_id, target_day)""",
    peaks="""
        SELECT *, greatest(1e7, max(equity) OVER (PARTITION BY book_id ORDER BY target_day)) AS peak
        FROM curve""",
)

RISK_GUARDRAILS = with_derived_tables(
    """SELECT book_id, target_day, pnl_cents, cost_cents, coalesce(len(history), 0) AS n_history,
              -list_sort(history)[(len(history) + 19) // 20] AS var_cents,
              -pnl_cents > var_cents AS var_breach,
              (greatest(0, max(total) OVER (PARTITION BY book_id ORDER BY target_day)) - total)::BIGINT
                  AS drawdown_cents,
              drawdown_cents > 10000 AS stop_loss
       FROM running""",
    running=f"""
        SELECT *, sum(pnl_cents) OVER by_day AS total,
               list(pnl_cents) OVER (by_day ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS history
        FROM ({_DAILY_BOOK_PNL}) WINDOW by_day AS (PARTITION BY book_id ORDER BY target_day)""",
)

REGIONAL_SURPRISE = with_derived_tables(
    f"""SELECT hub_id, provider, target_day, count(*) AS n_stations,
               sum((greatest(65 - tavg_f, 0) - hdd_normal) * load_weight) / sum(load_weight) AS hdd_surprise,
               sum((greatest(tavg_f - 65, 0) - cdd_normal) * load_weight) / sum(load_weight) AS cdd_surprise,
               sum(width * load_weight) FILTER (width >= 0) / sum(load_weight) FILTER (width >= 0)
                   AS interval_width
        FROM compared JOIN ({HUB_MEMBERS}) USING (station_id) GROUP BY ALL""",
    compared=f"""
        SELECT here.station_id, provider, target_day, here.tavg_f, tmax_p90 - tmax_p10 AS width,
               avg(hdd) AS hdd_normal, avg(cdd) AS cdd_normal
        FROM ({LATEST_RUN_ASOF}) AS here JOIN ({DEGREE_DAYS}) AS earlier
             ON {PRIOR_YEARS_CONDITION.format("target_day")}
        WHERE here.tavg_f IS NOT NULL GROUP BY ALL""",
)

MARKET_FEATURES = with_derived_tables(
    f"""SELECT hub_id, trade_day, hdd_surprise, cdd_surprise, interval_width,
               lag(change) OVER by_day AS return_lag1, lag(change, 2) OVER by_day AS return_lag2,
               if(count(change) OVER week = 7, stddev_samp(change) OVER week, NULL) AS volatility,
               isodow(trade_day) - 1 AS dow, {repeat_template(SEASON, ["trade_day"])} AS season,
               storage_report IS TRUE AS storage_report, lead(change) OVER by_day AS label
        FROM changes LEFT JOIN outlook USING (hub_id, trade_day)
        WINDOW by_day AS (PARTITION BY hub_id ORDER BY trade_day),
               week AS (PARTITION BY hub_id ORDER BY trade_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)""",
    published="""
        SELECT * FROM hub_prices
        QUALIFY row_number() OVER (PARTITION BY hub_id, trade_day ORDER BY published_at DESC) = 1""",
    changes="""
        SELECT *, close_price / lag(close_price) OVER (PARTITION BY hub_id ORDER BY trade_day) - 1 AS change
        FROM published WHERE isfinite(close_price) AND close_price > 0""",
    outlook=f"""
        SELECT hub_id, target_day - 1 AS trade_day,
               {repeat_template("avg({}) AS {}", ("hdd_surprise", "cdd_surprise", "interval_width"))}
        FROM ({REGIONAL_SURPRISE}) GROUP BY ALL""",
)

EDGE_BACKTEST = with_derived_tables(
    f"""SELECT market_id, target_day, n_slots, traded, final_position, outcome,
               if(outcome != 'open' OR final_position = 0,
                  cash - 1.5 * traded + if(outcome = 'yes', 100 * final_position, 0), NULL) AS pnl_cents
        FROM totals JOIN ({MARKET_SETTLEMENT}) USING (market_id)""",
    positions=f"SELECT *, if(side = 'no', -size, size) AS held FROM ({PROBABILITY_EDGE})",
    orders="SELECT *, held - lag(held, 1, 0) OVER (PARTITION BY market_id ORDER BY slot_end) AS step FROM positions",
    totals="""
        SELECT market_id, count(*) AS n_slots, sum(abs(step)) AS traded, arg_max(held, slot_end) AS final_position,
               sum(greatest(-step, 0) * yes_bid - greatest(step, 0) * yes_ask) AS cash
        FROM orders GROUP BY market_id""",
)

ORDER_AUDIT_TRAIL = with_derived_tables(
    f"""SELECT fill_id, book_id, fills.market_id, filled_at, fills.side, quantity, price_cents,
               slot_end AS signal_at, fair, signals.side AS signal_side, providers, forecasts, newest_run_at,
               CASE WHEN fill_id NOT IN (SELECT fill_id FROM ({_VALID_FILLS})) THEN 'invalid'
                    WHEN fills.market_id NOT IN (SELECT market_id FROM range_markets) THEN 'unlisted'
                    WHEN slot_end IS NULL THEN 'no_signal'
                    WHEN signals.side = 'none' THEN 'no_edge'
                    WHEN signals.side = lower(trim(fills.side)) THEN 'followed'
                    ELSE 'opposed' END AS verdict
        FROM fills ASOF LEFT JOIN signals ON fills.market_id = signals.market_id AND filled_at >= slot_end""",
    fills="SELECT DISTINCT * FROM trade_fills",
    sources=f"""
        SELECT market_id, list(provider ORDER BY provider) AS providers, list(tmax_f ORDER BY provider) AS forecasts,
               max(available_at) AS newest_run_at
        FROM ({RANGE_PROBABILITIES}) JOIN range_markets USING (market_id)
        JOIN ({LATEST_RUN_ASOF}) USING (station_id, provider, target_day)
        GROUP BY market_id""",
    signals=f"FROM ({PROBABILITY_EDGE}) JOIN sources USING (market_id)",
)

TRADING_PAUSES = with_derived_tables(
    """SELECT *, list_filter(
                  [if(2 * n_reporting > n_stations, NULL, 'data_gap'),
                   if(trade_day - last_price_day <= 5, NULL, 'stale_prices'),
                   if(round(abs(bias), 6) > 3, 'drift', NULL),
                   if(coverage < 0.65, 'coverage', NULL)],
                  lambda reason: reason IS NOT NULL) AS pause_reasons
       FROM judged""",
    known=f"FROM ({DAILY_AS_KNOWN}) JOIN stations USING (station_id) WHERE tmax_known IS NOT NULL",
    pairs=f"""
        FROM known JOIN ({LATEST_RUN_ASOF}) AS runs
        ON known.station_id = runs.station_id AND local_day = target_day""",
    judged="""
        SELECT hub_id, trade_day,
               (SELECT count(*) FROM stations WHERE hub_id = here.hub_id) AS n_stations,
               (SELECT count(*) FROM known WHERE hub_id = here.hub_id AND local_day = trade_day - 1) AS n_reporting,
               (SELECT max(trade_day) FROM hub_prices
                WHERE hub_id = here.hub_id AND trade_day < here.trade_day AND isfinite(close_price)
                      AND close_price > 0 AND published_at <= here.trade_day + INTERVAL 18 HOUR) AS last_price_day,
               bias, coverage
        FROM (SELECT DISTINCT hub_id, trade_day FROM hub_prices) AS here,
             (SELECT avg(tmax_f - tmax_known) AS bias,
                     avg((tmax_known BETWEEN tmax_p10 AND tmax_p90)::INT) FILTER (tmax_p10 <= tmax_p90) AS coverage
              FROM pairs WHERE hub_id = here.hub_id AND trade_day - target_day BETWEEN 1 AND 30)""",
)
