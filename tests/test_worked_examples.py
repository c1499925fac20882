"""Tests on small synthetic datasets with hand-calculated expected results."""

import json
import math
from datetime import date, timedelta
from random import Random

import pytest

from stationcast.jobs.range_trading import store_audit_trail, store_backtest
from stationcast.operators import backtests, books, execution, health, quotes, sequences
from stationcast.plans import climate, forecasts, ingest, markets, markets_sql
from stationcast.sources.tables import SCHEMAS, create_small_dataframe
from tests.support import assert_same_rows, make_observation, run_sql, utc, write_tables

JULY_2 = date(2024, 7, 2)
DECISION = utc("2024-07-01 18:00")
CLOSE = utc("2024-07-03")
OUTCOMES_SCHEMA = "market_id bigint, target_day date, outcome string"
PROFITS_SCHEMA = "book_id bigint, target_day date, pnl_cents bigint, cost_cents bigint"


def at(minutes):
    return DECISION + timedelta(minutes=minutes)


def table(spark, name, rows):
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def listed(spark, *market_ids):
    return table(
        spark,
        "range_markets",
        [
            (market_id, 1, 1, JULY_2, 70, 71, "", at(-600), CLOSE)
            for market_id in market_ids
        ],
    )


def fair_values(spark, *values):
    rows = [
        (market_id, JULY_2, CLOSE, value, 2.0)
        for market_id, value in enumerate(values, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "market_id bigint, target_day date, closes_at timestamp, fair double, sigma double",
    )


def assert_rows(df, columns, expected):
    """Select and sort by the space-separated columns, then assert the rows match (floats approximately)."""
    column_names = columns.split()
    actual = df.orderBy(*column_names).select(*column_names).toArrow().to_pylist()
    expected_approx = [
        [pytest.approx(value) if isinstance(value, float) else value for value in row]
        for row in expected
    ]
    assert [list(row.values()) for row in actual] == expected_approx


def test_settled_pnl(spark):
    fills = [(1, 1, 1, at(0), "yes", 10, 40, 7)] * 2 + [
        (2, 1, 1, at(1), " No ", 4, 55, None)
    ]
    fills += [
        (3, 1, 1, at(2), "maybe", 9, 9, 9),
        (4, 1, 2, at(3), "no", 1, 30, 1),
        (5, 1, 3, at(4), "no", 1, 30, 1),
    ]
    outcomes_df = create_small_dataframe(
        spark, [(1, JULY_2, "yes"), (2, JULY_2, "open")], OUTCOMES_SCHEMA
    )
    assert_rows(
        books.settled_pnl(table(spark, "trade_fills", fills), outcomes_df),
        "market_id outcome yes_quantity no_quantity cost_cents pnl_cents",
        [
            (1, "yes", 10, 4, 620, 1000 - 620 - 7),
            (2, "open", 0, 1, 30, None),
            (3, "unlisted", 0, 1, 30, None),
        ],
    )


def test_performance_report(spark):
    # Daily profits of 300, 0 and -150 have a mean of 50 and a sample variance of 52,500.
    rows = [
        (1, date(2023, 2, 27), 400, 1000),
        (1, date(2023, 2, 27), -100, 200),
        (1, date(2023, 3, 1), -150, 800),
    ]
    report_df = books.performance_report(
        create_small_dataframe(spark, [*rows, (1, JULY_2, None, 5)], PROFITS_SCHEMA),
        10_000,
    )
    assert_rows(
        report_df,
        "n_days pnl_cents cagr sharpe hit_rate turnover max_drawdown season_cost_cents",
        [
            (
                3,
                150,
                1.015 ** (365 / 3) - 1,
                50 * math.sqrt(365 / 52_500),
                1 / 3,
                0.2,
                150 / 10_300,
                [1200, 800, 0, 0],
            )
        ],
    )


def test_risk_guardrails(spark):
    rows = [
        (1, JULY_2 + timedelta(day_offset), profit, 1)
        for day_offset, profit in enumerate([5000, -4000, -4000, -6001, 4001])
    ]
    guardrails_df = books.risk_guardrails(
        create_small_dataframe(spark, rows, PROFITS_SCHEMA)
    )
    assert_rows(
        guardrails_df,
        "n_history var_cents var_breach drawdown_cents stop_loss",
        [
            (0, None, None, 0, False),
            (1, -5000, True, 4000, False),
            (2, 4000, False, 8000, False),
            (3, 4000, True, 14_001, True),
            (4, 6001, False, 10_000, False),
        ],
    )


def test_implied_probabilities(spark):
    rows = [
        (1, 1, at(0), 10, 20),
        *[(2, 1, at(9), 28, 32)] * 2,
        (3, 2, at(10), 85, 95),
        (4, 1, at(25), 5, 15),
    ]
    rows += [(5, 2, at(26), 60, 50), (6, 2, CLOSE, 1, 1)]
    assert_rows(
        quotes.implied_probabilities(
            table(spark, "market_quotes", rows), listed(spark, 1, 2)
        ),
        "slot_end market_id n_quotes implied n_priced ladder_sum normalized",
        [
            (at(10), 1, 2, 0.3, 1, 0.3, 1.0),
            (at(20), 2, 1, 0.9, 2, 1.2, 0.75),
            (at(30), 1, 1, 0.1, 2, 1.0, 0.1),
        ],
    )


@pytest.fixture
def signals(spark):
    rows = [
        (1, 1, at(-11), 1, 2),
        (2, 1, at(0), 48, 50),
        (3, 1, at(10), 58, 62),
        (4, 1, at(20), 90, 92),
    ]
    return quotes.slot_signals(
        table(spark, "market_quotes", rows), listed(spark, 1), fair_values(spark, 0.6)
    )


def test_probability_edge(signals):
    expected = [
        (at(10), 0.085, "yes", 42.5),
        (at(20), -0.035, "none", 0.0),
        (at(30), 0.285, "no", 100.0),
    ]
    assert_rows(signals, "slot_end edge side size", expected)


def test_edge_backtest(spark, signals, tmp_path):
    # Buy 42.5 at 50, sell them at 58, then sell 100 short at 90 in a market that settles at 100.
    expected_pnl = 42.5 * 8 - 100 * 10 - 1.5 * 185
    result_df = backtests.edge_backtest(
        signals, create_small_dataframe(spark, [(1, JULY_2, "yes")], OUTCOMES_SCHEMA)
    )
    stored_df = store_backtest(result_df, str(tmp_path))
    assert_rows(
        stored_df,
        "n_slots traded final_position pnl_cents",
        [(3, 185.0, -100.0, expected_pnl)],
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["hit_rate"], report["turnover"]) == (
        0,
        pytest.approx((42.5 * 108 + 9000) / 10_000_000),
    )


def test_audit_trail(spark, signals, tmp_path):
    trades = [
        (1, 9, "yes"),
        (1, 10, " YES"),
        (1, 25, "no"),
        (1, 999, "yes"),
        (2, 10, "no"),
        (2, 10, "?"),
    ]
    rows = [
        (fill_id, 1, market_id, at(minutes), side, 1, 50, 0)
        for fill_id, (market_id, minutes, side) in enumerate(trades)
    ]
    fills_df = table(spark, "trade_fills", rows * 2)
    forecast_runs_df = create_small_dataframe(
        spark,
        [(1, 1, "b", JULY_2, 71.0, at(-5)), (1, 1, "a", JULY_2, 70.0, at(-9))],
        "market_id bigint, station_id bigint, provider string, target_day date, tmax_f double, available_at timestamp",
    )
    audit_df = execution.audit_trail(
        fills_df,
        signals,
        forecast_runs_df,
        forecast_runs_df.drop("market_id"),
        listed(spark, 1),
    )
    store_audit_trail(audit_df.filter("fill_id < 2"), str(tmp_path))
    forecast_lineage = (["a", "b"], [70, 71], at(-5))
    null_fields = (None, None, None, None)
    assert_rows(
        store_audit_trail(audit_df, str(tmp_path)),
        "fill_id verdict signal_at providers forecasts newest_run_at",
        [
            (0, "no_signal", *null_fields),
            (1, "followed", at(10), *forecast_lineage),
            (2, "no_edge", at(20), *forecast_lineage),
            (3, "opposed", at(30), *forecast_lineage),
            (4, "unlisted", *null_fields),
            (5, "invalid", *null_fields),
        ],
    )


def test_market_making(spark):
    # Buy at 45, exit at 50 without opening a new position on the same quote, then sell at 55 and stay short.
    prices = [(44, 46), (43, 45), (40, 41), (56, 58), (55, 57), (51, 51)]
    rows = [
        (10 * market_id + i, market_id, at(i), *bid_ask)
        for market_id in (1, 2)
        for i, bid_ask in enumerate(prices)
    ]
    outcomes_df = create_small_dataframe(
        spark, [(1, JULY_2, "yes"), (2, JULY_2, "open")], OUTCOMES_SCHEMA
    )
    fair_values_df = fair_values(spark, 0.502, 0.498)
    assert_rows(
        backtests.market_making_backtest(
            table(spark, "market_quotes", rows * 2), fair_values_df, outcomes_df
        ),
        "market_id fair_cents n_quotes n_entries n_exits final_position pnl_cents",
        [(1, 50, 6, 2, 1, -1, 5 + 55 - 100 - 4.5), (2, 50, 6, 2, 1, -1, None)],
    )


def test_chunked_market_making_matches_sequential_replay(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SECTION_ROWS", 4)
    bids = Random(0).choices(range(40, 60), k=500)
    position = 0
    cash = 0
    for bid in bids:
        if position == 0 and (bid + 2 <= 45 or bid >= 55):
            position, cash = (
                (-1, cash + 55 - 1.5) if bid >= 55 else (1, cash - 45 - 1.5)
            )
        elif (position == 1 and bid >= 50) or (position == -1 and bid + 2 <= 50):
            position, cash = 0, cash + 50 * position - 1.5
    quotes_df = table(
        spark,
        "market_quotes",
        [(quote_id, 1, at(0), bid, bid + 2) for quote_id, bid in enumerate(bids)],
    )
    outcomes_df = create_small_dataframe(spark, [(1, JULY_2, "no")], OUTCOMES_SCHEMA)
    result_df = backtests.market_making_backtest(
        quotes_df, fair_values(spark, 0.5), outcomes_df
    )
    assert_rows(result_df, "final_position pnl_cents", [(position, cash)])


def test_market_making_includes_markets_with_tradable_quotes(spark, awkward_dir):
    expected_sql = f"""
        SELECT market_id, count(DISTINCT quote_id) AS n_quotes
        FROM ({markets_sql.TRADABLE_QUOTES}) JOIN ({markets_sql.FAIR_VALUES}) USING (market_id) GROUP BY ALL"""
    result_df = markets.market_making_backtest(spark, awkward_dir).select(
        "market_id", "n_quotes"
    )
    assert_same_rows(result_df.toArrow(), run_sql(awkward_dir, expected_sql))


def test_fill_slippage(spark):
    quotes_df = table(
        spark,
        "market_quotes",
        [(1, 1, at(0), 10, 20), (2, 1, at(0), 40, 44), (3, 1, at(500), 60, 70)],
    )
    fills = [(1, 1, 1, at(-1), "yes", 1, 50, 0), (2, 1, 1, at(0), "yes", 10, 44, 5)]
    fills += [(3, 1, 1, at(499), "no", 2, 57, None)]
    assert_rows(
        execution.fill_slippage(table(spark, "trade_fills", fills), quotes_df),
        "fill_id mid_cents slippage_cents",
        [(1, None, None), (2, 42.0, 2.5), (3, 58.0, -1.0)],
    )


def test_position_limits(spark):
    trades = [("yes", 100), ("no", 30), ("yes", 31), ("no", 250), ("yes", 140)]
    fills = [
        (9 - i, 1, 1, at(45 * i), side, quantity, 50, 0)
        for i, (side, quantity) in enumerate(trades)
    ]
    assert_rows(
        execution.position_limits(table(spark, "trade_fills", fills * 2)),
        "n_fills final_position peak_size first_breach_at",
        [(5, -9, 149, at(90))],
    )


def test_trading_pauses(spark):
    stations_df = create_small_dataframe(
        spark, [(1, 7), (2, 7)], "station_id bigint, hub_id bigint"
    )
    july_1 = JULY_2 - timedelta(1)
    july_9 = JULY_2 + timedelta(7)
    highs = [(1, july_1, 80.0), (2, july_1, 70.0)]
    known_highs_df = create_small_dataframe(
        spark, highs, "station_id bigint, local_day date, tmax_known double"
    )
    forecast_runs_df = create_small_dataframe(
        spark,
        [(1, july_1, 81.0, 80.0, 84.0), (2, july_1, 76.0, 72.0, 79.0)],
        "station_id bigint, target_day date, tmax_f double, tmax_p10 double, tmax_p90 double",
    )
    publication_times = [
        (july_1, at(24 * 60)),
        (JULY_2, at(99_999)),
        (july_9, at(99_999)),
    ]
    prices_df = table(
        spark,
        "hub_prices",
        [(7, day, 3.0, False, published_at) for day, published_at in publication_times],
    )
    assert_rows(
        health.trading_pauses(
            prices_df, prices_df, forecast_runs_df, known_highs_df, stations_df
        ),
        "trade_day n_reporting last_price_day bias coverage pause_reasons",
        [
            (july_1, 0, None, None, None, ["data_gap", "stale_prices"]),
            (JULY_2, 2, july_1, 3.5, 0.5, ["drift", "coverage"]),
            (
                july_9,
                0,
                july_1,
                3.5,
                0.5,
                ["data_gap", "stale_prices", "drift", "coverage"],
            ),
        ],
    )


def test_heat_cold_waves(spark, tmp_path):
    # The thresholds are the third highest and third lowest of the 29 daily readings. Day 21 has no reading.
    temperatures = dict.fromkeys(range(30), 70.0) | {
        3: 91.0,
        4: 99.0,
        5: 90.0,
        19: 40.0,
        20: 41.0,
        22: 42.0,
    }
    rows = [
        make_observation(1, DECISION + timedelta(day), value)
        for day, value in temperatures.items()
        if day != 21
    ]
    assert_rows(
        climate.heat_cold_waves(spark, write_tables(tmp_path, observations=rows)),
        "kind first_day last_day n_days threshold_f peak_f",
        [("heat", date(2024, 7, 4), date(2024, 7, 6), 3, 90.0, 99.0)],
    )


def test_recalibrate_intervals(spark, tmp_path):
    # June's nonconformity scores are -5, -1, 2, 3 and 9. The June 30 high is not yet available on July 1.
    highs = {
        date(2024, 6, 25 + day_offset): high
        for day_offset, high in enumerate([75.0, 79.0, 68.0, 83.0, 89.0, 120.0])
    }
    highs[JULY_2] = 83.0
    base_forecast = {
        "station_id": 1,
        "provider": "a",
        "issued_at": utc("2024-06-01"),
        "available_at": utc("2024-06-01"),
    }
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_observation(1, utc(f"{day} 18:00"), high)
            for day, high in highs.items()
        ],
        nwp_forecasts=[
            base_forecast | {"target_day": day, "tmax_p10": 70.0, "tmax_p90": 80.0}
            for day in highs
        ],
    )
    assert_rows(
        forecasts.recalibrate_intervals(spark, data_dir).filter("actual = 83"),
        "n_history margin low_f high_f covered",
        [(0, 0.0, 70.0, 80.0, False), (5, 3.0, 67.0, 83.0, True)],
    )


def test_backfill_ranges(spark, tmp_path):
    date_ranges = [
        (date(1999, 1, 1), date(2010, 6, 30)),
        (date(2010, 7, 1), date(2024, 2, 27)),
        (date(2024, 3, 2), date(2025, 9, 20)),
        (date(2000, 1, 1), date(2026, 1, 1)),
    ]
    data_dir = write_tables(
        tmp_path,
        stations=[{"station_id": 1, "tz": "UTC"}, {"station_id": 2, "tz": "UTC"}],
        archive_requests=[
            {"request_id": i, "station_id": 1, "start_date": start, "end_date": end}
            for i, (start, end) in enumerate(date_ranges)
        ],
        archive_responses=[
            (i, i, 1, CLOSE, status, None)
            for i, status in enumerate([200, 200, 200, 500])
        ],
    )
    assert_rows(
        ingest.backfill_ranges(spark, data_dir),
        "station_id start_date end_date n_days",
        [
            (1, date(2024, 2, 28), date(2024, 3, 1), 3),
            (1, date(2025, 9, 21), date(2025, 9, 23), 3),
            (2, date(2000, 1, 1), date(2025, 9, 23), 9398),
        ],
    )
