"""Small edge-case tables. All data is synthetic, including the corrupt payloads and files."""

import json
import math
from datetime import UTC, date, datetime, time, timedelta
from random import Random

from stationcast.variables import FORECAST_VALUES, MEASURES, VARIABLES
from tests.support import make_observation, utc

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)

# ID, time zone, hub and weight. Station 99 has readings but is not listed; 12 is listed but has none.
_STATIONS = [
    (1, "America/Chicago", 1, 2.5),
    (2, "Asia/Kolkata", 1, 0.5),
    (3, "Australia/Lord_Howe", 2, 1.0),
    (4, "America/St_Johns", 2, math.nan),
    (5, "Pacific/Apia", 2, math.inf),
    (6, "America/Sao_Paulo", None, 1.0),
    (7, "Europe/Berlin", 1, 0.0),
    (8, "UTC", 1, -1.0),
    (9, "Pacific/Kiritimati", 3, None),
    (-10, "Pacific/Pago_Pago", 3, 4.0),
    (11, "UTC", 2, 3.0),
    (12, "UTC", 4, 1.0),
]

# Station ID, start timestamp, number of readings and interval in minutes.
_OBSERVATION_RANGES = [
    (1, "2023-10-20", 400, 360),
    (1, "2024-09-20", 640, 360),
    (1, "2025-03-08 22:00", 400, 7),
    (2, "2023-10-25", 200, 480),
    (2, "2024-10-01", 300, 480),
    *((11, f"{year}-02-25", 16, 720) for year in range(1990, 2024)),
    (11, "2024-02-20", 20, 720),
    (3, "2024-04-04", 140, 60),
    (4, "2010-11-06 21:50", 300, 10),
    (5, "2011-12-26", 200, 60),
    (6, "2018-11-01", 150, 60),
    (7, "2024-10-26 20:00", 29, 60),
    (8, "2024-12-31 23:59:45", 30, 1 / 60),
    (9, "2020-01-01", 31, 60 * 24 * 45),
    (-10, "1969-12-29", 120, 60),
    (99, "2024-10-30", 160, 60),
]


def generate_edge_case_rows(seed=7):
    """Return the rows of every table, keyed by table name."""
    rng = Random(seed)
    markets = _generate_markets(rng)
    return {
        "stations": [
            (station_id, "Zoë", 1.0, 2.0, None, zone, hub, weight)
            for station_id, zone, hub, weight in _STATIONS
        ],
        "observations": _with_duplicates(rng, _generate_observations(rng)),
        "archive_requests": _generate_requests(),
        "archive_responses": _with_duplicates(rng, _generate_responses(), 0.4),
        "csv_files": [
            (file_id, file_id % 3, f"{file_id % 5}.csv", text)
            for file_id, text in enumerate(CSV_TEXTS)
        ],
        "nwp_forecasts": _with_duplicates(rng, _forecasts(rng)),
        "range_markets": markets,
        "market_quotes": _with_duplicates(rng, _generate_quotes(rng, markets)),
        "trade_fills": _with_duplicates(rng, _generate_fills(rng, markets)),
        "hub_prices": _with_duplicates(rng, _generate_prices(rng)),
        "holidays": [
            (date(2024, 11, 28), "Feast"),
            (date(2024, 11, 28), "Fair"),
            (date(2025, 1, 1), "Eve"),
        ],
    }


def _with_duplicates(rng, rows, fraction=0.05):
    rows = rows + [row for row in rows if rng.random() < fraction]
    rng.shuffle(rows)
    return rows


def _utc_timestamp(day, hour):
    return datetime.combine(day, time(hour), UTC)


def _date_range(start, n_days):
    return [date.fromisoformat(start) + step * DAY for step in range(n_days)]


def _synthetic_temperature(day):
    return 62 + 15 * math.sin(day.toordinal() / 4)


def _generate_observations(rng):
    def make_revision(station_id, ts, loaded_at):
        row = make_observation(
            station_id,
            ts,
            round(_synthetic_temperature(ts.date()) + rng.gauss(0, 2), 1),
            relative_humidity_2m=float(rng.randint(-2, 103)),
            dew_point_2m=round(rng.uniform(20, 52), 1),
            precipitation=rng.choice([0.0] * 12 + [0.25, -0.01, *MISSING_VALUES]),
            wind_speed_10m=rng.choice([0.0, -0.0, -1.0, 4.5, 12.0]),
            weather_code=rng.choice(
                [0, 2, 3, 10, 61, -32_768] + [99] * (ts.year == 2025)
            ),
            loaded_at=loaded_at,
        )
        if station_id not in (7, 8, 9) and rng.random() < 0.06:
            column = rng.choice(VARIABLES)
            row[column] = rng.choice(MISSING_VALUES) if column in MEASURES else None
        return row

    rows = []
    for station_id, start, n_readings, interval_minutes in _OBSERVATION_RANGES:
        for ts in (
            utc(start) + timedelta(minutes=interval_minutes * step)
            for step in range(n_readings)
        ):
            cutoff = _utc_timestamp(ts.date() + DAY, 18)
            arrival_times = [
                ts,
                ts + HOUR,
                ts + HOUR + MICROSECOND,
                cutoff,
                cutoff + MICROSECOND,
                ts + 90 * DAY,
            ]
            rows += [
                make_revision(station_id, ts, loaded_at)
                for loaded_at in rng.sample(arrival_times, rng.choice([1, 1, 1, 2, 3]))
            ]
    stuck_sensor_rows = [
        make_observation(13, utc("2024-11-01") + step * HOUR, 71.3)
        for step in range(200)
    ]
    null_rows = [make_observation(14, utc("2024-11-01"), None)]
    return (
        rows
        + stuck_sensor_rows
        + null_rows
        + [make_observation(15, utc("2024-11-01"), weather_code=77)]
    )


def _forecasts(rng):
    station_days = [
        (1, _date_range("2023-10-20", 60) + _date_range("2024-09-18", 165)),
        (2, _date_range("2024-10-01", 90)),
    ]
    station_days += [
        (11, _date_range("2024-02-22", 10)),
        (99, _date_range("2024-10-29", 9)),
        (12, _date_range("2024-11-01", 3)),
    ]
    rows = []
    for station_id, days in station_days:
        for day, provider in (
            (day, provider) for day in days for provider in ("north", "North", "")
        ):
            cutoff = _utc_timestamp(day - DAY, 18)
            for issued_at in rng.sample(
                [cutoff - hours * HOUR for hours in (6, 18, 30, 42)], 3
            ):
                arrival_times = [
                    issued_at + 4 * HOUR,
                    cutoff - DAY,
                    cutoff,
                    cutoff + MICROSECOND,
                ]
                for available_at in rng.sample(arrival_times, rng.choice([1, 1, 2])):
                    tmax = round(
                        _synthetic_temperature(day)
                        + 2
                        + rng.gauss(0, 1) / rng.uniform(0.2, 1),
                        1,
                    )
                    values = [
                        tmax,
                        tmax - 5,
                        tmax - 2.5,
                        60.0,
                        5.0,
                        1013.0,
                        tmax - rng.randint(-3, 4),
                        tmax + 2,
                    ]
                    if rng.random() < 0.2:
                        values[rng.randrange(len(FORECAST_VALUES))] = rng.choice(
                            MISSING_VALUES
                        )
                    rows.append(
                        (station_id, provider, issued_at, available_at, day, *values)
                    )
    for day in _date_range("2024-11-01", 8):
        rows.append(
            (
                13,
                "steady",
                _utc_timestamp(day - DAY, 0),
                _utc_timestamp(day - DAY, 4),
                day,
                *[72.3] * 8,
            )
        )
    return rows


def _generate_markets(rng):
    markets = []
    station_days = [
        (1, _date_range("2024-10-15", 140)),
        (13, _date_range("2024-11-04", 3)),
        (12, _date_range("2024-11-01", 2)),
    ]
    for ladder_index, (station_id, day) in enumerate(
        (station_id, day) for station_id, days in station_days for day in days
    ):
        center = 71 if station_id == 13 else round(_synthetic_temperature(day)) + 2
        ranges = [
            (None, center - 2),
            (center - 1, center),
            (center + 1, center + 1),
            (center + 2, None),
        ]
        for low, high in [
            *ranges,
            rng.choice([(None, None), (center + 1, center), (2**31 - 1, -(2**31))]),
        ]:
            closes_at = _utc_timestamp(day - DAY, 19) + timedelta(minutes=5)
            markets.append(
                (
                    len(markets),
                    ladder_index // 2,
                    station_id,
                    day,
                    low,
                    high,
                    None,
                    closes_at - DAY,
                    closes_at,
                )
            )
    return markets


def _generate_quotes(rng, markets):
    quotes = []
    for market_id, *_, closes_at in [
        *markets[:120],
        *markets[-25:],
        (-1, markets[0][-1]),
    ]:
        for _ in range(rng.choice([0, 1, 6, 20])):
            quoted_at = closes_at + timedelta(
                minutes=rng.choice([-80, -70, -65, -64, -40, -1, 0, 290, 300])
            )
            bid = rng.choice([None, -1, 0, 0, 100, *rng.sample(range(100), 9)])
            ask = rng.choice(
                [None, 101, *((bid or 0) + spread for spread in (-1, 0, 0, 1, 2, 4))]
            )
            quotes.append(
                (
                    10**6 - len(quotes),
                    market_id,
                    quoted_at - rng.randint(0, 1) * MICROSECOND,
                    bid,
                    ask,
                )
            )
    return quotes


def _generate_fills(rng, markets):
    sides = ["yes", "no", "yes", "no", " YES ", "No", "\tyes", "maybe", ""]
    fills = [
        (
            fill_id,
            rng.choice([1] * 8 + [2, 3]),
            rng.randrange(-3, len(markets)),
            utc("2024-10-01") + timedelta(hours=fill_id * 37 % 3000),
            rng.choice(sides),
            rng.choice([-5, 0, 1, 20, 300]),
            rng.choice([-1, 0, 35, 60, 100, 101]),
            rng.choice([None, 0, 7, -2]),
        )
        for fill_id in range(1_500)
    ]
    filled_at = utc("2024-11-01")
    extreme_loss_fills = [
        (-1, 4, 0, filled_at, "yes", 2**31 - 1, 100, 2**31 - 1),
        (-2, 4, 0, filled_at, "no", 2**31 - 1, 100, 5),
    ]
    # Book 5 holds both sides, so its P&L is the same on each of three days.
    constant_pnl_fills = [
        (-10 - 2 * i - (side == "no"), 5, 5 * i, filled_at, side, 1, 45, 3)
        for i in range(3)
        for side in sides[:2]
    ]
    return fills + extreme_loss_fills + constant_pnl_fills


def _generate_prices(rng):
    rows = []
    for hub, day in (
        (hub, day)
        for hub in (1, 2, 9)
        for day in _date_range("2024-09-25", 110)
        if day.weekday() < 5
    ):
        for hour in rng.sample([20, 21, 22], rng.choice([0, 1, 1, 1, 1, 2])):
            price = (
                rng.choice([*MISSING_VALUES, 0.0, -3.0])
                if rng.random() < 0.1
                else rng.uniform(30, 33)
            )
            rows.append(
                (
                    hub,
                    day,
                    price,
                    rng.choice([None, True, False]),
                    _utc_timestamp(day, hour),
                )
            )
    return rows


def _generate_requests():
    ranges = [
        (1, "2000-01-01", "2000-01-31"),
        (1, "2000-01-01", "2000-01-31"),
        (1, "2000-02-01", "2000-02-10"),
        (1, "2000-02-12", "2005-01-01"),
        (1, "2001-01-01", "2001-01-02"),
        (1, "2010-05-05", "2010-05-01"),
        (2, "1990-01-01", "2030-01-01"),
        (3, "1980-01-01", "1981-01-01"),
        (3, "2025-09-23", "2026-01-01"),
        (4, "2026-01-01", "2026-02-01"),
        (99, "2020-01-01", "2020-02-01"),
    ]
    requests = [
        (request_id, *station_range, list(VARIABLES))
        for request_id, station_range in enumerate(ranges)
    ]
    for request_id, variables in enumerate(
        [VARIABLES, VARIABLES, VARIABLES[::-1], (), (None,)], start=100
    ):
        requests.append((request_id, 5, "2020-01-01", "2020-01-02", list(variables)))
    units = ("fahrenheit", "mph", "inch", "UTC")
    return [
        (
            request_id,
            station_id,
            1.0,
            2.0,
            *map(date.fromisoformat, (start, end)),
            hourly,
            *units,
            utc("2025-01-01") - request_id * HOUR,
        )
        for request_id, station_id, start, end, hourly in requests
    ]


def payload(n=4, value=1.0, **overrides):
    """Build a valid JSON payload of ``n`` six-hourly readings, then apply overrides (``...`` drops a field)."""
    start = int(utc("2024-11-02").timestamp())
    fields = {
        "latitude": 1.5,
        "longitude": -2,
        "elevation": 3.0,
        "utc_offset_s": -18_000,
    }
    fields |= {"start_s": start, "end_s": start + n * 21_600, "step_s": 21_600}
    fields |= dict.fromkeys(VARIABLES, [value] * n) | overrides
    return json.dumps(
        {name: field for name, field in fields.items() if field is not ...}
    )


def _generate_responses():
    valid_payloads = [
        payload(12, 1.0),
        payload(6, 2.0, precipitation=[None] * 6),
        payload(
            4,
            3.0,
            dew_point_2m=[1, None, 2e1, None],
            weather_code=[None, 3.0, 99.0, 0.0],
        ),
        payload(
            3,
            4.0,
            start_s=-10,
            end_s=11,
            step_s=10,
            latitude=...,
            note={"deep": [1, "}"]},
        ),
        " \n" + payload(2, 5.0, start_s=0, end_s=2, step_s=1) + "\n",
        payload(0),
        payload(0, end_s=5),
    ]
    invalid_payloads = [
        *(
            None,
            "",
            "null",
            "7",
            '"text"',
            "{}",
            '{"error": true}',
            "<html>",
            f"[{payload()}]",
        ),
        *(
            payload()[:-1],
            payload()[:150],
            payload() + "}",
            payload() + " x",
            payload() * 2,
        ),
        payload().replace('"', "'"),
        *(payload(step_s=step) for step in (0, -60, None, ...)),
        *(payload(start_s=...), payload(end_s=None)),
        *(
            payload(precipitation=values)
            for values in (None, ..., [], [1.0] * 3, [None] * 5)
        ),
    ]
    arrival_times = [
        utc("2024-11-03 18:00"),
        utc("2024-11-03 18:00"),
        utc("2024-11-02 01:00"),
        utc("2025-06-01"),
    ]
    rows = [
        (i, i % 11 or 50, 1, arrival_times[i % 4], 200, text)
        for i, text in enumerate(valid_payloads + invalid_payloads)
    ]
    rows += [
        (200 + i, i, station_id, arrival_times[3], 200, payload(8))
        for i, station_id in enumerate((2, 4, 99), 1)
    ]
    failures = [(100, 500), (100, 429), (101, 204), (0, 503), (777, 404)]
    return rows + [
        (300 + i, request_id, 5, arrival_times[0], status, payload())
        for i, (request_id, status) in enumerate(failures)
    ]


_EDGE_CASE_NUMBERS = [
    "",
    " 7.5 ",
    "1e3",
    "-.5E-1",
    "+5.",
    "1e999",
    "NaN",
    "inf",
    "1d",
    "0x10",
    "1_0",
    "\t3",
    "٣",
    ".",
]
_EDGE_CASE_WEATHER_CODES = [
    "3.0",
    "3.5",
    "32767",
    "32768",
    "-32768",
    "3e1",
    "-0.0",
    "1e30",
]
_INVALID_TIMESTAMPS = [
    *(
        "",
        " ",
        "yesterday",
        "2024-01-01",
        "2024-1-01 00:00:00",
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
    ),
    *(
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00+25:00",
        "2024-01-01 00:00:00-0600",
    ),
]

CSV_TEXTS = [
    "",
    "",
    "\n\r\n",
    "date,temperature_2m",
    "\n\ndate,temperature_2m\r\n\r\n2024-11-03 01:00:00-05:00,1\r\n2024-11-03T01:00:00-06:00,2\n\n",
    "x,time,date,precipitation\n1,junk,2024-01-01T00:00:00Z,0.5,extra\n2,junk, 2024-01-01 00:00:00 \n",
    "dew_point_2m,time\n4,2024-09-29 03:00:00\n4,2024-09-29 03:00:00\n5,1969-12-31 23:59:59+05:30",
    "Stämpel,Date, temperature_2m,wind_speed_10m\n2024-02-29 12:00:00,no,5,6\r",
    "temperature_2m,date\n1,2024-01-01 00:00:00\n2\n",
    "date,temperature_2m,weather_code\n"
    + "".join(
        f"2024-01-01 00:00:00,{text},{text}\n"
        for text in _EDGE_CASE_NUMBERS + _EDGE_CASE_WEATHER_CODES
    ),
    *(
        f"date,temperature_2m\n2024-01-01 00:00:00,1\n{text},2\n"
        for text in _INVALID_TIMESTAMPS
    ),
]
