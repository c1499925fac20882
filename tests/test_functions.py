import math
from datetime import date, timedelta
from statistics import NormalDist
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationcast.functions import calendar, numbers, statistics, temperature, times
from stationcast.sources.tables import create_small_dataframe
from tests.support import utc

X = "x"


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values, data_type):
        df = create_small_dataframe(spark, zip(values), f"{X} {data_type}")
        return df.select(column_fn(F.col(X))).toArrow().column(0).to_pylist()

    return apply


@pytest.mark.parametrize(
    "zone",
    ["America/Chicago", "Asia/Kathmandu", "America/St_Johns", "Australia/Lord_Howe"],
)
def test_local_times_match_zoneinfo_for_full_year(evaluate, zone):
    utc_times = [utc("2024-01-01") + timedelta(minutes=50 * i) for i in range(10_600)]
    local_times = [ts.astimezone(ZoneInfo(zone)) for ts in utc_times]
    formatted = evaluate(
        lambda ts: times.format_local_time(ts, F.lit(zone)), utc_times, "timestamp"
    )
    assert formatted == [ts.isoformat(" ") for ts in local_times]
    assert evaluate(times.parse_timestamp, formatted, "string") == utc_times
    local_days = evaluate(
        lambda ts: times.local_day(ts, F.lit(zone)), utc_times, "timestamp"
    )
    assert local_days == [ts.date() for ts in local_times]


def test_utc_offset_with_seconds_round_trips(evaluate):
    def round_trip(ts):
        return times.parse_timestamp(
            times.format_local_time(ts, F.lit("Africa/Monrovia"))
        )

    assert evaluate(round_trip, [utc("1971-06-01")], "timestamp") == [utc("1971-06-01")]


def test_strict_parsing_error_includes_invalid_timestamp(evaluate):
    with pytest.raises(
        PySparkException, match="Unreadable time: '2024-02-30 00:00:00'"
    ):
        evaluate(times.parse_timestamp, ["2024-02-30 00:00:00"], "string")


def test_decision_time_is_18_utc_on_previous_day(evaluate):
    assert evaluate(times.decision_time, [date(2040, 3, 1)], "date") == [
        utc("2040-02-29 18:00")
    ]


def test_calendar_fields_start_week_on_monday(evaluate):
    def build_calendar_array(day):
        return F.array(*calendar.calendar_fields(day).values())

    assert evaluate(
        build_calendar_array, [date(2024, 1, 1), date(2024, 12, 29)], "date"
    ) == [[0, 1, 1], [6, 364, 12]]


def test_subtract_years_clamps_leap_day_to_feb_28(evaluate):
    actual = evaluate(
        lambda day: calendar.subtract_years(day, 10), [date(2024, 2, 29)], "date"
    )
    assert actual == [date(2014, 2, 28)]


def test_coerce_numeric_returns_null_for_malformed_or_non_finite_values(evaluate):
    raw_values = ["71.5", "-1e2", "x", "NaN", "Infinity", "1e999", "5f", "5\n", None]
    assert evaluate(numbers.coerce_numeric, raw_values, "string") == [
        71.5,
        -100.0,
        *[None] * 7,
    ]


def test_narrow_code_returns_null_for_non_integer_or_out_of_range_values(evaluate):
    assert evaluate(numbers.narrow_code, [3.0, 3.5, 4e4, math.nan, None], "double") == [
        3,
        *[None] * 4,
    ]


def test_floor_and_ceil_fraction_are_exact(evaluate):
    assert evaluate(lambda n: numbers.floor_fraction(n, 0.29), [0, 3, 100], "int") == [
        0,
        0,
        29,
    ]
    assert evaluate(lambda n: numbers.ceil_fraction(n, 0.07), [0, 3, 100], "int") == [
        0,
        1,
        7,
    ]


def test_log_scale_bin_is_monotonic(evaluate):
    magnitudes = [5e-324, 1e-9, 0.1, math.nextafter(0.1, 1), 1.0, 1e9, 1.7e308]
    values = sorted([0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)])
    bins = evaluate(lambda value: numbers.log_scale_bin(value, 1024), values, "double")
    assert bins == sorted(bins)


def test_normal_cdf_is_within_error_bound(evaluate):
    points = [i / 100 for i in range(-900, 901)] + [-1e300, 1e300]
    expected = [NormalDist().cdf(point) for point in points]
    assert evaluate(statistics.normal_cdf, points, "double") == pytest.approx(
        expected, rel=0, abs=7.5e-8
    )


def test_error_metrics(evaluate):
    assert evaluate(statistics.mae, [3.0, -4.0, None], "double") == [3.5]
    assert evaluate(statistics.rmse, [3.0, -4.0, None], "double") == [math.sqrt(12.5)]


def test_degree_days_are_null_for_null_temperature(evaluate):
    def build_degree_days_array(value):
        return F.array(*temperature.degree_days(value).values())

    assert evaluate(build_degree_days_array, [60.0, 72.0, None], "double") == [
        [5, 0],
        [0, 7],
        [None, None],
    ]
