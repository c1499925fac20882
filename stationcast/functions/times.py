"""Column expressions for timestamps, local dates and decision times.

All calculations use epoch arithmetic, because Spark's casts between timestamps, dates and strings
depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Live prices and temperatures are refreshed every ten minutes, aligned to the UTC hour.
SLOT_MINUTES = 10

# Positions for a target day are decided at this UTC hour on the previous day.
DECISION_HOUR = 18

_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?\z"
_LENGTH_WITHOUT_OFFSET = len("2024-01-01 00:00:00")


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def slot_index(ts: Column | str) -> Column:
    """Return the index of the ten-minute slot containing a timestamp."""
    return period_index(ts, SLOT_MINUTES * 60)


def slot_end(slot: Column) -> Column:
    """Return the exclusive end timestamp for a slot index."""
    return F.timestamp_seconds((slot + 1) * (SLOT_MINUTES * 60))


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed whole seconds between two timestamps, unaffected by DST transitions."""
    return F.unix_seconds(end_ts) - F.unix_seconds(start_ts)


def add_hours(ts: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + hours * SECONDS_PER_HOUR * 1_000_000)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, SECONDS_PER_DAY).cast("int"))


def local_day(ts: Column | str, zone: Column) -> Column:
    """Return the date of a timestamp in an IANA time zone. A local day lasts 23, 24 or 25 hours."""
    return utc_day(F.from_utc_timestamp(ts, zone))


def to_local_time(ts: Column | str, zone: Column) -> Column:
    """Convert a timestamp to wall-clock time in an IANA time zone, as a ``timestamp_ntz``."""
    return _epoch_to_timestamp_ntz(F.unix_seconds(F.from_utc_timestamp(ts, zone)))


def ntz_to_utc_timestamp(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", _epoch_to_timestamp_ntz(F.lit(0)), ts_ntz)
    )


def format_local_time(ts: Column | str, zone: Column) -> Column:
    """An instant as local text with its offset, such as ``2024-01-01 00:00:00-06:00``."""
    offset_minutes = (seconds_between(ts, F.from_utc_timestamp(ts, zone)) / 60).cast(
        "int"
    )
    abs_offset_minutes = F.abs(offset_minutes)
    return F.concat(
        _epoch_to_timestamp_ntz(F.unix_seconds(ts) + offset_minutes * 60).cast(
            "string"
        ),
        F.when(offset_minutes < 0, "-").otherwise("+"),
        _pad_two_digits(F.floor(abs_offset_minutes / 60)),
        F.lit(":"),
        _pad_two_digits(abs_offset_minutes % 60),
    )


def try_parse_timestamp(text: Column) -> Column:
    """Parse text such as ``2024-01-01 00:00:00-06:00``; any other or impossible time gives null.

    ``T`` may replace the space and ``Z`` the offset. A time without an offset is UTC.
    """
    zone_suffix = F.when(F.length(text) == _LENGTH_WITHOUT_OFFSET, "Z").otherwise("")
    return F.when(
        text.rlike(_TIME_PATTERN), F.concat(text, zone_suffix).try_cast("timestamp")
    )


def parse_timestamp(text: Column) -> Column:
    """Like :func:`try_parse_timestamp`, but fail the job with an error that includes the invalid value."""
    message = F.format_string("Unreadable time: '%s'", text)
    return F.coalesce(try_parse_timestamp(text), F.raise_error(message))


def decision_time(target_day: Column | str, days_before: int = 1) -> Column:
    """Return the decision timestamp ``days_before`` days before ``target_day``."""
    day_start_seconds = (
        F.unix_date(target_day).cast("long") - days_before
    ) * SECONDS_PER_DAY
    return F.timestamp_seconds(day_start_seconds + DECISION_HOUR * SECONDS_PER_HOUR)


def first_decision_day(arrival_ts: Column | str) -> Column:
    """Return the first date whose decision time is at or after ``arrival_ts``."""
    day = utc_day(arrival_ts)
    return F.date_add(
        day,
        (F.unix_micros(arrival_ts) > F.unix_micros(decision_time(day, 0))).cast("int"),
    )


def _epoch_to_timestamp_ntz(epoch_seconds: Column) -> Column:
    return F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
