"""Calendar features derived from date columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

# Meteorological seasons of three months each, starting in December.
SEASONS = ("winter", "spring", "summer", "autumn")


def calendar_fields(day: Column | str) -> dict[str, Column]:
    """Return the day of week (Monday is 0), day of year and month."""
    return {"dow": F.weekday(day), "doy": F.dayofyear(day), "month": F.month(day)}


def seasonal_encoding(day: Column | str) -> dict[str, Column]:
    """Return the day of year and its cyclical encoding, which keeps 31 December adjacent to 1 January."""
    doy = F.dayofyear(day)
    angle = doy * math.tau / DAYS_PER_YEAR
    return {"doy": doy, "sin_doy": F.sin(angle), "cos_doy": F.cos(angle)}


def season_number(day: Column | str) -> Column:
    """Return the zero-based index of a date's season in ``SEASONS``."""
    return F.floor(F.month(day) % 12 / 3).cast("int")


def season(day: Column | str) -> Column:
    """Return the season name for a date."""
    return F.get(F.lit(list(SEASONS)), season_number(day))


def subtract_years(day: Column | str, years: int) -> Column:
    """Subtract calendar years from a date; 29 February may become the 28th."""
    return F.add_months(day, -12 * years)
